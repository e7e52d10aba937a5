"""A hash tree over a dataset: one root for all rows, and for every row the proof that it belongs to it.

Rows of a group (a language, say) are leaves in order of id.  Every eight consecutive nodes become their
hash, until the group has one node; the nodes of all groups then become one root in the same way.
Whoever keeps the root can later tell whether a row is still what it was, from the row and its proof alone.

Each level is one pass: lag and lead columns of fixed offsets give a node its siblings, and the first
child of each run hashes the parent.  Windows span one run, so no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscope.workspace import stored

FAN_OUT = 8
#: Rows that one task puts in order.
TASK_ROWS = 500_000


def digest(*columns: Column) -> Column:
    """Hash of a row: each value as its UTF-8 length, a colon and the value, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _numbered(items: DataFrame, order: list[str]) -> DataFrame:
    """Stored ``group, item, hash, at, n``: each item's place in its group, and the group's size.

    Rows are cut into ranges of even size, whatever the groups' sizes; ``order`` is total but for equal rows.
    """
    columns = [F.asc_nulls_first(c) for c in ("group", *order)]
    cut = items.repartitionByRange(items.count() // TASK_ROWS + 1, *columns).sortWithinPartitions(*columns)
    cut = stored(cut.select("group", "item", "hash", F.monotonically_increasing_id().alias("seen")), "manifest_order")
    cut = cut.withColumn("range", F.shiftright("seen", 33))
    sizes = cut.groupBy("group", "range").agg(F.min("seen").alias("first"), F.count(F.lit(1)).alias("size"))
    group = Window.partitionBy("group")
    before = F.coalesce(F.sum("size").over(group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select(F.col("group").alias("_group"), F.col("range").alias("_range"),
                         (before - F.col("first")).alias("shift"), F.sum("size").over(group).alias("n"))
    same = F.col("group").eqNullSafe(F.col("_group")) & (F.col("range") == F.col("_range"))
    return cut.join(sizes, same).select("group", "item", "hash", (F.col("seen") + F.col("shift")).alias("at"), "n")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels from ``nodes`` up, each with the siblings of its nodes, and the last node of every group."""
    levels = []
    most = nodes.agg(F.max("n")).first()[0] or 1
    while True:
        nodes = nodes.withColumn("run", F.floor(F.col("at") / FAN_OUT))
        run = Window.partitionBy("group", "run").orderBy("at")
        # A run has no node beyond its first or last slot; those columns are null and vanish here.
        left = F.concat_ws("", *(F.lag("hash", k).over(run) for k in range(FAN_OUT - 1, 0, -1)))
        right = F.concat_ws("", *(F.lead("hash", k).over(run) for k in range(1, FAN_OUT)))
        nodes = stored(nodes.select("*", left.alias("left"), right.alias("right")), "manifest_level")
        levels.append(nodes)
        parent = F.when(F.col("n") == 1, F.col("hash")).otherwise(F.sha2(F.concat("hash", "right"), 256))
        nodes = nodes.where(F.col("at") % FAN_OUT == 0).select(
            "group", parent.alias("hash"), F.col("run").alias("at"), F.ceil(F.col("n") / FAN_OUT).alias("n"))
        if most <= FAN_OUT:
            return levels, nodes
        most = -(-most // FAN_OUT)


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``item, top, path`` of the lowest level; ``tops`` has ``group, top, path`` of the last nodes."""
    nodes = tops.withColumn("at", F.lit(0).cast("long"))
    for level in reversed(levels):
        above = nodes.select(F.col("group").alias("_group"), F.col("at").alias("_run"), "top", "path")
        own = F.when(F.col("n") == 1, F.col("path")).otherwise(
            F.concat(F.array(F.struct("left", "right")), F.col("path")))
        same = F.col("group").eqNullSafe(F.col("_group")) & (F.col("run") == F.col("_run"))
        item = ["item"] if "item" in level.columns else []
        nodes = level.join(above, same).select("group", "at", *item, "top", own.alias("path"))
    return nodes


def merkle_manifest(docs: DataFrame, columns: list[str], id: str = "doc_id", group: str = "lang",
                    now: dict[str, Column] | None = None) -> DataFrame:
    """``id, leaf, found, subroot, root, path`` for every row of ``docs``.

    ``leaf`` hashes the row's ``columns``, ``subroot`` its whole group and ``root`` all groups, in order
    of their names.  ``path`` lists the siblings ``left, right`` of the row's node on each level up to the
    root, for :func:`root_from`.  ``found`` is the hash of the row with the columns of ``now`` in place of
    those of the same name: equal to ``leaf`` unless the row has changed.

    Null ids and the null group come first.  Rows that repeat an id are leaves of their own, in order of
    their hashes.  Other columns are ignored, whatever their names.
    """
    changed = [(now or {}).get(c, F.col(c)) for c in columns]
    rows = docs.select(F.col(group).cast("string").alias("group"), F.struct(
        F.col(id).alias("id"), digest(*map(F.col, columns)).alias("leaf"), digest(*changed).alias("found")).alias("item"))
    rows = stored(rows.withColumn("hash", F.col("item.leaf")), "manifest_leaves")
    levels, subroots = _climb(_numbered(rows, ["item.id", "hash"]))

    groups = subroots.select(F.lit("").alias("group"), F.struct("group", "hash").alias("item"), "hash")
    upper, root = _climb(_numbered(stored(groups, "manifest_groups"), ["item.group"]))
    none = F.array().cast("array<struct<left:string,right:string>>")
    tops = _descend(upper, root.select("group", F.col("hash").alias("top"), none.alias("path")))
    tops = tops.select("item.group", F.struct(F.col("item.hash").alias("subroot"), F.col("top").alias("root")).alias("top"), "path")
    return _descend(levels, tops).select(
        F.col("item.id").alias(id), "item.leaf", "item.found", "top.subroot", "top.root", "path")


def root_from(leaf: str, path: str = "path") -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, F.col(leaf), lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def tamper_check(spark, folder: str) -> DataFrame:
    """Manifest of the ``documents`` table, tried on texts put in lower case where 3 divides the id's CRC."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    hit = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(hit, F.translate("text", upper, lower)).otherwise(F.col("text"))
    rows = merkle_manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], now={"text": text})
    siblings = F.transform("path", lambda s: F.concat(s["left"], s["right"]))
    rows = rows.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                       root_from("found").alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
