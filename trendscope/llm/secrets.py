"""Credentials left in texts, told from copied examples by who else has them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscope.workspace import stored

#: Kind, pattern, group that holds the secret, and its least length, in order of precedence.
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE = [("assign", ASSIGNED, 2, 6), ("access", r"AKIA[A-Z0-9]{16,}", 0, 20), ("hex", r"[0-9a-f]{24,}", 0, 24)]
#: Any long run of key characters; a secret only if no one else has it.
WIDE = ("key", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)


def matches(text: str, kind: str, pattern: str, group: int, least: int, rank: int) -> Column:
    """``start, rank, end, kind, value`` of the leftmost matches that do not overlap, in code points.

    The pieces between matches and the matches themselves are added up to find the places.
    Matches whose ``group`` is shorter than ``least`` are dropped after matching.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), values.alias("value"))
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), x["value"].alias("value"))
        keep = F.coalesce(F.length(x["value"]) >= F.lit(least), F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(empty)


def scan_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", repository: str = "doc_id",
                 owner: str = "source", widely_copied: int = 3) -> DataFrame:
    """``id, spans`` for every row of ``docs``.

    ``spans`` are ``start, rank, end, kind, value, base, repositories, owners, live``, in order
    of start and kind.  Each value is counted over the whole corpus by the distinct
    repositories and owners that have it.  Values of fewer than ``widely_copied`` owners
    look live; the rest look like copied examples.  Values that match one of the :data:`BASE`
    patterns are always listed.  Other long keys with letters and digits are listed if they
    look live and lie outside the base spans.

    Rows that repeat an id and text have the same spans; null owners count as one owner.
    """
    rows = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"),
                       F.col(repository).alias("repository"), F.col(owner).alias("owner"))
    base = F.concat(*(matches("text", *rule, rank) for rank, rule in enumerate(BASE)))
    wide = F.filter(matches("text", *WIDE, len(BASE)),
                    lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    rows = stored(rows.select("id", F.xxhash64("text").alias("digest"), "repository", "owner",
                              base.alias("base"), wide.alias("wide")), "secret_candidates")
    outside = F.filter("wide", lambda w: ~F.exists(
        "base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    found = rows.select("id", "digest", "repository", "owner", F.explode(F.concat(
        F.transform("base", lambda s: s.withField("base", F.lit(True))),
        F.transform(outside, lambda s: s.withField("base", F.lit(False))))).alias("span"))
    found = found.withColumn("secret", F.sha2(F.col("span.value"), 256))

    holders = found.groupBy("secret", "owner", "repository").agg(F.lit(1))
    by_owner = holders.groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    spread = by_owner.groupBy("secret").agg(F.sum("repositories").alias("repositories"),
                                            F.count(F.lit(1)).alias("owners"))
    judged = found.join(spread, "secret").withColumn("live", F.col("owners") < F.lit(widely_copied))
    judged = judged.where("span.base or live").groupBy("id", "digest").agg(F.array_sort(F.collect_set(
        F.struct("span.*", "repositories", "owners", "live"))).alias("spans"))
    none = F.array().cast(judged.schema["spans"].dataType)
    judged = judged.withColumnsRenamed({"id": "_id", "digest": "_digest"})
    same = (F.col("digest") == F.col("_digest")) & F.col("id").eqNullSafe(F.col("_id"))
    return rows.join(judged, same, "left").select(F.col("id").alias(id), F.coalesce("spans", none).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark, folder: str) -> DataFrame:
    """Secrets in each document of the ``documents`` table, every source taken as an owner."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> Column:
        of_kind = F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))
        return F.size(of_kind).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(count(kind) for kind, *_ in BASE), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
