"""Mixing the sources of a corpus to target weights.

The words of each source are laid end to end and packed into blocks of fixed length.  A
source fills as many words of the mix as its target says: whole passes over all its blocks,
then blocks in pseudorandom order until the target is reached.  The blocks of all sources
are dealt over the output shards by a random permutation, which draws each shard's source
counts from the multinomial distribution given the totals.  (Independent draws would leave
small sources far from their targets.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscope.llm.running import running_total, unused
from trendscope.workspace import stored

WORD = r"[^\x20\x09-\x0D]+"
SLOTS_PER_ROW = 1024


def shuffled_index(index: Column, n: Column, key: Column, seed: int, inverse: bool = False) -> Column:
    """The place of ``index`` in a pseudorandom permutation of ``0 .. n-1`` chosen by ``key``.

    A swap-or-not shuffle: every round pairs the indexes up and swaps a pseudorandom half
    of the pairs.  Rounds undo themselves, so the reverse order gives the inverse.
    """
    rounds = F.sequence(F.lit(24), F.lit(1), F.lit(-1)) if inverse else F.sequence(F.lit(1), F.lit(24))

    def step(at: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(F.lit(seed), key, r), n) - at, n)
        swap = F.pmod(F.xxhash64(F.lit(~seed), key, r, F.greatest(at, partner)), F.lit(2)) == 1
        return F.when(swap, partner).otherwise(at)

    return F.aggregate(rounds, index.cast("long"), step)


def source_targets(sizes: DataFrame, source: str, size: str, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """``source, number, source_size, target``: words that each source gives to the mix.

    Sources in code-point order (null last) take the ``weights`` in turn and share as many
    words as the corpus has.  No target exceeds ``max_repeats`` times the source's size; what is
    over is shared again by weight.  This settles at ``min(limit, level * weight)`` with one
    level for all, which is found from the sources in order of limit per weight.
    """
    totals = sizes.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod("number", F.lit(len(weights))) + 1)
    totals = (totals.withColumn("number", number).withColumn("weight", weight.cast("double"))
              .withColumn("limit", F.col("source_size") * F.lit(max_repeats)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    used = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.partitionBy()
    level = (F.sum("source_size").over(everywhere) - used) / left
    reached = F.when(F.col("limit") / F.col("weight") >= F.col("level"), F.col("level"))
    return (totals.withColumn("level", level).withColumn("level", F.max(reached).over(everywhere))
            .withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")))
            .select("source", "number", "source_size", "target"))


def mix_sources(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3, block_words: int = 256,
                shard_blocks: int = 4096, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The mix and the documents that it draws on.

    Returns ``(pieces, sizes)``.  ``sizes`` has a row per document: ``id, source, size``
    (words), the source's ``number``, ``source_size`` and ``target``, and ``start``, where
    its words begin in the source.  ``pieces`` has a row per document and block taken:
    ``number, start`` (which name the document), ``shard, position`` (where the block goes),
    ``pass`` (0 for the first use of the block), ``first_word`` (from 0) and ``words``.

    Every source gives exactly its rounded target, and no word is taken more than
    ``max_repeats`` times.  Documents without words give nothing.  Null is a source of its own.
    """
    sizes = stored(docs.select(
        F.col(id).alias("id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ), "mix_sizes")
    targets = stored(source_targets(sizes, "source", "size", weights, max_repeats), "mix_targets")
    sizes = running_total(sizes, "source", "size", ["id", "size"], "start")
    sizes = stored(sizes.join(targets.withColumnRenamed("source", "_source"),
                              F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mix_documents")

    block = F.lit(block_words)
    last_block = F.col("start") + F.col("size") - 1
    parts = (sizes.where("size > 0").select("number", "start", "size", F.explode(F.sequence(
        F.floor(F.col("start") / block), F.floor(last_block / block))).alias("block")))

    wanted = F.round("target").cast("long")
    filled = targets.where("source_size > 0").select(
        "number", "source_size", F.floor(wanted / F.col("source_size")).alias("passes"),
        F.pmod(wanted, F.col("source_size")).alias("rest"),
        F.ceil(F.col("source_size") / block).alias("blocks"),
    )
    # The last block of a source may be short; blocks after it begin that much earlier.
    filled = (filled.withColumn("short", F.col("blocks") * block - F.col("source_size"))
              .withColumn("short_at", shuffled_index(F.col("blocks") - 1, F.col("blocks"), F.col("number"), seed, True))
              .withColumn("partial", F.ceil(F.col("rest") / block))
              .withColumn("partial", F.when(F.col("short_at") < F.col("partial"),
                                            F.ceil((F.col("rest") + F.col("short")) / block)).otherwise(F.col("partial")))
              .withColumn("slots", F.col("passes") * F.col("blocks") + F.col("partial")))
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    filled = (filled.withColumn("first_slot", F.coalesce(F.sum("slots").over(before), F.lit(0)))
              .withColumn("all_slots", F.sum("slots").over(Window.partitionBy())).where("slots > 0"))
    runs = filled.withColumn("run", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / F.lit(SLOTS_PER_ROW)))))
    # A few bytes for each run become many slots: keep all tasks, and never take the slots for a small table.
    runs = runs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "number", "run")
    slot = F.explode(F.sequence(F.col("run") * SLOTS_PER_ROW,
                                F.least((F.col("run") + 1) * SLOTS_PER_ROW, F.col("slots")) - 1))
    slots = runs.withColumn("slot", slot)
    turn = F.pmod("slot", F.col("blocks"))
    begins = turn * block - F.when(turn > F.col("short_at"), F.col("short")).otherwise(F.lit(0))
    whole = F.floor(F.col("slot") / F.col("blocks")) < F.col("passes")
    slots = slots.select(
        "number", shuffled_index(turn, F.col("blocks"), F.col("number"), seed).alias("block"),
        F.floor(F.col("slot") / F.col("blocks")).alias("pass"),
        F.when(whole, block).otherwise(F.least(block, F.col("rest") - begins)).cast("long").alias("take"),
        shuffled_index(F.col("first_slot") + F.col("slot"), F.col("all_slots"), F.lit(0), seed).alias("position"),
    )
    start = F.greatest(F.col("start"), F.col("block") * block)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block + F.col("take"))
    pieces = parts.join(slots.hint("merge"), ["number", "block"]).where(end > start).select(
        "number", "start", F.floor(F.col("position") / F.lit(shard_blocks)).alias("shard"), "position", "pass",
        (start - F.col("start")).alias("first_word"), (end - start).alias("words"),
    )
    return pieces, sizes


def words_taken(spark, folder: str) -> DataFrame:
    """How many words of each document of the ``documents`` table the mix of its sources takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces, sizes = mix_sources(docs)
    taken = pieces.groupBy("number", "start").agg(F.sum("words").alias("taken"))
    sizes = sizes.withColumn("_start", F.when(F.col("size") > 0, F.col("start")))
    taken = taken.withColumnRenamed("start", "_start")
    return sizes.join(taken, ["number", "_start"], "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document appears once for each pass that takes words from it.  It keeps its whole text
    if the pass takes all its words; else its text is the words taken, joined by spaces.
    Documents that give no words are not in the mix.  ``options`` are those of
    :func:`mix_sources`.
    """
    row, parts, whole, words = (unused(docs, name) for name in ("row", "parts", "whole", "words"))
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "mix_input")
    pieces, sizes = mix_sources(rows, row, text, source, **options)
    taken = pieces.groupBy("number", "start", "pass").agg(
        F.sum("words").alias("taken"), F.array_sort(F.collect_list(F.struct("first_word", "words"))).alias("parts"))
    taken = taken.join(sizes.where("size > 0"), ["number", "start"]).select(
        F.col("id").alias(row), F.col("parts").alias(parts), (F.col("taken") == F.col("size")).alias(whole))
    mixed = rows.join(taken, row).withColumn(words, F.when(~F.col(whole), F.regexp_extract_all(text, F.lit(WORD), F.lit(0))))
    cut = F.array_join(F.flatten(F.transform(
        parts, lambda p: F.slice(words, p["first_word"].cast("int") + 1, p["words"].cast("int")))), " ")
    return mixed.withColumn(text, F.when(F.col(whole), F.col(text)).otherwise(cut)).select(docs.columns)
