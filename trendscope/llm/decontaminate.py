"""Benchmark passages in training documents, found through spaced seeds."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscope.llm.running import unused
from trendscope.workspace import stored

#: Seeds of benchmarks up to this number are broadcast (16 MB); more are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000


def words_of(text: str) -> Column:
    """Runs of letters and digits, lower-cased."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def masks(length: int, changed: int) -> list[list[int]]:
    """Choices of places in a window of ``length`` words; any ``changed`` places leave one choice untouched.

    The places are dealt into two groups more than may change, and each choice leaves out ``changed`` groups.
    """
    groups = min(length, changed + 2)
    return [[p for p in range(length) if p % groups not in left_out]
            for left_out in combinations(range(groups), changed)]


def seeds(texts: DataFrame, lengths: list[int], similarity: float) -> DataFrame:
    """``id, at, seed``: the hashes of every mask of the windows of each length, at every word of ``words``."""
    hashed = texts.select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    places = F.when(F.size("hashes") > 0, F.sequence(F.lit(1), F.size("hashes")))
    windows = hashed.select("id", F.posexplode_outer(F.transform(
        places, lambda i: F.slice("hashes", i, F.lit(max(lengths))))).alias("at", "window"))
    keys = [F.when(F.size("window") >= n, F.xxhash64(F.lit(n), F.lit(k), *(F.get("window", F.lit(p)) for p in mask)))
            for n in lengths for k, mask in enumerate(masks(n, n - ceil(n * similarity)))]
    return windows.select("id", "at", F.explode(F.array(*keys)).alias("seed")).where("seed is not null")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = 13,
                       similarity: float = 0.8) -> DataFrame:
    """``id, item_id, same_words, compared_words``: documents that hold a passage of a benchmark item.

    A document and an item overlap if, laid on each other at some place, ``window``
    consecutive words (all words of a shorter item) agree in at least ``similarity`` of their
    places.  Where a mask of the document meets one of the item, the texts are laid on each
    other there and compared in full.  Each pair has one row, for its best place.

    Every such pair is found: the masks cover all choices of words that may differ.  Empty
    items match nothing.  Items and documents with equal ids are one item or document.
    """
    items = stored(benchmark.select(F.col(item_id).alias("item"), words_of(item_text).alias("item_words"))
                   .where(F.size("item_words") > 0), "benchmark_items")
    compared = F.least(F.size("item_words"), F.lit(window))
    lengths = sorted(r[0] for r in items.select(compared).distinct().collect()) or [window]  # at most ``window``
    wanted = reduce(DataFrame.unionByName, (seeds(items.where(compared == n).select(
        F.struct("item", F.size("item_words").alias("length")).alias("id"), F.col("item_words").alias("words"),
    ), [n], similarity) for n in lengths))
    wanted = stored(wanted.groupBy("seed", "id.item", "id.length").agg(F.collect_set("at").alias("item_ats")),
                    "benchmark_seeds")
    if wanted.count() <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    found = seeds(docs.select(F.col(id).alias("id"), words_of(text).alias("words")), lengths, similarity)
    hits = (found.join(wanted, "seed").select("id", "item", "length", "at", F.explode("item_ats").alias("item_at"))
            .select("id", "item", "length", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    hits = hits.groupBy("id").agg(F.collect_list(F.struct("item", "length", "shift")).alias("hits"))
    hits = stored(hits.withColumnRenamed("id", "_id"), "benchmark_hits")

    def beside(hit: Column) -> Column:  # the document's words that lie on the item
        first = F.greatest(hit["shift"], F.lit(0))
        return hit.withField("passage", F.slice("words", first + 1, hit["shift"] + hit["length"] - first))

    laid = (docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
            .join(hits, F.col("id").eqNullSafe(F.col("_id"))).select("id", words_of("text").alias("words"), "hits")
            .select("id", F.explode_outer(F.transform("hits", beside)).alias("hit")).select("id", "hit.*"))
    here = F.slice("item_words", F.greatest(-F.col("shift"), F.lit(0)) + 1, F.size("passage"))
    least = F.least(F.col("length"), F.lit(window))
    laid = laid.join(items, "item").select("id", "item", least.alias("least"), F.zip_with(
        "passage", here, lambda a, b: F.when(a == b, 1).otherwise(0)).alias("same")).where("size(same) >= least")
    runs = F.transform(F.sequence(F.lit(0), F.size("same") - F.col("least")), lambda i: F.aggregate(
        F.slice("same", i + 1, F.col("least")), F.lit(0), lambda total, x: total + x))
    best = laid.select("id", "item", "least", F.array_max(runs).alias("same_words")).where(
        F.col("same_words") >= F.col("least") * F.lit(similarity))
    return best.groupBy(F.col("id").alias(id), F.col("item").alias(item_id)).agg(
        F.max("same_words").alias("same_words"), F.max("least").alias("compared_words"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least_words: int = 8, **options) -> DataFrame:
    """``docs`` without the rows that hold a passage of a benchmark item, whatever their ids.

    Items of fewer than ``least_words`` words, such as "Yes", occur in many clean texts and remove nothing.
    """
    row = unused(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "benchmark_input")
    leaked = benchmark_overlaps(rows, benchmark, row, **options).where(F.col("compared_words") >= least_words)
    return rows.join(leaked.select(row), row, "left_anti").select(docs.columns)


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Documents of the ``documents`` table that hold a passage of a ``benchmark`` item, with the item."""
    return benchmark_overlaps(spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
