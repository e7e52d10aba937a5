"""Exact duplicates: equal texts, found by content hash and confirmed byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscope.workspace import stored


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest",
                     digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Rows with equal texts form a group; the row with the smallest id stays (or the
    largest, by ``keep``).  Grouping is by the 128-bit ``digest`` and, within one digest,
    by the bytes of the text, so texts whose digests collide stay apart.  Equal texts merge
    before they are shuffled, so a text with very many copies costs one row per task.

    A null text equals an empty one.  Rows that repeat an id and its text are one document
    twice: both count in ``group_size`` and have the same ``kept``.  Null ids never
    stand for a group that has another id.
    """
    rows = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.unhex(digest(F.col("text"))))
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    groups = rows.groupBy("digest", "text").agg(chosen("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.withColumn("text_sha256", F.sha2("text", 256))
    found = stored(groups.drop("text"), "exact_groups")
    if found.groupBy("digest").count().where("count > 1").isEmpty():
        members = rows.select("id", "digest").join(found, "digest")
    else:  # some digest stands for two texts: tell the members apart by the texts themselves
        members = rows.join(groups, ["digest", "text"])
    return members.select(F.col("id").alias(id), "keep_id", "group_size",
                          F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def latest_of_equals(spark, folder: str) -> DataFrame:
    """The document of largest id that stays for each text of the ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), keep="largest")
