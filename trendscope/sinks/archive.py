"""The raw event archive as a table split by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.functions.periods import event_time_ok
from trendscope.sinks.batches import add_files, of_finished
from trendscope.sources.tables import TABLE_SCHEMAS


def store_by_day(archive: DataFrame, path: str) -> int:
    """Add archive files to the table at ``path``, in folders by the day as written in ``created_at``.

    Rows without a readable time get the null day; late rows join those of their day.  Files may
    come one by one or many at once.  Those that are stored already are left out, so storing them
    again changes nothing.  Returns the number of new files.
    """
    def write(rows: DataFrame, batch: str) -> None:
        day = F.when(event_time_ok("created_at"), F.try_to_date(F.substring("created_at", 1, 10), "yyyy-MM-dd"))
        rows = rows.withColumn("event_date", day).withColumn("batch", F.lit(batch))
        # Files of even size: small days share a task, a large one is split.
        rows.hint("rebalance", F.col("event_date")).write.mode("append").partitionBy("event_date", "batch").parquet(
            f"{path}/days")

    return add_files(archive, path, write)


def read_days(spark: SparkSession, path: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Stored rows, of the days from ``first`` to ``last`` if given; files of other days are not opened."""
    rows = spark.read.schema(f"{TABLE_SCHEMAS['hub_events']}, event_date date, batch string").parquet(f"{path}/days")
    if first is not None:
        rows = rows.where(F.col("event_date") >= F.lit(first).cast("date"))
    if last is not None:
        rows = rows.where(F.col("event_date") <= F.lit(last).cast("date"))
    return of_finished(rows, path)
