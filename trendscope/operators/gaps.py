"""Hours whose archive files are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendscope.functions.periods import event_hour_epoch, file_hour_epoch, hour_label


def archive_gaps(archive: DataFrame) -> DataFrame:
    """``first_hour, last_hour, hours, late_events`` of each run of hours that no file of the archive names.

    ``late_events`` counts the rows that happened in these hours and so came in another file.  Rows are
    first reduced to hours, so what is put in order grows with the years covered, not with the archive.
    """
    named = F.col("source_file").rlike(r"^\d{4}-\d{2}-\d{2}-(\d|1\d|2[0-3])\.json\.gz$")
    hours = archive.where(named).select(file_hour_epoch("source_file").alias("hour")).distinct().dropna()
    following = F.lead("hour").over(Window.orderBy("hour"))
    gaps = hours.select((F.col("hour") + 1).alias("first"), (following - 1).alias("last")).where("last >= first")
    events = archive.groupBy(event_hour_epoch("created_at").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    missing = gaps.select("first", "last", F.explode(F.sequence("first", "last")).alias("hour")).join(events, "hour", "left")
    return missing.groupBy("first", "last").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("late_events")).select(
        hour_label("first").alias("first_hour"), hour_label("last").alias("last_hour"),
        (F.col("last") - F.col("first") + 1).alias("hours"), "late_events")
