"""Exact medians of durations for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000


def median_hours(rows: DataFrame, by: list[str], millis: str = "millis") -> DataFrame:
    """``by, median_hours``: the exact median of ``millis`` in hours, for groups with any value.

    Equal durations are counted together and the counts added up by whole hours.  These find the hour
    that holds the middle of a group; only its durations are put in order.  So no task sorts a
    whole group.  An even number of rows has the mean of the middle two.
    """
    counts = rows.where(F.col(millis).isNotNull()).groupBy(*by, F.col(millis).alias("_millis")).agg(
        F.count(F.lit(1)).alias("_n")).withColumn("_hour", F.floor(F.col("_millis") / HOUR))
    whole = Window.partitionBy(*by)
    size = F.sum("_n").over(whole)
    hours = counts.groupBy(*by, "_hour").agg(F.sum("_n").alias("_n"))
    hours = hours.withColumn("_upto", F.sum("_n").over(whole.orderBy("_hour"))).withColumn("_size", size)

    def middle(upto: str):  # holds the lower or the upper middle row
        lower, upper = F.floor((F.col("_size") + 1) / 2), F.floor(F.col("_size") / 2) + 1
        return (F.col(upto) >= lower) & (F.col(upto) - F.col("_n") < upper)

    hours = hours.where(middle("_upto")).select(*by, "_hour", "_size", (F.col("_upto") - F.col("_n")).alias("_before"))
    within = Window.partitionBy(*by, "_hour").orderBy("_millis")
    found = counts.join(hours, [*by, "_hour"]).withColumn("_upto", F.sum("_n").over(within) + F.col("_before"))
    return found.where(middle("_upto")).groupBy(*by).agg((F.avg("_millis") / HOUR).alias("median_hours"))
