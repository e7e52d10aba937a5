"""Running totals over groups of any size, and names for columns that pass through a user's table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, by: str, value: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with column ``name``: the sum of ``value`` over the rows of the same ``by`` that come before.

    The order is pseudorandom but repeatable: by a hash of the ``order`` columns.  Each
    group is cut along that hash into about sqrt(rows) buckets, so that no task ever
    sorts a whole group: buckets are summed first, then each is totalled from where
    the ones before it end.  ``rows`` is read three times and should be a stored table.
    """
    buckets = math.isqrt(rows.count()) + 1
    place = F.xxhash64(*order)
    rows = rows.withColumn("_place", place).withColumn("_bucket", F.pmod("_place", F.lit(buckets)))
    sums = rows.groupBy(by, "_bucket").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col(by).alias("_by"), F.col("_bucket").alias("_b"),
                       F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(by, "_bucket").orderBy("_place", *order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum(value).over(within), F.lit(0)) + F.col("_start")
    joined = rows.join(sums, (F.col("_bucket") == F.col("_b")) & F.col(by).eqNullSafe(F.col("_by")))
    return joined.withColumn(name, total).drop("_place", "_bucket", "_b", "_by", "_start")


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as tell it from the columns of ``df``."""
    while name.lower() in {c.lower() for c in df.columns}:
        name = f"_{name}"
    return name
