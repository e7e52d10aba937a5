"""When repositories gained stars faster than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendscope.functions.periods import event_time_ok


def star_surges(archive: DataFrame) -> DataFrame:
    """``repo_name, stars, first_day, last_day, surge_stars, gain`` of each repository's strongest surge.

    A surge is the span of days whose stars exceed the repository's average pace by most; of equal ones
    the shortest, then the earliest.  Each developer counts once for a repository, on their first day.

    Gains are compared as whole numbers: times the days of the repository's life.  A running minimum
    finds the best first day for every last day, over one row for each day with a star.
    """
    stars = archive.where((F.col("event_type") == "WatchEvent") & F.col("actor.id").isNotNull() & (F.col("repo.name") != "")
                          & event_time_ok("created_at"))
    first = stars.groupBy(F.col("repo.name").alias("repo_name"), F.col("actor.id").alias("who")).agg(
        F.min(F.substring("created_at", 1, 10)).alias("day"), F.max(F.substring("created_at", 1, 10)).alias("latest"))
    days = first.groupBy("repo_name", F.unix_date(F.col("day").cast("date")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    last = first.agg(F.unix_date(F.max("latest").cast("date"))).first()[0]

    repo = Window.partitionBy("repo_name")
    so_far = repo.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.select("*", F.sum("n").over(repo).alias("stars"), F.sum("n").over(so_far).alias("upto"),
                       (F.lit(last) - F.min("day").over(repo) + 1).cast("long").alias("life"))
    pace = F.col("stars") * F.col("day")
    start = F.struct((F.col("life") * (F.col("upto") - F.col("n")) - pace).alias("level"),
                     (-F.col("day")).alias("minus"), (F.col("upto") - F.col("n")).alias("before"))
    spans = days.select("*", F.min(start).over(so_far).alias("start"))
    gain = F.col("life") * F.col("upto") - pace - F.col("stars") - F.col("start.level")
    span = F.struct(gain.alias("gain"), (-F.col("start.minus") - F.col("day")).alias("shortness"), (-F.col("day")).alias("minus"),
                    (F.col("upto") - F.col("start.before")).alias("stars"))
    best = spans.groupBy("repo_name", "stars", "life").agg(F.max(span).alias("best"))
    day = -F.col("best.minus")
    return best.select("repo_name", "stars", F.date_from_unix_date(day + F.col("best.shortness")).alias("first_day"),
                       F.date_from_unix_date(day).alias("last_day"), F.col("best.stars").alias("surge_stars"),
                       (F.col("best.gain") / F.col("life")).alias("gain"))
