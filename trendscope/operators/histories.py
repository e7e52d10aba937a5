"""Which repository bore a name at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendscope.functions.periods import event_seconds

DAY = 86_400


def name_holders(sightings: DataFrame) -> DataFrame:
    """``repo_name, repo_id, since, until``: the spans in which each name belonged to one repository.

    ``sightings`` has ``repo_name, repo_id, seconds``.  A name belongs to the repository last seen under it; of
    several in one second to the smallest number.  Days on which a name had one holder count as one
    sighting, so even the busiest repository has few rows to put in order.
    """
    sightings = sightings.withColumn("day", F.floor(F.col("seconds") / DAY))
    days = sightings.groupBy("repo_name", "day").agg(
        F.min("repo_id").alias("repo_id"), F.max("repo_id").alias("other"), F.min("seconds").alias("seconds"))
    mixed = sightings.join(days.where("repo_id < other").select("repo_name", "day"), ["repo_name", "day"], "left_semi")
    points = days.where("repo_id = other").select("repo_name", "seconds", "repo_id").unionByName(
        mixed.groupBy("repo_name", "seconds").agg(F.min("repo_id").alias("repo_id")))
    name = Window.partitionBy("repo_name").orderBy("seconds")
    changed = ~F.col("repo_id").eqNullSafe(F.lag("repo_id").over(name))
    return points.select("*", changed.alias("changed")).where("changed").select(
        "repo_name", "repo_id", F.col("seconds").alias("since"), F.lead("seconds").over(name).alias("until"))


def resolve_event_repos(events: DataFrame, archive: DataFrame) -> DataFrame:
    """``event_id, created_at, repo_name, repo_id, latest_name`` for every one of ``events``.

    ``repo_id`` is the repository that bore the name when the event happened, as seen in the raw
    archive, and ``latest_name`` the name it was last seen under.  Both are null if the name had not been
    seen by then or the event has no zoned time.
    """
    seen = archive.select(F.col("repo.name").alias("repo_name"), F.col("repo.id").alias("repo_id"),
                          event_seconds("created_at").alias("seconds")).where("repo_name <> ''").dropna()
    last = seen.groupBy("repo_id", "repo_name").agg((-F.max("seconds")).alias("minus"))
    latest = last.groupBy("repo_id").agg(F.min(F.struct("minus", "repo_name"))["repo_name"].alias("latest_name"))
    holders = name_holders(seen).join(latest, "repo_id").withColumnRenamed("repo_name", "_name")
    at = F.col("_seconds")
    held = (F.col("repo_name") == F.col("_name")) & (at >= F.col("since")) & (F.col("until").isNull() | (at < F.col("until")))
    return events.withColumn("_seconds", event_seconds("created_at")).join(holders, held, "left").select(
        "event_id", "created_at", "repo_name", "repo_id", "latest_name")
