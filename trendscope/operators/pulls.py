"""How long pull requests stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendscope.operators.developers import repo_languages
from trendscope.operators.durations import median_hours


def pull_requests(steps: DataFrame) -> DataFrame:
    """``repo_name, number, time, millis``: every opened pull request and how long it was open.

    It opens with its first ``opened`` step and closes with the first ``closed`` step that is not
    earlier; ``millis`` is null if there is none.  ``time`` is the quarter of the opening.
    """
    steps = steps.where(F.col("action").isin("opened", "closed")).distinct()
    opening = F.min(F.when(F.col("action") == "opened", F.struct("seconds", "time")))
    steps = steps.withColumn("opening", opening.over(Window.partitionBy("repo_name", "number")))
    closing = (F.col("action") == "closed") & (F.col("seconds") >= F.col("opening.seconds"))
    open_for = F.min(F.when(closing, F.col("seconds") - F.col("opening.seconds"))) * 1000
    return steps.where("opening is not null").groupBy("repo_name", "number", F.col("opening.time").alias("time")).agg(
        open_for.alias("millis"))


def pull_request_turnaround(steps: DataFrame, main: DataFrame) -> DataFrame:
    """``time, language, opened, closed, median_hours`` by the quarter in which pull requests open.

    A pull request belongs to every distinct main language of its repository.
    """
    pulls = pull_requests(steps).join(repo_languages(main), "repo_name")
    counts = pulls.groupBy("time", "language").agg(F.count(F.lit(1)).alias("opened"), F.count("millis").alias("closed"))
    return counts.join(median_hours(pulls, ["time", "language"]), ["time", "language"], "left")
