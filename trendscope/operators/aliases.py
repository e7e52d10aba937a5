"""Repositories that have been renamed, told by the number that stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.functions.periods import event_seconds, utc_text


def repo_aliases(archive: DataFrame, main: DataFrame) -> DataFrame:
    """``repo_id, repo_name, events, first_seen, last_seen, listed_name`` for every name of a repository.

    ``listed_name`` is the name under which the language data lists the repository: of several, the
    one seen last, then the first by name; null if there is none.  Rows without a number, a name
    or a zoned time are left out.
    """
    seen = archive.select(F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("repo_name"),
                          event_seconds("created_at").alias("at")).dropna()
    names = seen.groupBy("repo_id", "repo_name").agg(
        F.count(F.lit(1)).alias("events"), F.min("at").alias("first"), F.max("at").alias("last"))
    listed = names.join(main.select("repo_name"), "repo_name", "left_semi").groupBy("repo_id").agg(
        F.min(F.struct((-F.col("last")).alias("minus"), "repo_name"))["repo_name"].alias("listed_name"))
    return names.join(listed, "repo_id", "left").select(
        "repo_id", "repo_name", "events", utc_text("first").alias("first_seen"), utc_text("last").alias("last_seen"),
        "listed_name")
