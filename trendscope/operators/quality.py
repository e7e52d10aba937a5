"""Data-quality reports on the raw inputs: repeats, late arrivals, unmatched names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.functions.periods import event_hour_epoch, event_time_ok, file_hour_epoch, quarter_key


def event_type_mix(archive: DataFrame) -> DataFrame:
    """Rows and distinct ids per quarter and event type as written (null is a group)."""
    return (
        archive.where(event_time_ok(F.col("created_at")))
        .groupBy(quarter_key(F.col("created_at")).alias("time"), "event_type")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("event_id").alias("ids"))
    )


def duplicate_event_report(archive: DataFrame) -> DataFrame:
    """Event ids on two or more rows: copies, and how many distinct rows among them.

    Rows are compared by a SHA-256 fingerprint of all their columns, so only ids and
    32-byte digests are shuffled rather than whole rows with their payloads.
    """
    fingerprint = F.sha2(F.to_json(F.struct(*[F.col(c) for c in archive.columns])), 256)
    return (
        archive.select("event_id", fingerprint.alias("_fp"))
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("_fp").alias("variants"))
        .where(F.col("copies") >= 2)
    )


def late_event_report(archive: DataFrame) -> DataFrame:
    """Rows that arrived in the file of a later hour than the (UTC) hour they happened."""
    ev = event_hour_epoch(F.col("created_at"))
    fh = file_hour_epoch(F.col("source_file"))
    return (
        archive.select("event_id", "created_at", "source_file", ev.alias("_ev"), fh.alias("_fh"))
        .where(F.col("_ev").isNotNull() & F.col("_fh").isNotNull() & (F.col("_fh") > F.col("_ev")))
        .select("event_id", "created_at", "source_file",
                (F.col("_fh") - F.col("_ev")).cast("int").alias("lag_hours"))
    )


def unmatched_event_repos(events: DataFrame, repos: DataFrame) -> DataFrame:
    """Repositories named by events with no usable language listing.

    Events are counted per repository first (partial aggregation absorbs a very active
    repository), then anti-joined to the listed names; ``case_match`` tells whether a
    listing differs only in letter case.
    """
    per_repo = events.groupBy("repo_name").agg(F.count(F.lit(1)).alias("n"))
    listed = repos.select("repo_name").distinct()
    lowered = repos.select(F.lower("repo_name").alias("_lower")).distinct()
    unmatched = per_repo.join(listed, "repo_name", "left_anti")
    return unmatched.join(
        lowered, F.lower(unmatched["repo_name"]) == lowered["_lower"], "left"
    ).select("repo_name", "n", F.col("_lower").isNotNull().alias("case_match"))
