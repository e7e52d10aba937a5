"""The raw event archive: hourly files of JSON events named ``YYYY-MM-DD-H.json.gz``.

Archive rows carry ``event_id, event_type, created_at, repo{id,name,url}, actor{id,login},
payload, public, source_file``, where ``source_file`` is the name of the hourly file the
row came from (hour not zero-padded, UTC).  The JSON reader takes a fixed schema, so
nothing is inferred and only the needed fields are materialised; gzip files are
decompressed by the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.functions.periods import file_hour_epoch
from trendscope.sources.checked import REASON, RECORD, Checked
from trendscope.sources.event_lines import EVENT_COLUMNS

# Field names and types of one archive event as written in the JSON files.
RAW_EVENT_SCHEMA = (
    "id STRING, type STRING, created_at STRING, "
    "repo STRUCT<id: BIGINT, name: STRING, url: STRING>, "
    "actor STRUCT<id: BIGINT, login: STRING>, payload STRING, public BOOLEAN, "
    "_corrupt_record STRING"
)
ARCHIVE_COLUMNS = (
    "event_id", "event_type", "created_at", "repo", "actor", "payload", "public", "source_file",
)
# The event types the scores are built from.
SCORED_TYPES = ("PushEvent", "PullRequestEvent", "IssuesEvent", "WatchEvent")


def _blank(c):
    return c.isNull() | (c == "")


def read_archive_json(spark: SparkSession, path: str) -> Checked:
    """Read archive JSON lines into archive rows; unreadable lines are rejects.

    A line is unusable when it is not a JSON object or lacks ``id``, ``created_at``,
    ``repo.name`` or ``type``.
    """
    raw = spark.read.schema(RAW_EVENT_SCHEMA).option("mode", "PERMISSIVE").json(path)
    return check_archive_json(raw.withColumn("source_file", F.col("_metadata.file_name")))


def check_archive_json(raw: DataFrame) -> Checked:
    """Rules of ``read_archive_json`` over rows already read with ``RAW_EVENT_SCHEMA``."""
    reason = (
        F.when(F.col("_corrupt_record").isNotNull(), F.lit("not a JSON object"))
        .when(
            F.col("id").isNull() | F.col("created_at").isNull()
            | F.col("repo.name").isNull() | F.col("type").isNull(),
            F.lit("missing id, created_at, repo.name or type"),
        )
    )
    parsed = raw.select(
        F.col("id").alias("event_id"),
        F.col("type").alias("event_type"),
        "created_at", "repo", "actor", "payload", "public", "source_file",
        F.coalesce(F.col("_corrupt_record"), F.to_json(F.struct("id", "type", "created_at", "repo"))).alias(RECORD),
        reason.alias(REASON),
    )
    return Checked(parsed, "hub_events", ARCHIVE_COLUMNS)


def project_event_fields(archive: DataFrame) -> DataFrame:
    """Event id, creation time as written, nested repository name and type."""
    return archive.select(
        "event_id", "created_at", F.col("repo.name").alias("repo_name"), "event_type"
    )


def filter_event_types(archive: DataFrame, types=SCORED_TYPES) -> DataFrame:
    """Archive rows whose type is one of ``types``, exact and case-sensitive."""
    if isinstance(types, str):
        types = (types,)
    return archive.where(F.col("event_type").isin(list(types)))


def clean_archive(archive: DataFrame, types=SCORED_TYPES) -> Checked:
    """Reduce archive rows to the four event fields of the kept types.

    Rows of other types (and of a null type) are not records of the cleaned output.  A
    kept-type row whose id, time, repository or repository name is null or empty is a
    reject.
    """
    kept = filter_event_types(archive, types)
    repo_name = F.col("repo.name")
    reason = F.when(
        _blank(F.col("event_id")) | _blank(F.col("created_at"))
        | F.col("repo").isNull() | _blank(repo_name),
        F.lit("missing event_id, created_at or repo.name"),
    )
    parsed = kept.select(
        "event_id", "created_at", repo_name.alias("repo_name"), "event_type",
        F.to_json(F.struct(*[c for c in ARCHIVE_COLUMNS if c != "payload"])).alias(RECORD),
        reason.alias(REASON),
    )
    return Checked(parsed, "hub_events", EVENT_COLUMNS)


def _hour_of(text: str) -> int:
    """Hours since the epoch of ``YYYY-MM-DD-H`` (UTC)."""
    day, _, hour = text.rpartition("-")
    d = _dt.date.fromisoformat(day)
    return (d - _dt.date(1970, 1, 1)).days * 24 + int(hour)


def select_archive_hours(archive: DataFrame, first: str | None = None,
                         last: str | None = None) -> DataFrame:
    """Rows whose archive file names an hour from ``first`` to ``last`` (``YYYY-MM-DD-H``).

    Hours compare as times, so ``2016-03-05-10`` follows ``2016-03-05-9``.  Late rows
    belong to the file they arrived in, whatever their ``created_at``.
    """
    hour = file_hour_epoch("source_file")
    cond = hour.isNotNull()
    if first is not None:
        cond = cond & (hour >= F.lit(_hour_of(first)))
    if last is not None:
        cond = cond & (hour <= F.lit(_hour_of(last)))
    return archive.where(cond)


def read_hourly_archive(spark: SparkSession, folder: str, first: str | None = None,
                        last: str | None = None) -> Checked:
    """Read the hourly files of ``folder`` whose names fall in the hour range.

    The range becomes a filter on the file-name metadata column, which Spark applies
    while listing files, so files outside the range are never opened.
    """
    checked = read_archive_json(spark, folder)
    return Checked(select_archive_hours(checked.parsed, first, last), checked.source, checked.columns)
