"""The cleaned event checkpoint: headerless, unquoted ``id,created_at,repo,type`` lines.

A line is split at every comma.  Fields one to four are kept exactly as written and any
later fields are ignored.  A line is unusable when it has fewer than four fields, an
empty field among the first four, or a ``created_at`` whose first 19 characters are not a
real ``yyyy-MM-ddTHH:mm:ss`` time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.functions.periods import event_time_ok
from trendscope.sources.checked import REASON, RECORD, Checked, evaluate_once

EVENT_COLUMNS = ("event_id", "created_at", "repo_name", "event_type")


def event_fields_reason(event_id, created_at, repo_name, event_type):
    """Reason a four-field event is unusable, or null."""
    fields = [event_id, created_at, repo_name, event_type]
    missing = None
    for c in fields:
        missing = (c.isNull() | (c == "")) if missing is None else (missing | c.isNull() | (c == ""))
    return F.when(missing, F.lit("empty field")).when(
        ~event_time_ok(created_at), F.lit("unreadable created_at")
    )


def parse_event_lines(lines: DataFrame, column: str = "line") -> Checked:
    """Split checkpoint lines into the four event fields."""
    line = F.col(column)
    split = evaluate_once(lines, line.alias(RECORD), F.split(line, ",", -1).alias("_parts"))
    parts = F.col("_parts")
    fields = [F.get(parts, i).alias(name) for i, name in enumerate(EVENT_COLUMNS)]
    staged = split.select(RECORD, F.size(parts).alias("_n"), *fields)
    reason = F.when(F.col("_n") < 4, F.lit("fewer than four fields")).otherwise(
        event_fields_reason(*[F.col(c) for c in EVENT_COLUMNS])
    )
    parsed = staged.select(*EVENT_COLUMNS, RECORD, reason.alias(REASON))
    return Checked(parsed, "event_lines", EVENT_COLUMNS)


def read_event_lines(spark: SparkSession, path: str) -> Checked:
    """Read checkpoint text files (one event per line) from a file, folder or glob."""
    return parse_event_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def check_event_rows(events: DataFrame, source: str) -> Checked:
    """Apply the checkpoint reader's rules to four-field rows that are already split."""
    cols = [F.col(c) for c in EVENT_COLUMNS]
    parsed = events.select(
        *EVENT_COLUMNS,
        F.concat_ws(",", *cols).alias(RECORD),
        event_fields_reason(*cols).alias(REASON),
    )
    return Checked(parsed, source, EVENT_COLUMNS)
