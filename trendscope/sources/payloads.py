"""What the payloads of archived events say: commits of pushes, steps of pull requests.

A payload is the JSON text of one event.  It is parsed once, into Spark's VARIANT type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscope.functions.periods import event_seconds, event_time_ok, quarter_key
from trendscope.sources.archive import filter_event_types
from trendscope.sources.checked import REASON, RECORD, Checked, json_value

PUSH_COLUMNS = ("event_id", "repo_name", "time", "developer", "commits")
PULL_COLUMNS = ("repo_name", "number", "action", "seconds", "time")


def _quarter() -> Column:
    return F.when(event_time_ok("created_at"), quarter_key("created_at"))


def _with_payload(events: DataFrame) -> DataFrame:
    """``events`` with ``_payload`` as VARIANT; null unless the text is exactly one JSON value."""
    return events.select("*", F.inline(F.array(F.struct(json_value("payload").alias("_payload")))))


def parse_pushes(archive: DataFrame) -> Checked:
    """Pushes of the raw archive: their quarter, who pushed (``actor.id``) and the commits' hashes.

    A push without a repository name or a readable time is a reject.  One whose payload is not
    JSON or lists no commits has no ``commits``; commits without a hash are null entries.
    """
    events = _with_payload(filter_event_types(archive, "PushEvent"))
    name = F.col("repo.name")
    reason = F.when(F.coalesce(name, F.lit("")) == "", F.lit("missing repo.name")).when(
        ~event_time_ok("created_at"), F.lit("unreadable created_at"))
    commits = F.expr("transform(try_variant_get(_payload, '$.commits', 'array<variant>'), "
                     "c -> try_variant_get(c, '$.sha', 'string'))")
    parsed = events.select(
        "event_id", name.alias("repo_name"), _quarter().alias("time"),
        F.col("actor.id").alias("developer"), commits.alias("commits"),
        F.to_json(F.struct(*archive.columns)).alias(RECORD), reason.alias(REASON))
    return Checked(parsed, "hub_events", PUSH_COLUMNS)


def parse_pull_requests(archive: DataFrame) -> Checked:
    """Steps of pull requests: which one (``repo_name, number``), what was done and when.

    ``seconds`` is the UTC time and ``time`` the quarter as written.  A row without a zoned time,
    or whose payload does not give an action and an integer number, is a reject.
    """
    events = _with_payload(filter_event_types(archive, "PullRequestEvent"))
    number = F.expr("if(schema_of_variant(try_variant_get(_payload, '$.number')) = 'BIGINT', "
                    "try_variant_get(_payload, '$.number', 'bigint'), null)")
    action = F.expr("if(schema_of_variant(try_variant_get(_payload, '$.action')) = 'STRING', "
                    "try_variant_get(_payload, '$.action', 'string'), null)")
    parsed = events.select(
        F.col("repo.name").alias("repo_name"), number.alias("number"), action.alias("action"),
        event_seconds("created_at").alias("seconds"), _quarter().alias("time"),
        F.to_json(F.struct(*archive.columns)).alias(RECORD))
    reason = (F.when(F.col("repo_name").isNull(), F.lit("missing repo.name"))
              .when(F.col("seconds").isNull(), F.lit("unreadable created_at"))
              .when(F.col("number").isNull() | F.col("action").isNull(), F.lit("payload without action and number")))
    return Checked(parsed.withColumn(REASON, reason), "hub_events", PULL_COLUMNS)
