"""Events labelled with the main language of their repository, and their counts.

Counting works on pre-aggregated events: events are first counted per repository,
metric and period, and only those counts are joined to the repository languages.  The
count per repository collapses a very active repository (one repository can hold a
large share of all events) to a handful of rows before the join, so the join neither
skews nor moves every event across the network.  A repository listed twice still
multiplies its events, because each listing joins the same count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.functions.periods import hour_key, month_key, quarter_key
from trendscope.sources.archive import SCORED_TYPES

# Score table fed by each scored event type.
METRIC_BY_TYPE = {
    "PushEvent": "NumPush",
    "PullRequestEvent": "NumPR",
    "IssuesEvent": "NumIssue",
    "WatchEvent": "NumStar",
}
GRAINS = {"hour": hour_key, "month": month_key, "quarter": quarter_key}


def metric_of(event_type) -> F.Column:
    """Score table name of an event type (null for types that are not scored)."""
    expr = None
    for t, m in METRIC_BY_TYPE.items():
        expr = F.when(event_type == t, F.lit(m)) if expr is None else expr.when(event_type == t, F.lit(m))
    return expr


def join_event_language(events: DataFrame, main: DataFrame) -> DataFrame:
    """Each event once per listing of its repository (exact, case-sensitive name).

    This row-level join keeps every event, so it cannot pre-aggregate.  When the
    listings are large enough to need a sort-merge join, adaptive execution's skew
    handling splits the partition of a very active repository across tasks and
    repeats its one or two listings for each part.
    """
    return events.join(main.select("repo_name", "language", "bytes"), "repo_name").select(
        "event_id", "created_at", "repo_name", "event_type", "language", "bytes"
    )


def repo_period_counts(events: DataFrame, period=quarter_key, types=SCORED_TYPES) -> DataFrame:
    """Events per repository, metric and period (``repo_name, metric, time, n``)."""
    return (
        events.where(F.col("event_type").isin(list(types)))
        .select("repo_name", metric_of(F.col("event_type")).alias("metric"),
                period(F.col("created_at")).alias("time"))
        .groupBy("repo_name", "metric", "time")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def labelled_counts(events: DataFrame, main: DataFrame, period=quarter_key,
                    types=SCORED_TYPES) -> DataFrame:
    """Per-repository counts joined to every listing: ``repo_name, metric, time, language, n``."""
    return label_repo_counts(repo_period_counts(events, period, types), main)


def label_repo_counts(repo_counts: DataFrame, main: DataFrame) -> DataFrame:
    """Join per-repository counts (``repo_name, metric, time, n``) to every kept listing."""
    return repo_counts.join(main.select("repo_name", "language"), "repo_name")


def sum_labelled(labelled: DataFrame) -> DataFrame:
    """``metric, time, language, n`` totals of labelled per-repository counts."""
    return labelled.groupBy("metric", "time", "language").agg(F.sum("n").alias("n"))


def count_events(events: DataFrame, main: DataFrame, period=quarter_key,
                 types=SCORED_TYPES) -> DataFrame:
    """Labelled events per metric, period and main language (``metric, time, language, n``)."""
    return sum_labelled(labelled_counts(events, main, period, types))


def min_support(counts: DataFrame, min_count: int = 100) -> DataFrame:
    """Cells with at least ``min_count`` events."""
    return counts.where(F.col("n") >= F.lit(min_count))


def merge_counts(*partials: DataFrame) -> DataFrame:
    """Add partial counts by metric, period and language; a missing side counts 0."""
    merged = partials[0].select("metric", "time", "language", "n")
    for p in partials[1:]:
        merged = merged.unionByName(p.select("metric", "time", "language", "n"))
    return merged.groupBy("metric", "time", "language").agg(F.sum("n").alias("n"))


def catalog_languages(catalog: DataFrame) -> DataFrame:
    """Display names of the catalog's languages, as ``language``."""
    return catalog.where(F.col("kind") == "language").select(F.col("name").alias("language")).distinct()


def semi_join_catalog(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows whose language is a catalog language name (exact).

    The catalog is tiny; Spark's size estimate makes this a broadcast semi-join.
    """
    return counts.join(catalog_languages(catalog), "language", "left_semi").select(*counts.columns)


def event_activity(events: DataFrame, main: DataFrame, event_type: str,
                   grain: str = "quarter", min_count: int = 100) -> DataFrame:
    """Supported counts of one event type per period and main language; no catalog filter."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    counts = (
        repo_period_counts(events, GRAINS[grain], (event_type,))
        .join(main.select("repo_name", "language"), "repo_name")
        .groupBy(F.col("time").alias("period"), "language")
        .agg(F.sum("n").alias("n"))
    )
    return counts.where(F.col("n") >= F.lit(min_count))


def hourly_activity_counts(events: DataFrame, main: DataFrame) -> DataFrame:
    """Labelled events per metric, hour key and language; no threshold or catalog."""
    return count_events(events, main, hour_key).select(
        "metric", F.col("time").alias("hour"), "language", "n"
    )


def active_repos_by_language(events: DataFrame, main: DataFrame, approx: bool = False,
                             lg_k: int = 14) -> DataFrame:
    """Distinct active repositories and events per quarter and main language.

    With ``approx=True`` the distinct count comes from a mergeable HyperLogLog sketch
    (Apache DataSketches, ``2**lg_k`` registers) built per task and merged per group,
    so no group ever holds its set of names.  The sketch keeps small sets as exact
    hash lists and switches to registers only for large ones; at ``lg_k=14`` the
    relative standard error is under 1%, so estimates stay well inside 5%.
    """
    labelled = labelled_counts(events, main)
    repos = (F.hll_sketch_estimate(F.hll_sketch_agg("repo_name", lg_k)).cast("double") if approx
             else F.count_distinct("repo_name"))
    return labelled.groupBy("time", "language").agg(
        repos.alias("repos"), F.sum("n").alias("events")
    )
