"""The scoring job: seven quarterly tables from events, repository languages and posts.

- ``NumPush``, ``NumPR``, ``NumIssue``, ``NumStar``: share of each catalog language in
  pushes, pull requests, issues and stars, by the main language of the repository.
- ``NumPost`` and ``Tech``: share of tag mentions among catalog languages and among
  front-end technologies in Q&A posts.
- ``LangCombined``: the five language tables blended with weights.

Despite their names the tables hold percentages.  The events are joined to the
repositories once for all four event types, and the five language tables are combined
in one aggregate.  Unusable input records are left out of every count and returned by
``quarantine``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.functions.periods import quarter_key
from trendscope.functions.tags import parse_tags
from trendscope.operators.activity import (
    count_events, label_repo_counts, metric_of, min_support, semi_join_catalog, sum_labelled,
)
from trendscope.operators.posts import (
    QUARTER_RULES, count_tags, filter_min_period, named_post_counts, post_periods,
)
from trendscope.operators.repos import repo_main_languages
from trendscope.operators.scoring import (
    DEFAULT_WEIGHTS,
    combine_scores,
    percent_share,
    score_documents,
)
from trendscope.sinks.documents import DocumentStore
from trendscope.sinks.text import write_score_text
from trendscope.sources.archive import SCORED_TYPES
from trendscope.sources.checked import REASON, RECORD, Checked
from trendscope.sources.tables import Inputs
from trendscope.workspace import run_side_by_side

# The seven published tables, in publication order.
TABLE_NAMES = ("Tech", "LangCombined", "NumPost", "NumPush", "NumPR", "NumIssue", "NumStar")
ACTIVITY_TABLES = ("NumPush", "NumPR", "NumIssue", "NumStar")


@dataclass(frozen=True)
class Settings:
    """Parameters of a scoring run; the defaults reproduce the published scores."""

    min_count: int = 100
    min_bytes: int = 100
    min_period: str = "20151"
    weights: Sequence[tuple[str, float]] = DEFAULT_WEIGHTS
    weighting: str = "compound"
    quarters: str = "shifted"
    fix_typos: bool = False


def activity_scores(events: DataFrame, repos: DataFrame, catalog: DataFrame,
                    min_count: int = 100, min_bytes: int = 100, period=quarter_key) -> DataFrame:
    """``metric, time, language, score`` of the four event tables.

    Order matters and is kept: main language, size filter, count, support threshold,
    catalog filter, then shares, so dropped cells leave the denominator.
    """
    main = repo_main_languages(repos, min_bytes)
    counts = semi_join_catalog(min_support(count_events(events, main, period), min_count), catalog)
    return percent_share(counts).select("metric", "time", "language", "score")


def post_scores(tagged: DataFrame, catalog: DataFrame, min_period: str = "20151",
                quarters: str = "shifted") -> DataFrame:
    """``metric, time, language, score`` of ``NumPost`` and ``Tech``, each with its own total."""
    posts = filter_min_period(post_periods(tagged, quarters), min_period)
    named = named_post_counts(count_tags(posts), catalog)
    return percent_share(named).select("metric", "time", "language", "score")


def score_tables(events: DataFrame, repos: DataFrame, tagged: DataFrame, catalog: DataFrame,
                 settings: Settings = Settings(), materialize: bool = False) -> DataFrame:
    """All seven tables as long rows ``metric, time, language, score``.

    With ``materialize=True`` the six base tables (a few rows per quarter and name) are
    checkpointed before they are combined, so the inputs are scanned exactly once.
    """
    activity = activity_scores(events, repos, catalog, settings.min_count, settings.min_bytes)
    posts = post_scores(tagged, catalog, settings.min_period, settings.quarters)
    base = posts.unionByName(activity)
    if materialize:
        base = base.checkpoint()
    combined = combine_scores(base, settings.weights, weighting=settings.weighting)
    return base.unionByName(combined)


def trend_report(inputs: Inputs, settings: Settings = Settings(),
                 materialize: bool = False) -> DataFrame:
    """``table, _id, time, language, score`` of the seven tables from the cleaned checkpoint."""
    return score_documents(score_tables(
        inputs.events().rows, inputs.repos().rows, inputs.tagged_posts().rows,
        inputs.catalog(settings.fix_typos), settings, materialize,
    ))


def quarantine(*checked: Checked) -> DataFrame:
    """Rejected records of the given sources as ``source, record, reason``."""
    out = checked[0].rejects
    for c in checked[1:]:
        out = out.unionByName(c.rejects)
    return out


def input_quarantine(inputs: Inputs) -> DataFrame:
    """Rejected records of the checkpoint, repository and post inputs."""
    return quarantine(inputs.events(), inputs.repos(), inputs.tagged_posts())


def publish_tables(docs: DataFrame, store: DocumentStore | None = None,
                   text_folder: str | None = None,
                   tables: Sequence[str] = TABLE_NAMES) -> DataFrame:
    """Write each table to its own collection, or to text folders without a store.

    ``docs`` should be materialised (checkpointed): it is counted once, then each table is written,
    also without rows.  Text goes to ``<text_folder>/<table>``, which must not exist yet.  Returns
    ``table, documents``: the number written for each of ``tables``.
    """
    if store is None and text_folder is None:
        raise ValueError("publish_tables needs a document store or a text folder")
    spark = docs.sparkSession
    counts = {r["table"]: r["n"] for r in
              docs.groupBy("table").agg(F.count(F.lit(1)).alias("n")).collect()}
    if store is not None:
        run_side_by_side(
            (lambda t=t: store.write(docs.where(F.col("table") == t), t)) for t in tables)
    else:
        write_score_text(docs, text_folder, tables)
    return spark.createDataFrame([(t, counts.get(t, 0)) for t in tables], "table string, documents bigint")


def compact_events(events: Checked, types=SCORED_TYPES, period=quarter_key) -> DataFrame:
    """One pass over checkpoint lines: what scoring and the quarantine need of them.

    Usable events of the scored types become counts per repository, metric and quarter
    (``repo_name, metric, time, n``); rejected lines are kept with how often each occurs
    (``_record, _reason, n``).  Both come out of one partial aggregate, so the lines are
    read and split once and a very active repository collapses before the shuffle.
    """
    p = events.parsed
    bad = F.col(REASON).isNotNull()
    scored = ~bad & F.col("event_type").isin(list(types))
    return p.where(scored | bad).groupBy(
        F.when(scored, F.col("repo_name")).alias("repo_name"),
        F.when(scored, metric_of(F.col("event_type"))).alias("metric"),
        F.when(scored, period(F.col("created_at"))).alias("time"),
        F.when(bad, F.col(RECORD)).alias(RECORD),
        F.when(bad, F.col(REASON)).alias(REASON),
    ).agg(F.count(F.lit(1)).alias("n"))


def compact_posts(posts: Checked, settings: Settings = Settings()) -> DataFrame:
    """One pass over the dump: posts per quarter and tag set, and the rejected lines.

    Usable posts from ``settings.min_period`` on become ``time, tags, n`` (tags sorted,
    distinct, lower-cased); rejected lines are kept as ``_record, _reason, n``.
    """
    p = posts.parsed
    bad = F.col(REASON).isNotNull()
    time = QUARTER_RULES[settings.quarters](F.col("created_at"))
    kept = ~bad & (time >= F.lit(settings.min_period))
    return p.where(kept | bad).groupBy(
        F.when(kept, time).alias("time"),
        F.when(kept, F.array_sort(parse_tags(F.col("tags")))).alias("tags"),
        F.when(bad, F.col(RECORD)).alias(RECORD),
        F.when(bad, F.col(REASON)).alias(REASON),
    ).agg(F.count(F.lit(1)).alias("n"))


def compact_rejects(compact: DataFrame, source: str) -> DataFrame:
    """Rejected records of a compact table: ``source, record, reason, occurrences``.

    A line that repeats (an empty line can repeat a great many times) is one row with
    its number of occurrences, never re-expanded into one row per copy.
    """
    return compact.where(F.col(REASON).isNotNull()).select(
        F.lit(source).alias("source"), F.col(RECORD).alias("record"), F.col(REASON).alias("reason"),
        F.col("n").alias("occurrences"),
    )


def scores_from_compact(events: DataFrame, posts: DataFrame, repos: DataFrame, catalog: DataFrame,
                        settings: Settings = Settings()) -> DataFrame:
    """The seven tables from ``compact_events`` and ``compact_posts`` output.

    Those compact tables are small and already materialised, so the base tables are
    simply recomputed from them where the combination needs them again.
    """
    main = repo_main_languages(repos, settings.min_bytes)
    repo_counts = events.where(F.col(REASON).isNull()).select("repo_name", "metric", "time", "n")
    counts = semi_join_catalog(min_support(sum_labelled(label_repo_counts(repo_counts, main)),
                                           settings.min_count), catalog)
    activity = percent_share(counts).select("metric", "time", "language", "score")
    tags = count_tags(posts.where(F.col(REASON).isNull()), weight="n")
    post = percent_share(named_post_counts(tags, catalog)).select("metric", "time", "language", "score")
    base = post.unionByName(activity).checkpoint()
    combined = combine_scores(base, settings.weights, weighting=settings.weighting)
    return base.unionByName(combined)


@dataclass(frozen=True)
class ReportRun:
    """A materialised scoring run: score documents and the compact inputs behind them."""

    docs: DataFrame
    events: DataFrame
    posts: DataFrame
    repos: Checked

    def rejects(self) -> DataFrame:
        """Rejected records of all three inputs: ``source, record, reason, occurrences``."""
        repos = self.repos.rejects.groupBy("source", "record", "reason").agg(
            F.count(F.lit(1)).alias("occurrences"))
        return compact_rejects(self.events, "event_lines").unionByName(repos).unionByName(
            compact_rejects(self.posts, "post_lines"))


def materialized_report(inputs: Inputs, settings: Settings = Settings()) -> ReportRun:
    """The seven tables, reading and parsing each input once.

    The checkpoint lines and the post dump are reduced to compact tables
    (``compact_events``, ``compact_posts``) materialised in the checkpoint folder, so
    the scores and the quarantine both come from one pass over each input; the score
    documents are checkpointed too, so every later use reads them back.
    """
    repos = inputs.repos().compact().checkpoint()
    events, posts = run_side_by_side([
        lambda: compact_events(inputs.events()).checkpoint(),
        lambda: compact_posts(inputs.tagged_posts(), settings).checkpoint(),
    ])
    docs = score_documents(scores_from_compact(
        events, posts, repos.rows, inputs.catalog(settings.fix_typos), settings)).checkpoint()
    return ReportRun(docs, events, posts, repos)


def run_trend_report(spark: SparkSession, inputs: Inputs, out_dir: str,
                     store: DocumentStore | None = None,
                     settings: Settings = Settings()) -> tuple[DataFrame, DataFrame]:
    """Compute, publish and quarantine in one run; returns ``(documents, written counts)``.

    Each input is read once (``materialized_report``).  The seven table writes and the
    quarantine write run side by side.  Text tables go to ``<out_dir>/tables`` when no
    store is given, the quarantine (one row per distinct rejected record, with its
    number of occurrences) to ``<out_dir>/quarantine``.
    """
    run = materialized_report(inputs, settings)
    counts, _ = run_side_by_side([
        lambda: publish_tables(run.docs, store=store,
                               text_folder=None if store else f"{out_dir}/tables"),
        lambda: run.rejects().write.mode("errorifexists").parquet(f"{out_dir}/quarantine"),
    ])
    return run.docs, counts
