"""Score jobs over a folder of input tables; each takes ``(spark, folder)``.

``folder`` holds the parquet tables described in ``trendscope.sources.tables``.
Defaults reproduce the published tables; variants change one rule each.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.functions.periods import month_key
from trendscope.operators import reports as rep
from trendscope.operators import scoring as sc
from trendscope.plans import report as rp
from trendscope.plans.cleaning import clean_to_checkpoint
from trendscope.sources.archive import clean_archive
from trendscope.sources.event_lines import check_event_rows
from trendscope.sources.tables import Inputs
from trendscope.workspace import fresh_dir

SCORE_COLUMNS = ("metric", "time", "language", "score")

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, folder: str, with_archive: bool = False) -> Inputs:
    return Inputs.from_folder(spark, folder, with_archive)


def _activity(inputs: Inputs, events: DataFrame | None = None, **kw) -> DataFrame:
    events = inputs.events().rows if events is None else events
    return rp.activity_scores(events, inputs.repos().rows, inputs.catalog(), **kw)


def _posts(inputs: Inputs, fix_typos: bool = False, quarters: str = "shifted") -> DataFrame:
    return rp.post_scores(inputs.tagged_posts().rows, inputs.catalog(fix_typos), quarters=quarters)


def _language_tables(inputs: Inputs) -> DataFrame:
    """The five language tables, from one materialised pass over the inputs."""
    docs = rp.materialized_report(inputs).docs
    return docs.where(F.col("table").isin(list(sc.LANGUAGE_TABLES))).select(
        F.col("table").alias("metric"), "time", "language", "score")


def trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """All seven tables; also publishes them as text folders and writes the quarantine.

    Output goes to a fresh folder under the session's checkpoint folder.
    """
    docs, written = rp.run_trend_report(spark, _inputs(spark, folder), fresh_dir(spark, "trend_report"))
    for r in written.collect():  # one row for each table
        log.info("table %s: %d documents", r["table"], r["documents"])
    return docs


def activity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly language shares of pushes, pull requests, issues and stars."""
    return _activity(_inputs(spark, folder))


def monthly_activity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Activity shares per month key instead of per quarter."""
    return _activity(_inputs(spark, folder), period=month_key)


def post_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly shares of catalog language tags (NumPost) and technology tags (Tech)."""
    return _posts(_inputs(spark, folder))


def calendar_post_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Post scores by calendar quarter rather than the shifted post quarter."""
    return _posts(_inputs(spark, folder), quarters="calendar")


def corrected_catalog_post_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Post scores with the misspelt CoffeeScript tag corrected."""
    return _posts(_inputs(spark, folder), fix_typos=True)


def combine_scores(spark: SparkSession, folder: str) -> DataFrame:
    """LangCombined: the five language tables blended with compounding weights."""
    return sc.combine_scores(_language_tables(_inputs(spark, folder)))


def linear_combined_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The five language tables blended with plain weights (LangCombinedLinear)."""
    return sc.combine_scores(_language_tables(_inputs(spark, folder)), metric="LangCombinedLinear",
                             weighting="linear")


def join_common_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the five language tables in the quarters all five have."""
    return sc.join_common_periods(_language_tables(_inputs(spark, folder))).select(*SCORE_COLUMNS)


def join_weighted_pair(spark: SparkSession, folder: str) -> DataFrame:
    """0.5 x NumPost + 0.3 x NumPush over the quarters both have."""
    return sc.join_weighted_pair(_language_tables(_inputs(spark, folder)))


def raw_events(inputs: Inputs):
    """Cleaned archive rows checked by the checkpoint reader's rules.

    Returns ``(cleaned, checked)``: ``cleaned`` is what the cleaning job keeps and
    ``checked`` applies the time check the scoring job applies to the checkpoint.
    """
    cleaned = clean_archive(inputs.hub_events)
    return cleaned, check_event_rows(cleaned.rows, "hub_events")


def raw_archive_activity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Activity scores straight from the raw archive instead of the cleaned checkpoint."""
    inputs = _inputs(spark, folder, with_archive=True)
    cleaned, checked = raw_events(inputs)
    cleaned.rejects.unionByName(checked.rejects).write.parquet(
        f"{fresh_dir(spark, 'raw_archive_activity_scores')}/quarantine")
    return _activity(inputs, events=checked.rows)


def deduplicated_activity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-archive activity scores with rows equal in all four fields counted once."""
    inputs = _inputs(spark, folder, with_archive=True)
    _, checked = raw_events(inputs)
    return _activity(inputs, events=checked.rows.dropDuplicates(
        ["event_id", "created_at", "repo_name", "event_type"]))


def raw_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """All seven tables from the raw archive, through the cleaned checkpoint.

    The archive is cleaned into ``<out>/cleaning/events`` (with its quarantine), and the
    scoring job then reads that checkpoint, which is far smaller than the archive, with
    the usual rules; repository and post inputs are read as in ``trend_report``.
    """
    inputs = _inputs(spark, folder, with_archive=True)
    out = fresh_dir(spark, "raw_trend_report")
    clean_to_checkpoint(inputs.hub_events, f"{out}/cleaning")
    cleaned = Inputs(
        event_lines=spark.read.text(f"{out}/cleaning/events").withColumnRenamed("value", "line"),
        repo_langs=inputs.repo_langs, post_lines=inputs.post_lines, tag_catalog=inputs.tag_catalog,
    )
    docs, _ = rp.run_trend_report(spark, cleaned, f"{out}/report")
    return docs


def _combined(spark: SparkSession, folder: str) -> DataFrame:
    return sc.combine_scores(_language_tables(_inputs(spark, folder)))


def language_rank_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Languages ranked within each quarter by combined score."""
    return rep.language_rank_by_quarter(_combined(spark, folder))


def yearly_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Combined score per language averaged over the quarters of each calendar year."""
    return rep.yearly_scores(_combined(spark, folder))


def technology_rank_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Front-end technologies ranked within each quarter by their share of tag mentions."""
    tech = _posts(_inputs(spark, folder)).where(F.col("metric") == "Tech")
    return rep.language_rank_by_quarter(tech).withColumnRenamed("language", "technology")


def quarter_over_quarter_change(spark: SparkSession, folder: str) -> DataFrame:
    """Score change from the previous quarter, for all seven tables."""
    return rep.quarter_over_quarter_change(rp.materialized_report(_inputs(spark, folder)).docs)


def rising_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Ten languages whose combined score gained most from first to last quarter."""
    return rep.rising_languages(_combined(spark, folder))


def share_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Linear-trend forecast of each language's combined score for the next quarter."""
    return rep.share_forecast(_combined(spark, folder))


