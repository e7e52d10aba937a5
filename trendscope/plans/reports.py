"""Reports over the inputs and the scores, each runnable as ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.operators import activity as act
from trendscope.operators import graph as gr
from trendscope.operators import posts as po
from trendscope.operators import quality as qa
from trendscope.operators import reports as rep
from trendscope.operators import repos as rq
from trendscope.sources.tables import Inputs, read_table


def _inputs(spark, folder) -> Inputs:
    return Inputs.from_folder(spark, folder)


def _main(inputs: Inputs) -> DataFrame:
    return rq.repo_main_languages(inputs.repos().rows)


def _all_quarter_posts(inputs: Inputs) -> DataFrame:
    return po.post_periods(inputs.tagged_posts().rows)


def _scored_posts(inputs: Inputs) -> DataFrame:
    return po.filter_min_period(_all_quarter_posts(inputs))


# Activity

def top_repos_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Ten busiest repositories per scored event type and quarter."""
    return rep.top_repos_by_quarter(_inputs(spark, folder).events().rows)


def hot_repo_share(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest repository per event type and quarter and its share, to watch for skew."""
    return rep.hot_repo_share(_inputs(spark, folder).events().rows)


def approx_top_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories with at least 1% of their event type's quarterly events."""
    return rep.approx_top_repos(_inputs(spark, folder).events().rows)


def active_repos_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active repositories and events per quarter and main language."""
    inputs = _inputs(spark, folder)
    return act.active_repos_by_language(inputs.events().rows, _main(inputs))


def approx_active_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active repositories (HyperLogLog sketch) per quarter and language."""
    inputs = _inputs(spark, folder)
    return act.active_repos_by_language(inputs.events().rows, _main(inputs), approx=True)


def catalog_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Share of counted activity and tag mentions that reach the published scores."""
    inputs = _inputs(spark, folder)
    counts = act.count_events(inputs.events().rows, _main(inputs))
    covered = act.semi_join_catalog(act.min_support(counts), inputs.catalog())
    tags = po.count_tags(_scored_posts(inputs))
    return rep.catalog_coverage_report(counts, covered, tags, inputs.catalog())


# Raw archive quality

def event_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows and distinct ids per quarter and event type."""
    return qa.event_type_mix(read_table(spark, folder, "hub_events"))


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids on two or more archive rows, with copies and distinct variants."""
    return qa.duplicate_event_report(read_table(spark, folder, "hub_events"))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows that arrived in the file of a later hour."""
    return qa.late_event_report(read_table(spark, folder, "hub_events"))


def unmatched_event_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories named by events without a usable language listing."""
    inputs = _inputs(spark, folder)
    return qa.unmatched_event_repos(inputs.events().rows, inputs.repos().rows)


# Repository languages

def language_bytes_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total bytes, listings and main-language listings per language name."""
    return rq.language_bytes_total(_inputs(spark, folder).repos().rows)


def duplicate_repo_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories listed more than once, and whether the listings disagree."""
    return rq.duplicate_repo_report(_inputs(spark, folder).repos())


def main_language_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing of repositories whose listings name different main languages."""
    return rq.main_language_changes(rq.main_language(_inputs(spark, folder).repos().rows))


def approx_repo_bytes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of main-language bytes per language."""
    return rq.approx_repo_bytes_quantiles(_main(_inputs(spark, folder)))


# Posts and tags

def tag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per shifted quarter carrying each pair of tags."""
    return po.tag_cooccurrence(_scored_posts(_inputs(spark, folder)))


def language_tech_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each catalog language's posts that carry each technology tag."""
    inputs = _inputs(spark, folder)
    return po.language_tech_affinity(_scored_posts(inputs), inputs.catalog())


def tagged_post_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Usable tagged posts per shifted quarter, and how many touch the catalog."""
    inputs = _inputs(spark, folder)
    return po.tagged_post_volume(_all_quarter_posts(inputs), inputs.catalog())


def tag_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Tags written in more than one letter case."""
    posts = _inputs(spark, folder).posts().rows.where(F.col("tags").isNotNull())
    return po.tag_case_variants(posts)


def tag_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of tags linked by co-occurring on at least 20 posts."""
    return gr.tag_components(gr.tag_links(_all_quarter_posts(_inputs(spark, folder))))


def tag_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank of tags in the co-occurrence graph (links of 20 posts or more)."""
    return gr.tag_rank(gr.tag_links(_all_quarter_posts(_inputs(spark, folder))))
