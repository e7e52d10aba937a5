"""Single steps of the scoring job, each runnable on its own as ``(spark, folder)``.

Useful for checking one rule in isolation: every function applies the readers and
exactly the steps its name says, with the published defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.functions import periods as fp
from trendscope.functions.tags import parse_tags as parse_tag_string
from trendscope.operators import activity as act
from trendscope.operators import posts as po
from trendscope.operators import repos as rq
from trendscope.operators import scoring as sc
from trendscope.plans import report as rp
from trendscope.plans.scores import raw_events
from trendscope.sinks.text import render_score_lines
from trendscope.sources import archive as ar
from trendscope.sources.checked import Checked
from trendscope.sources.tables import Inputs, read_table
from trendscope.workspace import fresh_dir


def _inputs(spark, folder, with_archive=False) -> Inputs:
    return Inputs.from_folder(spark, folder, with_archive)


def _archive(spark, folder) -> DataFrame:
    return read_table(spark, folder, "hub_events")


def _main(inputs: Inputs) -> DataFrame:
    return rq.repo_main_languages(inputs.repos().rows)


def _tagged(inputs: Inputs) -> DataFrame:
    return inputs.tagged_posts().rows


def _scored_posts(inputs: Inputs) -> DataFrame:
    return po.filter_min_period(po.post_periods(_tagged(inputs)))


# Readers

def _usable(spark: SparkSession, checked: Checked, name: str) -> DataFrame:
    """The usable records; the others are written to a quarantine folder with their reasons."""
    checked.rejects.write.parquet(f"{fresh_dir(spark, name)}/quarantine")
    return checked.rows


def scan_hourly_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows of the whole span of hourly files, selected by file name."""
    return ar.select_archive_hours(_archive(spark, folder)).select(*ar.ARCHIVE_COLUMNS)


def scan_cleaned_events(spark: SparkSession, folder: str) -> DataFrame:
    """Usable lines of the cleaned event checkpoint, split into four fields."""
    return _usable(spark, _inputs(spark, folder).events(), "scan_cleaned_events")


def scan_repo_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Usable repository listings with their parsed language lists."""
    return _usable(spark, _inputs(spark, folder).repos(), "scan_repo_languages")


def scan_posts_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed rows of the post dump: id, creation date and raw tag string."""
    return _usable(spark, _inputs(spark, folder).posts(), "scan_posts_xml")


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The scored languages and technologies, as the scoring rules list them."""
    return _inputs(spark, folder).catalog()


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every unusable input record with its source and reason; also written to a folder."""
    rejects = rp.input_quarantine(_inputs(spark, folder))
    out = fresh_dir(spark, "quarantine")
    rejects.write.parquet(out)
    return spark.read.parquet(out)


# Projections and filters

def project_event_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Event id, time, nested repository name and type of every archive row."""
    return ar.project_event_fields(_archive(spark, folder))


def filter_event_types(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows of the four scored types (exact case), projected."""
    return ar.project_event_fields(ar.filter_event_types(_archive(spark, folder)))


def filter_dummy_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose main language has more than 100 bytes."""
    return _main(_inputs(spark, folder))


def filter_tagged_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed post rows that carry a Tags attribute."""
    return _inputs(spark, folder).posts().rows.where(F.col("tags").isNotNull())


def filter_min_period(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged posts with a readable date in shifted quarter 20151 or later."""
    return _scored_posts(_inputs(spark, folder)).select("post_id", "time")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Activity scores as documents with ``_id`` = period and name joined."""
    inputs = _inputs(spark, folder)
    return sc.score_documents(rp.activity_scores(inputs.events().rows, inputs.repos().rows,
                                                 inputs.catalog()))


def render_score_line(spark: SparkSession, folder: str) -> DataFrame:
    """Every score of the seven tables as one loose-object-notation text line."""
    return render_score_lines(rp.materialized_report(_inputs(spark, folder)).docs)


# Column functions

def normalize_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing with its parsed language list (null where the JSON is unusable)."""
    return _inputs(spark, folder).repos().parsed.select("repo_name", "languages")


def parse_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lower-cased tags of every tagged post."""
    return filter_tagged_posts(spark, folder).select("post_id", parse_tag_string("tags").alias("tags"))


def _keyed_events(spark, folder, key, name) -> DataFrame:
    return _inputs(spark, folder).events().rows.select("event_id", key(F.col("created_at")).alias(name))


def hour_key(spark: SparkSession, folder: str) -> DataFrame:
    """11-digit hour key of every usable checkpoint event."""
    return _keyed_events(spark, folder, fp.hour_key, "hour")


def quarter_key(spark: SparkSession, folder: str) -> DataFrame:
    """5-digit calendar quarter key of every usable checkpoint event."""
    return _keyed_events(spark, folder, fp.quarter_key, "time")


def month_key(spark: SparkSession, folder: str) -> DataFrame:
    """7-digit month key of every usable checkpoint event."""
    return _keyed_events(spark, folder, fp.month_key, "month")


def post_quarter_key(spark: SparkSession, folder: str) -> DataFrame:
    """Shifted quarter key of every tagged post with a readable date."""
    return _tagged(_inputs(spark, folder)).select(
        "post_id", fp.post_quarter_key(F.col("created_at")).alias("time"))


# Joins

def join_event_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable event once per kept listing of its repository."""
    inputs = _inputs(spark, folder)
    return act.join_event_language(inputs.events().rows, _main(inputs))


def semi_join_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Supported activity counts of catalog languages."""
    inputs = _inputs(spark, folder)
    counts = act.min_support(act.count_events(inputs.events().rows, _main(inputs)))
    return act.semi_join_catalog(counts, inputs.catalog())


def join_display_names(spark: SparkSession, folder: str) -> DataFrame:
    """Post counts of catalog tags with kind and display name."""
    inputs = _inputs(spark, folder)
    return po.join_display_names(po.count_tags(_scored_posts(inputs)), inputs.catalog())


# Aggregations

def main_language(spark: SparkSession, folder: str) -> DataFrame:
    """Largest language of every usable listing, the first written winning ties."""
    return rq.main_language(_inputs(spark, folder).repos().rows)


def count_events(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled events per metric, quarter and main language."""
    inputs = _inputs(spark, folder)
    return act.count_events(inputs.events().rows, _main(inputs))


def min_support(spark: SparkSession, folder: str) -> DataFrame:
    """Activity cells with at least 100 events."""
    return act.min_support(count_events(spark, folder))


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Activity counts of the checkpoint and of the cleaned raw archive, added up."""
    inputs = _inputs(spark, folder, with_archive=True)
    main = _main(inputs)
    _, raw = raw_events(inputs)
    return act.merge_counts(act.count_events(inputs.events().rows, main),
                            act.count_events(raw.rows, main))


def count_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per shifted quarter and tag, every tag, from 20151 on."""
    return po.count_tags(_scored_posts(_inputs(spark, folder)))


def count_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Kept listings per main language."""
    return rq.count_repos(_main(_inputs(spark, folder)))


def percent_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag's share of all tag mentions in its quarter."""
    return sc.percent_share(count_tags(spark, folder), by=("time",), out="share").select(
        "time", "tag", "share")


def top_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The 39 languages with most kept listings."""
    return rq.top_languages(count_repos(spark, folder))


def event_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Supported PushEvent counts per quarter and main language."""
    inputs = _inputs(spark, folder)
    return act.event_activity(inputs.events().rows, _main(inputs), "PushEvent")


def hourly_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled events per metric, hour and main language."""
    inputs = _inputs(spark, folder)
    return act.hourly_activity_counts(inputs.events().rows, _main(inputs))
