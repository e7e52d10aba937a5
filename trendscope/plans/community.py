"""People, pull requests and answers behind the languages, each runnable as ``(spark, folder)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.functions.periods import post_time_ok
from trendscope.operators import aliases, answers, developers, pulls
from trendscope.operators.repos import repo_main_languages
from trendscope.sinks.archive import read_days, store_by_day
from trendscope.sources.checked import REASON, RECORD, Checked
from trendscope.sources.payloads import parse_pull_requests, parse_pushes
from trendscope.sources.posts import ANSWER
from trendscope.sources.tables import Inputs, read_table
from trendscope.workspace import fresh_dir, run_side_by_side, stored


def _inputs(spark, folder) -> Inputs:
    return Inputs.from_folder(spark, folder, with_archive=True)


def _main(inputs: Inputs) -> DataFrame:
    return repo_main_languages(inputs.repos().rows)


def developer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct developers and commits per quarter and main language."""
    inputs = _inputs(spark, folder)
    return developers.developer_activity(parse_pushes(inputs.hub_events).rows, _main(inputs))


def developer_language_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Developers who stay with, switch, take up or leave a language from one quarter to the next."""
    inputs = _inputs(spark, folder)
    languages = developers.developer_languages(parse_pushes(inputs.hub_events).rows, _main(inputs))
    return developers.developer_language_moves(stored(languages, "developer_languages"))


def pull_request_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Pull requests opened per quarter and main language, how many close, and how soon."""
    inputs = _inputs(spark, folder)
    return pulls.pull_request_turnaround(parse_pull_requests(inputs.hub_events).rows, _main(inputs))


def post_answer_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Answers per shifted quarter and catalog tag of their question."""
    inputs = _inputs(spark, folder)
    return answers.post_answer_volume(inputs.threads().rows, inputs.catalog())


def answer_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Questions per shifted quarter and catalog tag, how many get an answer, and how soon."""
    inputs = _inputs(spark, folder)
    return answers.answer_response_times(inputs.threads().rows, inputs.catalog())


def repo_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Every name of each repository, with the name that the language data lists."""
    inputs = _inputs(spark, folder)
    return aliases.repo_aliases(inputs.hub_events, _main(inputs))


def partition_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The raw archive stored as a table split by event day, read back."""
    out = fresh_dir(spark, "archive_by_day")
    store_by_day(read_table(spark, folder, "hub_events"), out)
    return read_days(spark, out)


def community_report(spark: SparkSession, folder: str) -> DataFrame:
    """People, output and response times per quarter and catalog language, written as a table.

    Unusable records are left out and written beside the report, with their reasons.  The
    parsed inputs are stored first, so each is read and parsed once.
    """
    inputs = _inputs(spark, folder)
    repos, threads, pushes, steps = run_side_by_side([
        lambda c=c: c.compact().checkpoint() for c in (
            inputs.repos(), inputs.threads(), parse_pushes(inputs.hub_events), parse_pull_requests(inputs.hub_events))])
    main, catalog = repo_main_languages(repos.rows), inputs.catalog()
    turnaround = pulls.pull_request_turnaround(steps.rows, main)
    response = answers.answer_response_times(threads.rows, catalog).where("kind = 'language'")
    volume = answers.post_answer_volume(threads.rows, catalog).where("kind = 'language'")
    parts = [
        developers.developer_activity(pushes.rows, main),
        turnaround.withColumnsRenamed({"opened": "pulls_opened", "closed": "pulls_closed", "median_hours": "pull_hours"}),
        response.select("time", F.col("name").alias("language"), "questions", "answered",
                        F.col("median_hours").alias("answer_hours")),
        volume.select("time", F.col("name").alias("language"), "answers"),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    languages = catalog.where("kind = 'language'").select(F.col("name").alias("language"))
    columns = ("developers", "commits", "pulls_opened", "pulls_closed", "pull_hours", "questions", "answered",
               "answer_hours", "answers")
    report = rows.join(languages, "language", "left_semi").groupBy("time", "language").agg(*(
        (F.max(c) if c.endswith("hours") else F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in columns))

    dated = (F.col("tags").isNotNull() | (F.col("post_type") == ANSWER)) & ~post_time_ok("created_at")
    reason = F.coalesce(REASON, F.when(dated, F.lit("unreadable CreationDate")))
    record = F.coalesce(RECORD, F.to_json(F.struct(*threads.columns)))
    posts = Checked(threads.parsed.withColumns({REASON: reason, RECORD: record}), threads.source, threads.columns)
    rejects = reduce(DataFrame.unionByName, (c.rejects for c in (repos, posts, pushes, steps)))
    out = fresh_dir(spark, "community_report")
    run_side_by_side([lambda: report.write.parquet(f"{out}/report"), lambda: rejects.write.parquet(f"{out}/quarantine")])
    return spark.read.schema(report.schema).parquet(f"{out}/report")
