"""People, pull requests, answers and names over small rows made up for the tests."""

import datetime
import glob
import json
import os
from statistics import median

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendscope.functions.periods import next_quarter_key, utc_text
from trendscope.operators.aliases import repo_aliases
from trendscope.operators.answers import answer_response_times, post_answer_volume
from trendscope.operators.durations import median_hours
from trendscope.operators.pulls import pull_request_turnaround
from trendscope.sinks.archive import read_days, store_by_day
from trendscope.sources.payloads import parse_pull_requests
from trendscope.sources.posts import THREAD_COLUMNS, parse_post_lines
from trendscope.sources.tables import TABLE_SCHEMAS

MAIN = "repo_name string, language string, bytes bigint"


def archive(spark, rows):
    """Archive rows from ``type, time, repository number and name, developer, payload``."""
    rows = [(str(i), kind, at, (number, name, None), (who, None), payload if isinstance(payload, (str, type(None))) else json.dumps(payload),
             True, "2015-01-01-0.json.gz") for i, (kind, at, number, name, who, payload) in enumerate(rows)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["hub_events"])


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_pull_requests_close_after_they_open(spark):
    step = lambda at, action, number: ("PullRequestEvent", at, 1, "o/a", 1, {"action": action, "number": number})
    checked = parse_pull_requests(archive(spark, [
        step("2015-03-31T23:00:00-08:00", "opened", 1), step("2015-04-01T06:00:00Z", "closed", 1),
        step("2015-04-01T10:00:00Z", "closed", 1), step("2015-04-01T12:00:00Z", "closed", 1),
        step("2015-03-01T00:00:00Z", "opened", 2), step("2015-03-01T00:00:00Z", "opened", 2), step("2015-03-01T01:30:00Z", "closed", 2),
        step("2015-03-01T00:00:00Z", "opened", 3), step("2015-03-01T00:00:00Z", "closed", 4),
        step("2015-03-01T00:00:00Z", "opened", "5"), step("2015-03-01T00:00:00", "opened", 6)]))
    main = spark.createDataFrame([("o/a", "Go", 200)], MAIN)
    assert rows_of(pull_request_turnaround(checked.rows, main)) == [("20151", "Go", 3, 2, 2.25)]
    assert checked.rejects.count() == 2


def test_answers_follow_their_question(spark):
    lines = ['<row Id="1" PostTypeId="1" CreationDate="2015-01-01T00:00:00.000" Tags="&lt;Go&gt;&lt;x&gt;" />',
             '<row Id="1" PostTypeId="1" CreationDate="2015-01-02T00:00:00.000" Tags="&lt;go&gt;&lt;c&gt;" />',
             '<row Id="2" PostTypeId="2" ParentId="1" CreationDate="2014-12-31T00:00:00.000" />',
             '<row Id="3" PostTypeId="2" ParentId="1" CreationDate="2015-05-01T00:00:00.000" />',
             '<row Id="3" PostTypeId="2" ParentId="1" CreationDate="2015-05-01T00:00:00.000" />',
             '<row Id="4" PostTypeId="2" ParentId="9" CreationDate="2015-05-01T00:00:00.000" />',
             '<row Id="5" PostTypeId="1" CreationDate="2015-02-01T00:00:00.000" Tags="&lt;go&gt;" />']
    threads = parse_post_lines(spark.createDataFrame([(x,) for x in lines], "line string"), columns=THREAD_COLUMNS).rows
    catalog = spark.createDataFrame([("go", "language", "Go"), ("c", "language", "C")], "tag string, kind string, name string")
    assert rows_of(post_answer_volume(threads, catalog)) == [("20152", "c", "language", "C", 2), ("20152", "go", "language", "Go", 2)]
    assert rows_of(answer_response_times(threads, catalog)) == [
        ("20151", "c", "language", "C", 1, 1, 2880.0), ("20151", "go", "language", "Go", 2, 1, 2880.0)]


def test_aliases_share_the_listed_name(spark):
    seen = lambda at, number, name: ("ForkEvent", at, number, name, 1, None)
    rows = archive(spark, [seen("2015-01-01T00:00:00Z", 1, "o/old"), seen("2015-02-01T01:00:00+02:00", 1, "o/New"),
                           seen("2015-01-01T00:00:00Z", 1, "o/New"), seen("2015-01-01T00:00:00Z", 2, "o/old"),
                           seen("no time", 3, "o/old"), seen("2015-01-01T00:00:00Z", None, "o/old")])
    main = spark.createDataFrame([("o/old", "Go", 200), ("o/old", "Go", 200), ("o/New", "C", 200)], MAIN)
    assert rows_of(repo_aliases(rows, main)) == [
        (1, "o/New", 2, "2015-01-01T00:00:00Z", "2015-01-31T23:00:00Z", "o/New"),
        (1, "o/old", 1, "2015-01-01T00:00:00Z", "2015-01-01T00:00:00Z", "o/New"),
        (2, "o/old", 1, "2015-01-01T00:00:00Z", "2015-01-01T00:00:00Z", "o/old")]


def test_archive_by_day_can_be_stored_again(spark, tmp):
    times = ["2015-03-31T23:30:00-08:00", "2015-03-31T23:30:00-08:00", "2015-04-01T00:00:00Z", "", None]
    rows = archive(spark, [("PushEvent", t, 1, "o/a", 1, None) for t in times])
    assert (store_by_day(rows, f"{tmp}/days"), store_by_day(rows, f"{tmp}/days")) == (1, 0)
    later = rows.where("created_at like '2015-04%'").replace("2015-01-01-0.json.gz", "2015-01-02-0.json.gz")
    store_by_day(later, f"{tmp}/days")
    stored = read_days(spark, f"{tmp}/days")
    assert rows_of(stored.drop("event_date")) == rows_of(rows.unionByName(later))
    days = {r["created_at"]: r["event_date"] for r in stored.collect()}
    assert days[times[0]] == datetime.date(2015, 3, 31) and days[""] is None and days[None] is None
    for path in glob.glob(f"{tmp}/days/days/event_date=2015-04-01/*/*.parquet"):
        with open(path, "r+b") as file:  # a read that opens this file fails
            file.truncate(3)
        os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
    assert len(read_days(spark, f"{tmp}/days", last="2015-03-31").collect()) == 2


def test_archive_by_day_takes_hourly_files_one_by_one(spark, tmp):
    hours = [archive(spark, [("PushEvent", f"2015-01-01T{h:02}:10:00Z", h, "o/a", 1, None)] * 2).withColumn(
        "source_file", F.lit(f"2015-01-01-{h}.json.gz")) for h in range(5)]
    for _ in range(2):
        for hour in hours:
            store_by_day(hour, f"{tmp}/days")
    assert sorted(r["repo"]["id"] for r in read_days(spark, f"{tmp}/days").collect()) == [h for h in range(5) for _ in range(2)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("ab"), st.one_of(st.none(), st.integers(0, 3), st.integers(0, 10**8))), min_size=1))
def test_median_is_exact(spark, rows):
    found = median_hours(spark.createDataFrame(rows, "k string, millis bigint"), ["k"])
    groups = {k: [m for g, m in rows if g == k and m is not None] for k in "ab"}
    assert {r["k"]: round(r["median_hours"], 9) for r in found.collect()} == {
        k: round(median(v) / 3_600_000, 9) for k, v in groups.items() if v}


def test_keys_and_times(spark):
    df = spark.createDataFrame([("20151", 0), ("20154", 4_102_444_800)], "q string, s bigint")
    assert [tuple(r) for r in df.select(next_quarter_key("q"), utc_text("s")).collect()] == [
        ("20152", "1970-01-01T00:00:00Z"), ("20161", "2100-01-01T00:00:00Z")]
