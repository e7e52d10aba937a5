"""Surges, gaps, name histories and the growing report over small rows made up for the tests."""

import datetime
import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_community import archive, rows_of
from trendscope.operators.audiences import similar_repos
from trendscope.operators.gaps import archive_gaps
from trendscope.operators.histories import resolve_event_repos
from trendscope.operators.surges import star_surges

DAY_ONE = datetime.date(2015, 1, 1)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(1, 5), st.integers(0, 9)), min_size=1))
def test_surge_is_the_best_of_all_spans(spark, stars):
    days = [DAY_ONE + datetime.timedelta(d) for d in range(10)]
    found = star_surges(archive(spark, [("WatchEvent", f"{days[d]}T00:00:00Z", 1, name, who, None) for name, who, d in stars]))
    last = max(d for _, _, d in stars)
    for row in found.collect():
        first = {}
        for name, who, d in stars:
            if name == row["repo_name"]:
                first[who] = min(d, first.get(who, d))
        start, counts = min(first.values()), Counter(first.values())
        life, total = last - start + 1, len(first)
        spans = [(-(sum(counts[d] for d in range(a, b + 1)) * life - total * (b - a + 1)), b - a, a)
                 for a in range(start, last + 1) for b in range(a, last + 1)]
        level, length, a = min(spans)
        assert (row["stars"], row["first_day"], row["last_day"]) == (total, days[a], days[a + length])
        assert abs(row["gain"] + level / life) < 1e-9


def test_gaps_lie_between_named_hours(spark):
    files = {"2015-12-31-22.json.gz": "2016-01-01T01:30:00+02:00", "2016-01-01-2.json.gz": "2016-01-01T01:59:59Z",
             "2016-01-01-03.json.gz": None, "2016-02-30-1.json.gz": "no time", "2016-01-01-3.json.gz": "2016-01-01T00:00:00"}
    rows = archive(spark, [("ForkEvent", at, 1, "o/a", 1, None) for at in files.values()])
    names = F.create_map(*(F.lit(x) for k, name in enumerate(files) for x in (str(k), name)))
    assert rows_of(archive_gaps(rows.withColumn("source_file", names[F.col("event_id")]))) == [("2015-12-31T23", "2016-01-01T01", 3, 2)]


def test_names_change_hands_within_a_day(spark):
    seen = lambda at, number, name: ("ForkEvent", at, number, name, 1, None)
    rows = archive(spark, [seen("2015-01-01T10:00:00Z", 2, "o/a"), seen("2015-01-03T10:00:00Z", 2, "o/a"), seen("2015-01-03T12:00:00Z", 1, "o/a"),
                           seen("2015-01-03T12:00:00Z", 5, "o/a"), seen("2015-01-03T14:00:00Z", 2, "o/a"), seen("2015-01-04T00:00:00Z", 2, "o/b"),
                           seen("2015-01-04T00:00:00Z", 2, "o/B")])
    times = ["2015-01-01T09:59:59Z", "2015-01-02T00:00:00Z", "2015-01-03T12:00:00Z", "2015-01-03T15:00:00+01:00", "2015-01-03T13:59:59", "2015-01-03T13:59:59Z"]
    events = spark.createDataFrame([(str(k), t, "o/a", "PushEvent") for k, t in enumerate(times)],
                                   "event_id string, created_at string, repo_name string, event_type string")
    found = resolve_event_repos(events.unionByName(events), rows).select("event_id", "repo_id", "latest_name")
    expected = [("0", None, None), ("1", 2, "o/B"), ("2", 1, "o/a"), ("3", 2, "o/B"), ("4", None, None), ("5", 1, "o/a")]
    assert rows_of(found) == sorted(expected * 2, key=repr)


def test_all_similar_audiences_are_found(spark):
    draw = random.Random(5)
    rows = [(name, draw.choice([None, *range(1 + i % 4, 30)])) for i, name in enumerate([None, "", *(f"o/{k}" for k in range(24))])
            for _ in range(i * 2)] + [("o/x", k) for k in range(10)] + [("o/y", 0)]
    events = archive(spark, [("PushEvent", "2015-01-01T00:00:00Z", 1, name, who, None) for name, who in rows + rows[::3]])
    people = defaultdict(set)
    for name, who in rows:
        if name and who is not None:
            people[name].add(who)
    for smallest, similarity in ((3, 0.1), (1, 0.1), (2, 0.4)):
        known = {name: who for name, who in people.items() if len(who) >= smallest}
        shared = {(a, b): (len(known[a] & known[b]), len(known[a] | known[b])) for a in known for b in known if a < b}
        assert rows_of(similar_repos(events, smallest, similarity)) == sorted(
            ((*pair, n, n / of) for pair, (n, of) in shared.items() if n and n / of >= similarity), key=repr)


def test_audiences_too_different_are_not_counted_in_full(spark):
    found = similar_repos(archive(spark, [("PushEvent", "2015-01-01T00:00:00Z", 1, name, who, None) for name in "ab" for who in range(3)]))
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    chosen = [i for i, line in enumerate(plan) if "Filter" in line and "found" in line]
    assert [sum("Join" in line for line in plan[:i]) for i in chosen] == [2]
