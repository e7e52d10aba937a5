import math

import pytest
from pyspark.sql import functions as F

from trendscope.functions import periods as fp
from trendscope.functions.tags import parse_tags, split_tags
from trendscope.operators.scoring import combine_coefficients


def one(spark, expr, value, schema="c string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_event_keys_use_the_time_as_written(spark):
    c = F.col("c")
    assert one(spark, fp.hour_key(c), "2015-04-07T09:30:00Z") == "20152040709"
    assert one(spark, fp.month_key(c), "2015-04-07T09:30:00Z") == "2015204"
    assert one(spark, fp.quarter_key(c), "2015-04-07T09:30:00Z") == "20152"
    assert one(spark, fp.hour_key(c), "2015-03-31T23:30:00-08:00") == "20151033123"
    assert one(spark, fp.month_key(c), "2016-12-01T00:00:00Z") == "2016412"


@pytest.mark.parametrize("value,ok", [
    ("2015-04-07T09:30:00Z", True), ("2015-04-07T09:30:00-08:00", True),
    ("2015-02-30T10:00:00Z", False), ("2015-4-07T09:30:00Z", False), ("", False),
    ("2015-04-07T09:30", False), (None, False),
])
def test_event_time_check(spark, value, ok):
    assert one(spark, fp.event_time_ok(F.col("c")), value) is ok


def test_post_quarters_are_shifted(spark):
    months = [f"2015-{m:02d}-15T08:00:00.000" for m in range(1, 13)]
    df = spark.createDataFrame([(m,) for m in months], "c string")
    got = [r[0] for r in df.select(fp.post_quarter_key("c")).collect()]
    assert [int(g[-1]) for g in got] == [1, 1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4]
    cal = [r[0] for r in df.select(fp.calendar_post_quarter_key("c")).collect()]
    assert [int(g[-1]) for g in cal] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]


@pytest.mark.parametrize("value,ok", [
    ("2016-04-30T23:59:59.997", True), ("bad2016-04-30T23:59:59.997", False),
    ("2016-04-30T23:59:59.99", False), ("2016-02-30T10:00:00.000", False),
])
def test_post_time_check(spark, value, ok):
    assert one(spark, fp.post_time_ok(F.col("c")), value) is ok


def test_zoned_and_file_hours(spark):
    z = one(spark, fp.event_hour_epoch(F.col("c")), "2016-04-07T01:30:00-08:00")
    u = one(spark, fp.event_hour_epoch(F.col("c")), "2016-04-07T09:59:59Z")
    f = one(spark, fp.file_hour_epoch(F.col("c")), "2016-04-07-9.json.gz")
    assert z == u == f
    assert one(spark, fp.file_hour_epoch(F.col("c")), "2016-04-07-10.json.gz") == f + 1
    assert one(spark, fp.hour_label(F.lit(f)), "x") == "2016-04-07T09"


def test_tags(spark):
    got = one(spark, parse_tags(F.col("c")), "<JavaScript><javascript><reactjs>")
    assert sorted(got) == ["javascript", "reactjs"]
    assert one(spark, parse_tags(F.col("c")), "") == []
    assert one(spark, split_tags(F.col("c")), "<A b><a b>") == ["A b", "a b"]


def test_compounding_coefficients():
    coefs = dict(combine_coefficients([("NumPost", 0.5), ("NumPush", 0.3), ("NumPR", 0.5),
                                       ("NumIssue", 0.5), ("NumStar", 0.1)]))
    expected = {"NumPost": 0.936, "NumPush": 0.5616, "NumPR": 1.17, "NumIssue": 0.9, "NumStar": 0.1}
    for k, v in expected.items():
        assert math.isclose(coefs[k], v, rel_tol=1e-12)
    assert math.isclose(sum(coefs.values()) * 100, 366.76, rel_tol=1e-12)
    assert combine_coefficients([("A", 0.7)]) == [("A", 1.0)]
    assert combine_coefficients([("A", 0.5), ("B", 0.3)]) == [("A", 0.5), ("B", 0.3)]
    with pytest.raises(ValueError):
        combine_coefficients([("A", 0.5), ("A", 0.3)])


def test_keys_do_not_depend_on_the_session_zone(spark):
    # 2016-03-13T02:30 does not exist in Los Angeles local time; keys must not move.
    rows = [("2016-03-13T02:30:00Z", "2016-03-13-2.json.gz"), ("2016-03-31T23:30:00-08:00", "2016-04-01-7.json.gz")]
    df = spark.createDataFrame(rows, "c string, f string")
    exprs = [fp.hour_key("c").alias("h"), fp.event_time_ok("c").alias("ok"),
             fp.event_hour_epoch("c").alias("e"), fp.file_hour_epoch("f").alias("fh"),
             fp.hour_label(fp.event_hour_epoch("c")).alias("label")]
    before = df.select(*exprs).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = df.select(*exprs).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert before[0]["h"] == "20161031302" and before[0]["label"] == "2016-03-13T02"
    assert before[1]["fh"] - before[1]["e"] == 0
