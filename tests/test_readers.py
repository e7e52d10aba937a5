import pytest
from pyspark.sql import functions as F
from trendscope.sources.archive import (
    clean_archive, read_archive_json, select_archive_hours,
)
from trendscope.sources.event_lines import parse_event_lines
from trendscope.sources.posts import parse_post_lines, parse_tagged_posts
from trendscope.sources.repos import parse_repo_languages


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_event_lines(spark):
    # Made-up checkpoint lines, including broken ones.
    lines = [
        "1,2015-01-15T10:00:00Z,o/js,PushEvent",
        "1,2015-01-15T10:00:00Z,o/js,PushEvent",
        "2,2015-01-15T10:00:00Z,o/js,PushEvent,extra",
        "2,t,a,b,PushEvent",
        "3,2015-01-15T10:00:00Z,o/js",
        "",
        "4,,o/js,PushEvent",
        "5,2015-02-30T10:00:00Z,o/js,PushEvent",
        "6,2015-03-31T23:30:00-08:00,o/js,WatchEvent",
    ]
    checked = parse_event_lines(lines_df(spark, lines))
    rows = sorted(tuple(r) for r in checked.rows.collect())
    assert rows == sorted([
        ("1", "2015-01-15T10:00:00Z", "o/js", "PushEvent"),
        ("1", "2015-01-15T10:00:00Z", "o/js", "PushEvent"),
        ("2", "2015-01-15T10:00:00Z", "o/js", "PushEvent"),
        ("6", "2015-03-31T23:30:00-08:00", "o/js", "WatchEvent"),
    ])
    rejects = {r["record"]: r["reason"] for r in checked.rejects.collect()}
    assert rejects == {
        "2,t,a,b,PushEvent": "unreadable created_at",
        "3,2015-01-15T10:00:00Z,o/js": "fewer than four fields",
        "": "fewer than four fields",
        "4,,o/js,PushEvent": "empty field",
        "5,2015-02-30T10:00:00Z,o/js,PushEvent": "unreadable created_at",
    }


def test_an_extra_field_shifts_the_type(spark):
    checked = parse_event_lines(lines_df(spark, ["2,2015-01-15T10:00:00Z,x,a/b,PushEvent"]))
    assert checked.rows.first()["event_type"] == "a/b"


def test_repo_languages(spark):
    rows = [
        ("o/js", '[{"name":"CSS","bytes":"900"},{"name":"JavaScript","bytes":"5000"}]'),
        ("o/py", '{"name":"Python","bytes":"101"}'),
        ("o/empty", "[]"),
        ("o/unquoted", '[{"name":"Go","bytes":500}]'),
        ("o/size", '[{"name":"Go","size":"500"}]'),
        ("o/cut", '[{"name":"Go","bytes":"50'),
        ("o/null", None),
        ("o/scalar", '"Go"'),
        ("o/numname", '[{"name":5,"bytes":"5"}]'),
        ("o/notint", '[{"name":"X","bytes":"5x"}]'),
    ]
    checked = parse_repo_languages(spark.createDataFrame(rows, "repo_name string, language string"))
    got = {r["repo_name"]: [tuple(e) for e in r["languages"]] for r in checked.rows.collect()}
    assert got == {
        "o/js": [("CSS", 900), ("JavaScript", 5000)],
        "o/py": [("Python", 101)],
        "o/empty": [],
    }
    bad = {r["record"].split("\t")[0] for r in checked.rejects.collect()}
    assert bad == {"o/unquoted", "o/size", "o/cut", "o/null", "o/scalar", "o/numname", "o/notint"}


POSTS = [
    '<?xml version="1.0" encoding="utf-8"?>',
    "<posts>",
    '  <row Id="1" PostTypeId="1" CreationDate="2015-01-10T08:00:00.000" Tags="&lt;JavaScript&gt;&lt;reactjs&gt;" Body="a&#xA;b" />',
    '  <row Id="2" PostTypeId="1" CreationDate="2015-01-10T08:00:00.000" Body="cut off',
    '  <row Id="3" PostTypeId="2" CreationDate="2015-01-11T08:00:00.000" ParentId="1" />',
    '  <row Id="4" PostTypeId="1" CreationDate="bad2015-01-11T08:00:00.000" Tags="&lt;go&gt;" />',
    '  <row Id="5" PostTypeId="1" CreationDate="2015-01-12T08:00:00.000" Tags="" />',
    "</posts>",
]


def test_posts_reader(spark):
    checked = parse_post_lines(lines_df(spark, POSTS))
    rows = {r["post_id"]: (r["created_at"], r["tags"]) for r in checked.rows.collect()}
    assert rows == {
        1: ("2015-01-10T08:00:00.000", "<JavaScript><reactjs>"),
        3: ("2015-01-11T08:00:00.000", None),
        4: ("bad2015-01-11T08:00:00.000", "<go>"),
        5: ("2015-01-12T08:00:00.000", ""),
    }
    assert [r["record"].strip()[:15] for r in checked.rejects.collect()] == ['<row Id="2" Pos']


def test_tagged_posts_for_scoring(spark):
    checked = parse_tagged_posts(lines_df(spark, POSTS))
    assert sorted(r["post_id"] for r in checked.rows.collect()) == [1, 5]
    assert sorted(r["reason"] for r in checked.rejects.collect()) == [
        "not a well-formed row element", "unreadable CreationDate"]


def test_archive_json_and_cleaning(spark, tmp):
    # Made-up archive lines: a good push, a lower-cased type, a broken line, one without repo.
    text = "\n".join([
        '{"id":"1","type":"PushEvent","created_at":"2015-01-01T00:00:00Z","repo":{"id":1,"name":"o/a","url":"u"},"actor":{"id":1,"login":"x"},"payload":"{}","public":true}',
        '{"id":"2","type":"pushevent","created_at":"2015-01-01T00:00:00Z","repo":{"id":1,"name":"o/a","url":"u"}}',
        '{"id":"3","type":"PushEvent",',
        '{"id":"4","type":"WatchEvent","created_at":"2015-01-01T00:00:00Z","repo":null}',
    ])
    path = f"{tmp}/2015-01-01-0.json"
    with open(path, "w") as f:
        f.write(text + "\n")
    checked = read_archive_json(spark, path)
    assert sorted(r["event_id"] for r in checked.rows.collect()) == ["1", "2"]
    assert checked.rejects.count() == 2
    cleaned = clean_archive(checked.rows)
    assert [tuple(r) for r in cleaned.rows.collect()] == [("1", "2015-01-01T00:00:00Z", "o/a", "PushEvent")]
    assert checked.rows.first()["source_file"] == "2015-01-01-0.json"


def test_clean_archive_quarantines_kept_types_only(spark):
    df = spark.createDataFrame(
        [("1", "PushEvent", "2015-01-01T00:00:00Z", ("o/a",)),
         ("2", "PushEvent", "", ("o/a",)),
         ("3", "ForkEvent", "", ("o/a",)),
         ("4", None, "2015-01-01T00:00:00Z", ("o/a",)),
         ("5", "WatchEvent", "2015-01-01T00:00:00Z", None)],
        "event_id string, event_type string, created_at string, repo struct<name:string>")
    cleaned = clean_archive(df.withColumn("actor", F.lit(None)).withColumn("public", F.lit(True))
                            .withColumn("source_file", F.lit("f")))
    assert [r["event_id"] for r in cleaned.rows.collect()] == ["1"]
    assert cleaned.rejects.count() == 2


def test_hours_compare_as_times(spark):
    df = spark.createDataFrame([(f"2016-03-05-{h}.json.gz",) for h in range(24)], "source_file string")
    got = sorted(r[0] for r in select_archive_hours(df, "2016-03-05-9", "2016-03-05-10").collect())
    assert got == ["2016-03-05-10.json.gz", "2016-03-05-9.json.gz"]


def test_hourly_archive_files_by_range(spark, tmp):
    import gzip
    # Made-up hourly archive files, one event each.
    for hour in (8, 9, 10, 11):
        line = ('{"id":"%d","type":"PushEvent","created_at":"2016-03-05T%02d:10:00Z",'
                '"repo":{"id":1,"name":"o/a","url":"u"},"actor":{"id":1,"login":"x"},'
                '"payload":"{}","public":true}' % (hour, hour))
        with gzip.open(f"{tmp}/2016-03-05-{hour}.json.gz", "wt") as f:
            f.write(line + "\n")
    # A made-up corrupt file outside the range: it must not be opened at all.
    with open(f"{tmp}/2016-03-05-12.json.gz", "wb") as f:
        f.write(b"not gzip data")
    from trendscope.sources.archive import read_hourly_archive
    got = read_hourly_archive(spark, tmp, "2016-03-05-9", "2016-03-05-10").rows
    assert sorted((r["event_id"], r["source_file"]) for r in got.collect()) == [
        ("10", "2016-03-05-10.json.gz"), ("9", "2016-03-05-9.json.gz")]


def test_strict_reading_fails_on_a_bad_line(spark):
    import pytest as _pytest
    checked = parse_event_lines(lines_df(spark, ["1,2015-01-15T10:00:00Z,o/js,PushEvent", "3,x"]))
    with _pytest.raises(Exception, match="fewer than four fields"):
        checked.rows_or_fail().where(F.col("event_type") == "PushEvent").collect()
    ok = parse_event_lines(lines_df(spark, ["1,2015-01-15T10:00:00Z,o/js,PushEvent"]))
    assert ok.rows_or_fail().count() == 1


@pytest.mark.parametrize("line,ok", [
    ('<row Id="1" CreationDate="x" />', True), ("  <row Id='1' Body='a &lt; b > c'/>", True),
    ('<row Id="1" /><row Id="2" />', False), ('<row Id="1" /> junk', False), ('<crow Id="1" />', False),
    ('<row Id="1"', False), ('<row Id="1"></row>x', False),
])
def test_post_line_is_one_row_element(spark, line, ok):
    from trendscope.sources.posts import parse_post_lines
    checked = parse_post_lines(spark.createDataFrame([(line,)], "line string"))
    assert (checked.rows.count(), checked.rejects.count()) == (int(ok), int(not ok))


def test_post_values_keep_their_spaces(spark):
    from trendscope.sources.posts import parse_post_lines
    line = '<row Id="1" CreationDate=" 2016-01-01T00:00:00.000 " Tags=" &lt;a&gt;" />'
    row = parse_post_lines(spark.createDataFrame([(line,)], "line string")).rows.first()
    assert (row["created_at"], row["tags"]) == (" 2016-01-01T00:00:00.000 ", " <a>")


@pytest.mark.parametrize("text,ok", [("[]", True), (" [] ", True), ("[] x", False), ("[], []", False), ("", False),
                                     ('{"name": "C", "bytes": "1"}', True), ('{"name": "C", "bytes": "1"} {}', False)])
def test_language_value_is_one_json_value(spark, text, ok):
    from trendscope.sources.repos import parse_repo_languages
    checked = parse_repo_languages(spark.createDataFrame([("a/b", text)], "repo_name string, language string"))
    assert (checked.rows.count(), checked.rejects.count()) == (int(ok), int(not ok))


@pytest.mark.parametrize("text,valid", [
    ('[{"name": "C", "bytes": "1"}]', True), ('{"name": "C", "bytes": "1"} ', True), ("[]", True),
    ("[]] junk", False), ("[] junk", False), ("[], []", False), ("", False), ("[", False)])
def test_only_whole_json_values_are_read(spark, text, valid):
    rows = spark.createDataFrame([("o/a", text)], "repo_name string, language string")
    assert parse_repo_languages(rows).rows.count() == int(valid)


@pytest.mark.parametrize("line,valid", [
    ('<row Id="1"></row>', True), ('<row Id="1">text</row >', True), ('<row Id="1"/>', True), ('<row Id="1">', False),
    ('<row Id="1"></row><row Id="2"/>', False), ('<row Id="1"><a/></row>', False), ('<row Id="1"></rows>', False)])
def test_row_elements_may_have_an_end_tag(spark, line, valid):
    assert parse_post_lines(lines_df(spark, [line])).rows.count() == int(valid)
