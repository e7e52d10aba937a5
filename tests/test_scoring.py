import math

from pyspark.sql import functions as F

from tests.golden import EXPECTED, golden_inputs
from trendscope.operators import activity as act
from trendscope.operators import repos as rq
from trendscope.operators.scoring import combine_scores, join_weighted_pair
from trendscope.plans import report as rp


def tables_of(docs):
    out = {}
    for r in docs.collect():
        out.setdefault((r["table"], r["time"]), {})[r["language"]] = r["score"]
    return out


def test_golden_report_from_raw_files(spark, tmp):
    docs = rp.trend_report(golden_inputs(spark, tmp))
    got = tables_of(docs)
    assert set(got) == set(EXPECTED)
    for key, scores in EXPECTED.items():
        assert set(got[key]) == set(scores), key
        for name, v in scores.items():
            assert math.isclose(got[key][name], v, rel_tol=1e-9), (key, name)
    combined = sum(got[("LangCombined", "20151")].values())
    assert math.isclose(combined, 366.76, rel_tol=1e-9)
    ids = {r["_id"] for r in docs.where(F.col("table") == "NumPush").collect()}
    assert "20151JavaScript" in ids


def test_shares_sum_to_100(spark, tmp):
    docs = rp.trend_report(golden_inputs(spark, tmp))
    sums = docs.where(F.col("table") != "LangCombined").groupBy("table", "time").agg(F.sum("score").alias("s"))
    for r in sums.collect():
        assert math.isclose(r["s"], 100.0, rel_tol=1e-12)


def test_main_language_and_size_rule(spark, tmp):
    inputs = golden_inputs(spark, tmp)
    main = {r["repo_name"]: (r["language"], r["bytes"]) for r in rq.main_language(inputs.repos().rows).collect()}
    assert main["o/tie"] == ("Java", 500)
    assert main["o/empty"] == ("None", 0)
    kept = {r["repo_name"] for r in rq.repo_main_languages(inputs.repos().rows).collect()}
    assert kept == {"o/js", "o/js2", "o/py", "o/tie", "o/css", "o/coffee"}
    top = rq.top_languages(rq.count_repos(rq.repo_main_languages(inputs.repos().rows)), k=2).collect()
    assert [(r["rank"], r["language"], r["repos"]) for r in top] == [(1, "JavaScript", 2), (2, "CSS", 1)]


def test_support_threshold_is_inclusive(spark, tmp):
    inputs = golden_inputs(spark, tmp)
    counts = act.count_events(inputs.events().rows, rq.repo_main_languages(inputs.repos().rows))
    cells = {(r["metric"], r["time"], r["language"]): r["n"] for r in act.min_support(counts).collect()}
    assert cells[("NumPush", "20151", "Python")] == 100
    assert ("NumPush", "20151", "Java") not in cells
    assert cells[("NumPush", "20151", "CSS")] == 400


def test_merge_counts_law(spark):
    a = spark.createDataFrame([("m", "t", "a", 1), ("m", "t", "b", 2)], "metric string, time string, language string, n long")
    b = spark.createDataFrame([("m", "t", "a", 2), ("m", "t", "c", 3)], "metric string, time string, language string, n long")
    got = {r["language"]: r["n"] for r in act.merge_counts(a, b).collect()}
    assert got == {"a": 3, "b": 2, "c": 3}


def test_combine_equals_pairwise_and_drops_missing_quarters(spark):
    rows = [("A", "20151", "x", 60.0), ("A", "20151", "y", 40.0), ("B", "20151", "x", 100.0),
            ("A", "20152", "x", 100.0)]
    scores = spark.createDataFrame(rows, "metric string, time string, language string, score double")
    pair = {(r["time"], r["language"]): r["score"] for r in join_weighted_pair(scores, "A", "B", 0.5, 0.3).collect()}
    assert pair == {("20151", "x"): 0.5 * 60 + 0.3 * 100, ("20151", "y"): 0.5 * 40}
    combined = {(r["time"], r["language"]): r["score"]
                for r in combine_scores(scores, [("A", 0.5), ("B", 0.3)]).collect()}
    assert combined == pair


def test_results_do_not_depend_on_partitioning(spark, tmp):
    inputs = golden_inputs(spark, tmp)
    base = sorted(tuple(r) for r in rp.trend_report(inputs).collect())
    from trendscope.sources.tables import Inputs
    spread = Inputs(inputs.event_lines.repartition(7), inputs.repo_langs.repartition(3),
                    inputs.post_lines.repartition(5), inputs.tag_catalog)
    again = sorted(tuple(r) for r in rp.trend_report(spread).collect())
    assert len(base) == len(again)
    for x, y in zip(base, again):
        assert x[:4] == y[:4] and math.isclose(x[4], y[4], rel_tol=1e-12)


def test_report_run_quarantine_matches_the_readers(spark, data_dir, tmp):
    from trendscope.sources.tables import Inputs
    inputs = Inputs.from_folder(spark, f"{data_dir}/sf0.01")
    docs, counts = rp.run_trend_report(spark, inputs, f"{tmp}/run")
    written = spark.read.parquet(f"{tmp}/run/quarantine")
    per_record = {(r["source"], r["record"], r["reason"]): r["occurrences"] for r in written.collect()}
    expected = {}
    for r in rp.input_quarantine(inputs).collect():
        key = (r["source"], r["record"], r["reason"])
        expected[key] = expected.get(key, 0) + 1
    assert per_record == expected
    # All seven tables are published, those without documents too.
    assert {r["table"]: r["documents"] for r in counts.collect()} == dict.fromkeys(rp.TABLE_NAMES, 0) | {
        r["table"]: r["count"] for r in docs.groupBy("table").count().collect()}
    lines = spark.read.text(f"{tmp}/run/tables/NumPost").count()
    assert lines == docs.where(F.col("table") == "NumPost").count()
