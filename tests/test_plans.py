"""Plan shape: built-in expressions only, one scan of each input, broadcast catalog joins."""

from tests.golden import golden_inputs
from trendscope.plans import report as rp


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_scoring_plan(spark, tmp):
    text = plan_text(rp.trend_report(golden_inputs(spark, tmp)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_parsers_run_once_per_record(spark, tmp):
    inputs = golden_inputs(spark, tmp)
    text = rp.activity_scores(inputs.events().rows, inputs.repos().rows, inputs.catalog()).__getattribute__(
        "_jdf").queryExecution().optimizedPlan().toString()
    assert text.count("parseJson") == 1
    assert text.count("split(") == 1


def test_events_are_counted_per_repository_before_the_join(spark, tmp):
    from trendscope.operators.activity import count_events
    from trendscope.operators.repos import repo_main_languages
    inputs = golden_inputs(spark, tmp)
    plan = count_events(inputs.events().rows, repo_main_languages(inputs.repos().rows))._jdf \
        .queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [repo_name" in plan[join_at:]


def test_catalog_joins_are_broadcast(spark, tmp):
    inputs = golden_inputs(spark, tmp)
    df = rp.post_scores(inputs.tagged_posts().rows, inputs.catalog())
    df.collect()
    text = plan_text(df)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
