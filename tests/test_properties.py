"""Properties of the weighted combination, checked on generated score tables."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trendscope.operators.scoring import combine_scores

TABLES = ["T1", "T2", "T3", "T4", "T5"]


def fold(tables: dict, weights: list[tuple[str, float]]) -> dict:
    """Step-by-step left fold: each step joins on quarter and adds by name with weights.

    ``tables[t]`` maps quarter to ``{name: score}``.  Step ``k`` computes
    ``w_acc * acc + w_k * t_k`` over the union of names, keeping only quarters both
    sides have, then carries ``w_acc + w_k`` as the next accumulated weight.
    """
    (first, w_acc), rest = weights[0], weights[1:]
    acc = tables[first]
    for t, w in rest:
        nxt = {}
        for q in acc.keys() & tables[t].keys():
            a, b = acc[q], tables[t][q]
            nxt[q] = {n: w_acc * a.get(n, 0.0) + w * b.get(n, 0.0) for n in a.keys() | b.keys()}
        acc, w_acc = nxt, w_acc + w
    return acc


score_tables = st.dictionaries(
    st.sampled_from(TABLES),
    st.dictionaries(st.sampled_from(["20151", "20152", "20153"]),
                    st.dictionaries(st.sampled_from(["a", "b", "c", "d"]),
                                    st.floats(0, 100, allow_nan=False), min_size=1, max_size=4),
                    min_size=1, max_size=3),
    min_size=2, max_size=5,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables=score_tables, raw_weights=st.lists(st.floats(0.05, 2.0), min_size=5, max_size=5))
def test_closed_form_equals_the_fold(spark, tables, raw_weights):
    names = sorted(tables)
    weights = list(zip(names, raw_weights))
    rows = [(t, q, n, float(v)) for t in names for q, m in tables[t].items() for n, v in m.items()]
    df = spark.createDataFrame(rows, "metric string, time string, language string, score double")
    got = {(r["time"], r["language"]): r["score"] for r in combine_scores(df, weights).collect()}
    want = {(q, n): v for q, m in fold(tables, weights).items() for n, v in m.items()}
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-9)
