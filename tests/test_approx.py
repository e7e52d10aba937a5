import math

from trendscope.operators import activity as act
from trendscope.operators.repos import approx_repo_bytes_quantiles, repo_main_languages
from trendscope.sources.tables import Inputs


def test_distinct_repo_estimates_within_5_percent(spark, data_dir):
    inputs = Inputs.from_folder(spark, f"{data_dir}/sf0.1")
    main = repo_main_languages(inputs.repos().rows)
    exact = {(r["time"], r["language"]): (r["repos"], r["events"])
             for r in act.active_repos_by_language(inputs.events().rows, main).collect()}
    approx = {(r["time"], r["language"]): (r["repos"], r["events"])
              for r in act.active_repos_by_language(inputs.events().rows, main, approx=True).collect()}
    assert set(exact) == set(approx)
    for k, (n, ev) in exact.items():
        assert abs(approx[k][0] - n) <= 0.05 * n and approx[k][1] == ev


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    inputs = Inputs.from_folder(spark, f"{data_dir}/sf0.1")
    main = repo_main_languages(inputs.repos().rows)
    values = {}
    for r in main.select("language", "bytes").collect():
        values.setdefault(r["language"], []).append(r["bytes"])
    for r in approx_repo_bytes_quantiles(main).collect():
        xs = sorted(values[r["language"]])
        n = len(xs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(k - target) <= slack for k in ranks)
