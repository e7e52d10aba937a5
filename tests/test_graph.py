import numpy as np

from trendscope.operators.graph import tag_components, tag_links, tag_rank
from trendscope.operators.posts import tag_cooccurrence

POSTS = [  # (time, tags) of made-up posts
    ("20151", ["a", "b"]), ("20151", ["a", "b"]), ("20151", ["b", "c"]), ("20151", ["b", "c"]),
    ("20152", ["d", "e"]), ("20152", ["d", "e"]), ("20152", ["x", "y"]), ("20152", ["a", "c", "b"]),
]


def posts_df(spark):
    return spark.createDataFrame(POSTS, "time string, tags array<string>")


def test_cooccurrence_pairs(spark):
    got = {(r["time"], r["tag_a"], r["tag_b"]): r["n"] for r in tag_cooccurrence(posts_df(spark)).collect()}
    assert got[("20151", "a", "b")] == 2
    assert got[("20152", "a", "b")] == 1 and got[("20152", "a", "c")] == 1
    assert all(a < b for _, a, b in got)


def test_components_match_union_find(spark):
    links = tag_links(posts_df(spark), m=2)
    got = {r["tag"]: (r["component"], r["size"]) for r in tag_components(links).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2)}


def test_rank_matches_power_iteration(spark):
    links = tag_links(posts_df(spark), m=1)
    edges = [(r["tag_a"], r["tag_b"], r["w"]) for r in links.collect()]
    tags = sorted({t for a, b, _ in edges for t in (a, b)})
    idx = {t: i for i, t in enumerate(tags)}
    w = np.zeros((len(tags), len(tags)))
    for a, b, c in edges:
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = c
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(tags), 1 / len(tags))
    for _ in range(2000):
        r = 0.15 / len(tags) + 0.85 * p.T @ r
    got = {x["tag"]: x["rank"] for x in tag_rank(links).collect()}
    for t in tags:
        assert abs(got[t] - r[idx[t]]) / r[idx[t]] < 1e-4
    assert abs(sum(got.values()) - 1) < 1e-6


def test_long_chain_ends_in_one_group(spark):
    pairs = [(f"t{i:03d}", f"t{i + 1:03d}", 1) for i in range(200)] + [("z1", "z2", 1), ("z1", "z1", 1)]
    links = spark.createDataFrame(pairs, "tag_a string, tag_b string, w long")
    got = {r["tag"]: (r["component"], r["size"]) for r in tag_components(links).collect()}
    assert len(got) == 203
    assert all(got[f"t{i:03d}"] == ("t000", 201) for i in range(201))
    assert got["z2"] == ("z1", 2)
    assert tag_components(links.limit(0)).count() == 0
