"""The tag co-occurrence graph: links, connected groups and centrality.

Two tags are linked when at least ``m`` posts carry both; a link's weight is that
number of posts.  Both algorithms iterate DataFrame joins over the edge list.  The
small per-tag state is checkpointed to the session's checkpoint folder every round:
that keeps the plan from growing with the number of rounds, and a lost executor costs
at most one round.  The convergence test of a round is observed while its checkpoint
is written, so each round is one Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from trendscope.operators.posts import pair_array
from trendscope.workspace import stored


def tag_links(posts: DataFrame, m: int = 20) -> DataFrame:
    """``tag_a, tag_b, w``: pairs of tags (``tag_a < tag_b``) on at least ``m`` posts."""
    return (
        posts.select(F.inline(pair_array(F.col("tags"))))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("w"))
        .where(F.col("w") >= F.lit(m))
    )


def _directed(links: DataFrame) -> DataFrame:
    a = links.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), "w")
    b = links.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"), "w")
    return a.unionByName(b)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component``: every linked node with the smallest node it can reach.

    ``a`` and ``b`` name the two ends of a link; links from a node to itself or to null
    are ignored.  Each round first ties the larger neighbours of a node to its smallest
    neighbour, then the smaller ones, until every group is a star around its smallest
    node.  Rounds grow with the logarithm of a group's width, and the edge list never
    grows.  Each round is one written table; the rounds stop when it repeats itself.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    edges = edges.where("node <> low").distinct()
    seen = None
    while True:
        state = Observation()
        edges = stored(edges.observe(
            state, F.count(F.lit(1)).alias("edges"), F.bit_xor(F.xxhash64("node", "low")).alias("digest"),
        ), "components")
        if state.get == seen or state.get["edges"] == 0:
            break
        seen = state.get
        near = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        smallest = near.groupBy("node").agg(F.least(F.min("low"), "node").alias("root"))
        large = near.join(smallest, "node").where("low > node").select(F.col("low").alias("node"), "root")
        roots = large.groupBy("node").agg(F.min("root").alias("low"))
        edges = large.join(roots, "node").select(
            F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"), "low",
        ).where("node <> low").distinct()
    members = edges.select("node", F.col("low").alias("component"))
    return members.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def tag_components(links: DataFrame) -> DataFrame:
    """Each linked tag with the smallest tag of its connected group and the group size."""
    labels = stored(connected_components(links, "tag_a", "tag_b"), "tag_components")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("tag"), "component", "size")


def tag_rank(links: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """Weighted PageRank of linked tags; ranks sum to 1.

    ``rank(t) = (1 - d) / N + d * sum over neighbours u of rank(u) * w(u, t) / W(u)``,
    iterated until the largest relative change of a round falls below ``tol`` (the
    remaining error is then below ``tol * d / (1 - d)``, under 1e-5 by default).  Every
    linked tag has a link, so no rank mass leaks.
    """
    directed = _directed(links)
    weights = directed.groupBy("src").agg(F.sum("w").alias("_W"))
    edges = directed.join(weights, "src").select(
        "src", "dst", (F.col("w") / F.col("_W")).alias("p"), "_W"
    ).checkpoint()
    out_w = edges.select("src", "_W").distinct()
    # Without the teleport term the rank of an undirected weighted graph is proportional
    # to the weighted degree, so the iteration starts there rather than at 1/N.
    totals = out_w.agg(F.count(F.lit(1)).alias("n"), F.sum("_W").alias("w")).first()
    n = totals["n"]
    if n == 0:
        return out_w.select(F.col("src").alias("tag"), F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    ranks = out_w.select(F.col("src").alias("tag"), (F.col("_W") / F.lit(float(totals["w"]))).alias("rank"))
    ranks = ranks.checkpoint()
    while True:
        flow = edges.join(ranks.withColumnRenamed("tag", "src"), "src").groupBy(
            F.col("dst").alias("tag")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        updated = F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))
        changes = Observation()
        new = ranks.join(flow, "tag", "left").select(
            "tag", updated.alias("rank"), (F.abs(updated - F.col("rank")) / F.col("rank")).alias("_d"),
        ).observe(changes, F.max("_d").alias("change")).checkpoint()
        change = changes.get["change"]
        ranks = new.select("tag", "rank")
        if change is None or change < tol:
            break
    return ranks
