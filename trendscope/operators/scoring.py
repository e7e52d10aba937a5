"""Shares and weighted combinations of score tables.

Score tables are long rows ``metric, time, language, score``: one row per table,
quarter and name.  Combining tables is one aggregate over those rows rather than a
chain of joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The five language tables in fold order with their stated weights.
DEFAULT_WEIGHTS = (
    ("NumPost", 0.5),
    ("NumPush", 0.3),
    ("NumPR", 0.5),
    ("NumIssue", 0.5),
    ("NumStar", 0.1),
)
LANGUAGE_TABLES = tuple(t for t, _ in DEFAULT_WEIGHTS)


def percent_share(counts: DataFrame, by=("metric", "time"), n: str = "n",
                  out: str = "score") -> DataFrame:
    """``100 * n / total`` within each ``by`` group, unrounded."""
    w = Window.partitionBy(*by)
    return counts.withColumn(out, F.lit(100.0) * F.col(n) / F.sum(n).over(w))


def combine_coefficients(weights: Sequence[tuple[str, float]],
                         weighting: str = "compound") -> list[tuple[str, float]]:
    """Effective coefficient of each table.

    ``compound`` reproduces the left fold the published scores use: each fold step
    multiplies the running, already weighted total by the running weight sum, so with
    ``W(k) = w(1) + ... + w(k)`` table ``i`` of ``n >= 2`` gets
    ``w(i) * W(max(i, 2)) * ... * W(n - 1)``; a single table gets 1.  ``linear`` uses
    the weights as given.
    """
    weights = [(t, float(w)) for t, w in weights]
    if not weights:
        raise ValueError("at least one (table, weight) pair is needed")
    if len({t for t, _ in weights}) != len(weights):
        raise ValueError("each table may appear only once among the weights")
    if weighting == "linear":
        return weights
    if weighting != "compound":
        raise ValueError("weighting must be 'compound' or 'linear'")
    n = len(weights)
    if n == 1:
        return [(weights[0][0], 1.0)]
    running = []
    total = 0.0
    for _, w in weights:
        total += w
        running.append(total)
    out = []
    for i, (t, w) in enumerate(weights, start=1):
        c = w
        for k in range(max(i, 2), n):
            c *= running[k - 1]
        out.append((t, c))
    return out


def join_common_periods(scores: DataFrame, tables: Sequence[str] = LANGUAGE_TABLES) -> DataFrame:
    """Rows of the listed tables in quarters where every listed table has a row.

    The set of tables present in a quarter is gathered with a window over the quarter
    (at most ``len(tables)`` names per set), so the score rows are read once.
    """
    tables = list(dict.fromkeys(tables))
    picked = scores.where(F.col("metric").isin(tables))
    present = F.size(F.collect_set("metric").over(Window.partitionBy("time")))
    return picked.withColumn("_k", present).where(F.col("_k") == len(tables)).drop("_k")


def combine_scores(scores: DataFrame, weights: Sequence[tuple[str, float]] = DEFAULT_WEIGHTS,
                   metric: str = "LangCombined", weighting: str = "compound") -> DataFrame:
    """Weighted sum over the union of languages of each common quarter; missing counts 0."""
    coefs = combine_coefficients(weights, weighting)
    coef = None
    for t, c in coefs:
        coef = (F.when(F.col("metric") == t, F.lit(c)) if coef is None
                else coef.when(F.col("metric") == t, F.lit(c)))
    common = join_common_periods(scores, [t for t, _ in coefs])
    return common.groupBy("time", "language").agg(
        F.sum(coef * F.col("score")).alias("score")
    ).select(F.lit(metric).alias("metric"), "time", "language", "score")


def join_weighted_pair(scores: DataFrame, a: str = "NumPost", b: str = "NumPush",
                       wa: float = 0.5, wb: float = 0.3, metric: str = "pair") -> DataFrame:
    """``wa * a + wb * b`` over the quarters both tables have."""
    return combine_scores(scores, [(a, wa), (b, wb)], metric=metric, weighting="linear")


def score_documents(scores: DataFrame) -> DataFrame:
    """``table, _id, time, language, score`` with ``_id`` = time immediately followed by name."""
    return scores.select(
        F.col("metric").alias("table"),
        F.concat(F.col("time"), F.col("language")).alias("_id"),
        "time", "language", "score",
    )
