"""Repositories that the same people care about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendscope.workspace import stored


def similar_repos(archive: DataFrame, min_people: int = 3, min_similarity: float = 0.1) -> DataFrame:
    """``repo_a, repo_b, shared, similarity`` of all pairs of repositories with much the same audience.

    The audience is everybody who acted on a repository; the similarity of two is the people in both,
    divided by those in either.  Pairs below ``min_similarity`` and repositories of fewer than
    ``min_people`` are left out; every other pair is found.

    Two similar audiences must share somebody among their rarest people: those left after taking away
    as many as a match needs, less one.  Only these people bring repositories together, so
    people who are everywhere seldom do.  How many of them two repositories share
    tells whether the others could make the pair similar enough; only then is it counted in full.
    """
    def needed(size: str) -> Column:
        return F.greatest(F.lit(1), F.ceil(F.col(size) * min_similarity - 1e-9))

    def similarity(shared: Column) -> Column:
        return shared / (F.col("a.size") + F.col("b.size") - shared)

    people = archive.select(F.col("repo.name").alias("repo"), F.col("actor.id").alias("who")).where(
        "repo <> '' and who is not null").distinct()
    sizes = people.groupBy("repo").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_people)
    people = stored(people.join(sizes, "repo"), "audiences")
    spread = people.groupBy("who").agg(F.count(F.lit(1)).alias("repos"))
    rarity = F.row_number().over(Window.partitionBy("repo").orderBy("repos", "who"))
    place = rarity + F.col("size") - F.count(F.lit(1)).over(Window.partitionBy("repo"))
    people = stored(people.join(spread.where("repos > 1"), "who").withColumn("place", place).select(
        "who", "repo", "size", (F.col("place") <= F.col("size") - needed("size") + 1).alias("rare")), "shared_people")
    # The smaller repository is a, so that the count below follows the shorter list.
    a, b = (people.where("rare").select("who", F.struct("size", "repo").alias(name)) for name in "ab")
    near = F.col("a.size") >= F.col("b.size") * min_similarity - 1e-9
    pairs = a.join(b, "who").where((F.col("a") < F.col("b")) & near).groupBy("a", "b").agg(F.count(F.lit(1)).alias("found"))
    # Anybody else in both comes after the rare people of a or of b, whichever end first; b has the most people after them.
    most = F.least(F.col("found") + needed("b.size") - 1, "a.size")
    pairs = pairs.where(similarity(most) >= min_similarity).select("a", "b")
    both = pairs.join(people.select(F.struct("size", "repo").alias("a"), "who"), "a").join(
        people.select(F.struct("size", "repo").alias("b"), "who"), ["b", "who"])
    shared = both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    return shared.select(F.least("a.repo", "b.repo").alias("repo_a"), F.greatest("a.repo", "b.repo").alias("repo_b"),
                         "shared", similarity(F.col("shared")).alias("similarity")).where(F.col("similarity") >= min_similarity)
