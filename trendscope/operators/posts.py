"""Tagged posts: quarters, tag counts, catalog names and tag statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.functions.periods import calendar_post_quarter_key, post_quarter_key
from trendscope.functions.tags import parse_tags, split_tags

QUARTER_RULES = {"shifted": post_quarter_key, "calendar": calendar_post_quarter_key}


def post_periods(tagged: DataFrame, quarters: str = "shifted") -> DataFrame:
    """``post_id, time, tags``: quarter key and distinct lower-cased tags of each post."""
    if quarters not in QUARTER_RULES:
        raise ValueError(f"quarters must be one of {sorted(QUARTER_RULES)}")
    return tagged.select(
        "post_id",
        QUARTER_RULES[quarters](F.col("created_at")).alias("time"),
        parse_tags(F.col("tags")).alias("tags"),
    )


def filter_min_period(posts: DataFrame, min_period: str = "20151") -> DataFrame:
    """Posts whose quarter key is at or after ``min_period`` (``yyyyQ`` keys order as text)."""
    return posts.where(F.col("time") >= F.lit(min_period))


def count_tags(posts: DataFrame, weight: str | None = None) -> DataFrame:
    """Posts per quarter and tag (``time, tag, n``); a post counts once per distinct tag.

    Tags are exploded per post and counted with a partial (map-side) aggregate, so a
    very popular tag is summed within each task before the shuffle.  With ``weight``
    each row stands for that many posts (rows of ``tag_set_counts``).
    """
    n = F.lit(1) if weight is None else F.col(weight)
    return (
        posts.select("time", F.explode("tags").alias("tag"), n.alias("_w"))
        .groupBy("time", "tag")
        .agg(F.sum("_w").cast("long").alias("n"))
    )


def tag_set_counts(posts: DataFrame) -> DataFrame:
    """Posts per quarter and sorted tag set (``time, tags, n``), a compact form of the posts."""
    return posts.groupBy("time", F.array_sort("tags").alias("tags")).agg(F.count(F.lit(1)).alias("n"))


def join_display_names(tag_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Counts of catalog tags with the catalog's kind and display name."""
    return tag_counts.join(catalog.select("tag", "kind", "name"), "tag").select(
        "time", "tag", "kind", "name", "n"
    )


# Score table of each catalog kind.
METRIC_BY_KIND = {"language": "NumPost", "technology": "Tech"}


def named_post_counts(tag_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """``metric, time, language, n`` for catalog tags: NumPost for languages, Tech for technologies."""
    kind = F.col("kind")
    metric = F.when(kind == "language", F.lit("NumPost")).when(kind == "technology", F.lit("Tech"))
    return join_display_names(tag_counts, catalog).select(
        metric.alias("metric"), "time", F.col("name").alias("language"), "n"
    ).where(F.col("metric").isNotNull())


def pair_array(tags) -> F.Column:
    """All unordered pairs ``(tag_a < tag_b)`` of a post's distinct tags.

    A post carries a handful of tags (the site allows five), so its pairs are built from
    its own array, never from a join across posts.
    """
    t = F.array_sort(tags)
    return F.flatten(F.transform(t, lambda x, i: F.transform(
        F.filter(t, lambda y, j: j > i),
        lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b")),
    )))


def tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Posts per quarter carrying both tags of each pair (``time, tag_a, tag_b, n``)."""
    return (
        posts.select("time", F.inline(pair_array(F.col("tags"))))
        .groupBy("time", "tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def language_tech_affinity(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each catalog language with posts and each technology: share of its posts with both.

    Each post meets the catalog by tag, once for its languages and then for its technologies, so a
    catalog of any size works.  Pairs that never meet have a row with 0.
    """
    languages = catalog.where("kind = 'language'").select("tag", F.col("name").alias("language"))
    technologies = catalog.where("kind = 'technology'").select("tag", F.col("name").alias("technology"))
    with_language = posts.select("tags", F.explode("tags").alias("tag")).join(languages, "tag")
    both = (with_language.select("language", F.explode("tags").alias("tag")).join(technologies, "tag")
            .groupBy("language", "technology").agg(F.count(F.lit(1)).alias("both")))
    per_language = with_language.groupBy("language").agg(F.count(F.lit(1)).alias("posts"))
    return per_language.crossJoin(technologies.select("technology")).join(both, ["language", "technology"], "left").select(
        "language", "technology", "posts", F.coalesce("both", F.lit(0)).cast("long").alias("both"),
        (F.lit(100.0) * F.coalesce("both", F.lit(0)) / F.col("posts")).alias("affinity"))


def tagged_post_volume(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Posts per quarter, and how many carry a catalog language or technology tag.

    Posts with the same tags are counted first; each set of tags then meets the catalog once.
    """
    sets = tag_set_counts(posts)
    found = sets.select("*", F.explode_outer("tags").alias("tag")).join(catalog.select("tag", "kind"), "tag", "left")

    def any_of(kind: str):
        return F.max(F.when(F.col("kind") == kind, F.col("n")).otherwise(F.lit(0))).alias(kind)

    found = found.groupBy("time", "tags", "n").agg(any_of("language"), any_of("technology"))
    return found.groupBy("time").agg(F.sum("n").alias("posts"), F.sum("language").alias("with_language"),
                                     F.sum("technology").alias("with_technology"))


def tag_case_variants(tagged: DataFrame) -> DataFrame:
    """Tags written in two or more letter cases: spellings and mentions per lower-cased tag."""
    pieces = tagged.select(F.explode(split_tags(F.col("tags"))).alias("_piece"))
    return (
        pieces.groupBy(F.lower("_piece").alias("tag"))
        .agg(F.count_distinct("_piece").alias("spellings"), F.count(F.lit(1)).alias("mentions"))
        .where(F.col("spellings") >= 2)
    )
