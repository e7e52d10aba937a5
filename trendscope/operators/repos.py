"""Repository languages: main language, size filter, per-language counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendscope.sources.checked import REASON, Checked, evaluate_once

# Placeholder main language of a repository with no languages listed.
NO_LANGUAGE = "None"


def main_language_expr(languages) -> F.Column:
    """The entry with most bytes, the first written winning ties; ``None``/0 for ``[]``.

    Built from array functions on the row itself, so picking the main language needs
    no shuffle.
    """
    sizes = F.transform(languages, lambda x: x["bytes"])
    pos = F.array_position(sizes, F.array_max(sizes)).cast("int")
    empty = F.struct(F.lit(NO_LANGUAGE).alias("name"), F.lit(0).cast("long").alias("bytes"))
    return F.when(F.size(languages) == 0, empty).otherwise(F.element_at(languages, pos))


def main_language(repos: DataFrame) -> DataFrame:
    """``repo_name, language, bytes`` of each parsed listing (``repo_name, languages``)."""
    main = main_language_expr(F.col("languages"))
    return evaluate_once(repos, "repo_name", main["name"].alias("language"), main["bytes"].alias("bytes"))


def filter_dummy_repos(main: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Listings whose main language has strictly more than ``min_bytes`` bytes."""
    return main.where(F.col("bytes") > F.lit(min_bytes))


def repo_main_languages(repos: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Main language of every listing that is not empty or near-empty."""
    return filter_dummy_repos(main_language(repos), min_bytes)


def count_repos(main: DataFrame) -> DataFrame:
    """Listings per main language, names as written."""
    return main.groupBy("language").agg(F.count(F.lit(1)).alias("repos"))


def top_languages(repo_counts: DataFrame, k: int = 39) -> DataFrame:
    """The ``k`` languages with most listings, ties by name; ``rank`` 1..k.

    The limit is applied by a top-k sort before the rank is numbered, so only ``k``
    rows ever reach the single-partition numbering window.
    """
    top = repo_counts.orderBy(F.desc("repos"), F.asc("language")).limit(k)
    w = Window.orderBy(F.desc("repos"), F.asc("language"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "language", "repos")


def language_bytes_total(repos: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Per entry name: total bytes, listings naming it, listings where it is the main one.

    One pass: each listing's entries are exploded with their position, and a listing
    counts once per name (at the name's first position); the main-language count uses
    the same size rule as ``filter_dummy_repos``.
    """
    main = main_language_expr(F.col("languages"))
    staged = repos.select(
        F.col("languages"),
        F.transform(F.col("languages"), lambda x: x["name"]).alias("_names"),
        main["name"].alias("_main"),
        (main["bytes"] > F.lit(min_bytes)).alias("_kept"),
    )
    entries = staged.select(
        "_names", "_main", "_kept", F.posexplode("languages").alias("_pos", "_e")
    )
    first = F.array_position(F.col("_names"), F.col("_e.name")) == F.col("_pos") + 1
    is_main = first & F.col("_kept") & (F.col("_e.name") == F.col("_main"))
    return entries.groupBy(F.col("_e.name").alias("language")).agg(
        F.sum(F.col("_e.bytes")).alias("bytes"),
        F.sum(first.cast("long")).alias("listings"),
        F.sum(is_main.cast("long")).alias("main"),
    )


def approx_repo_bytes_quantiles(main: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of main-language bytes.

    ``percentile_approx`` keeps a bounded quantile sketch per language (rank error at
    most n / ``accuracy``), merged map-side, so a language with a very large number of
    repositories never gathers its values in one task.
    """
    q = F.percentile_approx("bytes", [0.5, 0.9], accuracy)
    return main.groupBy("language").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("language", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def duplicate_repo_report(repos: Checked) -> DataFrame:
    """Repositories listed two or more times, with how their listings differ.

    ``variants`` counts distinct raw language values (null is a value), compared by
    SHA-256 digest so only digests are shuffled; ``mains`` counts distinct main-language
    names among the listings that parse.
    """
    parsed = repos.parsed
    main = main_language_expr(F.col("languages"))
    return (
        parsed.select(
            "repo_name",
            F.struct(F.sha2(F.col("_text"), 256).alias("v")).alias("_value"),
            F.when(F.col(REASON).isNull(), main["name"]).alias("_main"),
        )
        .groupBy("repo_name")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("_value").alias("variants"),
            F.count_distinct("_main").alias("mains"),
        )
        .where(F.col("listings") >= 2)
    )


def main_language_changes(main: DataFrame) -> DataFrame:
    """Listings of repositories whose listings disagree on the main language.

    ``main`` is ``main_language`` output (every usable listing).  Repositories are
    counted by distinct main language with a partial aggregate; only the disagreeing
    ones, usually few, are joined back to their listings.
    """
    disagree = (
        main.groupBy("repo_name").agg(F.count_distinct("language").alias("_k"))
        .where(F.col("_k") > 1).select("repo_name")
    )
    return main.join(disagree, "repo_name", "left_semi").select("repo_name", "language", "bytes")
