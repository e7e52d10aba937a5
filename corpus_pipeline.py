"""Preparing a corpus for training: from raw documents to even shards of a weighted mix.

``run`` applies the stages in order to the ``documents`` table of a folder.  Each stage takes all
that the one before has kept and is written as Parquet, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendscope.llm.decontaminate import without_benchmark
from trendscope.llm.mixing import mixed_documents
from trendscope.llm.quality import fit_quality, quality_scores
from trendscope.llm.running import unused
from trendscope.llm.sharding import shard_documents
from trendscope.llm.simhash import one_of_each
from trendscope.workspace import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on all quality labels, does not reject."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = unused(docs, "quality")
    return quality_scores(docs, model, score=score).where(F.col(score) >= 0.5).drop(score)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by at most two changed bits."""
    return one_of_each(docs, shingle=3, max_bits=2)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the ``benchmark`` table."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target shares: documents are repeated, cut or left out to fit."""
    mixed = mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def even_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's shard and its place there."""
    return shard_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_leaks),
    ("mixing", weighted_mix),
    ("sharding", even_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shards of the prepared corpus of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
