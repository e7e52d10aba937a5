"""Operators that hand a table through keep columns of any name, and take empty tables and repeated rows."""

import pytest
from pyspark.sql import functions as F

from trendscope.llm import decontaminate, mixing, quality, simhash

NAMES = ("row", "_row", "_id", "_label", "label", "_quality", "parts", "rank")
TEXTS = ["one two three four five six seven eight nine ten", "yes it is", None, ""]


@pytest.fixture(scope="module")
def table(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (0, TEXTS[0])], "doc_id long, text string").withColumn("source", F.lit("s"))
    return docs.withColumns({name: F.lit(name) for name in NAMES})


def operators(spark):
    items = spark.createDataFrame([(1, "Yes"), (2, TEXTS[0])], "item_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    return {
        "near duplicates": simhash.one_of_each,
        "benchmark": lambda docs: decontaminate.without_benchmark(docs, items),
        "mix": mixing.mixed_documents,
        "quality": lambda docs: quality.quality_scores(docs, quality.fit_quality(docs, labels)).drop("score"),
    }


@pytest.mark.parametrize("name,ids", [("near duplicates", [0, 1, 2]), ("benchmark", [1, 2, 3]), ("mix", [0, 0, 1]),
                                      ("quality", [0, 0, 1, 2, 3])])
def test_columns_pass_through(spark, table, name, ids):
    apply = operators(spark)[name]
    found = apply(table)
    assert found.columns == table.columns
    rows = found.collect()
    assert sorted(r["doc_id"] for r in rows) == ids
    assert all(r[c] == c for r in rows for c in NAMES)
    assert apply(table.limit(0)).count() == 0
