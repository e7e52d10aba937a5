import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from pyspark.sql import functions as F

from trendscope.llm import language_model, packs
from trendscope.llm.packs import SETTINGS, bucketed


def test_python_gets_a_few_large_rows_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"key": [0], "rows": [batch.num_rows]})

    before = {key: spark.conf.get(key) for key in SETTINGS}
    large = spark.range(0, 12, 1, 1).select(F.expr("cast(repeat('a', 2000000) as binary)").alias("body"))
    seen = [r["rows"] for r in bucketed(large.mapInArrow(sizes, "key long, rows long"), "key", 1).collect()]
    assert sum(seen) == 12 and max(seen) <= 3
    assert {key: spark.conf.get(key) for key in SETTINGS} == before


def test_rows_between_packs_and_buckets_grow_with_the_text(spark, monkeypatch):
    """Sixteen times the text makes about sixteen times the questions, not 256 times."""
    monkeypatch.setattr(packs, "SMALL_BYTES", 16_000)
    monkeypatch.setattr(packs, "BUCKET_BYTES", 4_000)

    def words(row):
        found = np.unique(np.frombuffer(packs.body_of(row), "<u8") * np.uint64(0x9E3779B97F4A7C15))
        return found, np.ones(len(found), np.uint64)

    def asked(texts: int) -> int:
        docs = spark.range(0, texts, 1, 1).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
        rows, size = packs.pack_texts(docs, "id", "text", 1_000)
        found = packs.ask(rows, words, size, packs.totals, "found")
        return found.agg(F.sum(F.size("found"))).first()[0]

    few, many = asked(250), asked(4_000)
    assert 8 * few < many < 32 * few


def test_tokens_are_those_of_white_space():
    texts = [b"", b" \n", b"One two", b"\x0b one\x1cA\x0c\rTWO \t", "é É x".encode(), bytes(range(1, 128))]
    ends, body = language_model.tokens_of(texts)
    want = [w for t in texts for w in [*t.lower().split(), b""]]
    words = language_model.Words({"body": zstandard.compress(body), "bytes": len(body), "ends": ends, "ids": [
        {"id": i, "held_out": False} for i in range(len(texts))]}).words
    assert words.tolist() == [xxhash.xxh64_intdigest(w) for w in want]
    assert ends == np.cumsum([len(t.split()) + 1 for t in texts]).tolist()
