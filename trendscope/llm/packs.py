"""Looking up millions of keys per text in a table too large for any one machine.

Texts are gathered into packs, each one row of a stored table.  A pack
asks the corpus about all its 64-bit keys (words, word pairs, byte strings) at once: it
sorts them and sends each range of keys to the bucket that owns the range.  A bucket sees
the question of every pack for its range and answers key by key.  Packs merge their own
repetitions first, so a key that is everywhere costs one entry for each pack: some megabytes in its
bucket for every terabyte of text.  Otherwise memory is bounded by the size of a pack and of a bucket.

Every pack asks nearly every bucket.  Packs and buckets of a fixed size would make the rows between them grow with
the square of the corpus.  So both sizes grow with its square root: the rows then grow in proportion to the text, and the
memory of a task with the square root (packs of a few megabytes for 50 GB of text).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trendscope.workspace import fresh_dir

#: Text of a pack, and text for which there is a bucket, in a corpus of up to SMALL_BYTES; see :func:`growth`.
#: Small, as a task makes arrays of many times their size.
PACK_BYTES = 128 << 10
BUCKET_BYTES = 768 << 10
SMALL_BYTES = 64 << 20
#: Text that one task works on.
TASK_BYTES = 16 << 20
#: While packs are worked on, Spark deletes what a query shuffled as soon as the query ends, and hands Python a few
#: packs at a time: those of a whole task, with their replies, would fill both sides with hundreds of megabytes.
SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
QUESTION = "pack long, bucket long, keys binary, values binary"


def growth(size: int) -> float:
    """How many times larger packs and buckets are for ``size`` bytes of text than for a small corpus."""
    return max(1.0, size / SMALL_BYTES) ** 0.5


@contextmanager
def pack_settings(spark: SparkSession) -> Iterator[None]:
    """Run what is computed inside with :data:`SETTINGS`; the session's own come back afterwards."""
    before = {key: spark.conf.get(key) for key in SETTINGS}
    try:
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def bucketed(df: DataFrame, key: str, buckets: int, gather: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """``df`` stored in files split by a hash of ``key``, so that joins on it only move the other side.

    ``gather`` may group the rows by ``key`` once they are split.  Later steps read the files alone, so
    what was shuffled to make them is deleted at once.
    """
    spark, name = df.sparkSession, f"by_{key}_{uuid.uuid4().hex}"
    with pack_settings(spark):
        writer = gather(df.repartition(buckets, key)).write.bucketBy(buckets, key).option("compression", "zstd")
        writer.option("path", fresh_dir(spark, name)).saveAsTable(name)
    out = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # forgets the name; the files stay
    return out


def joined(texts: list[bytes]) -> tuple[list[int], bytes]:
    """Places where the texts end when laid end to end, and the whole."""
    return np.cumsum([len(t) for t in texts]).tolist(), b"".join(texts)


def pack_texts(docs: DataFrame, id: str, text: str, pack_bytes: int,
               encode: Callable[[list[bytes]], tuple[list[int], bytes]] = joined) -> tuple[DataFrame, int]:
    """Stored table ``pack, ids, ends, body, bytes`` and the UTF-8 bytes of all texts.

    Each row has texts of about ``pack_bytes`` bytes, more in a large corpus; a longer text has a row of its own.  ``encode``
    turns the texts of a row into ``ends`` and ``body``, which has ``bytes`` bytes and is stored compressed.
    """
    total = int(docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0)
    pack_bytes = int(pack_bytes * growth(total))
    rows = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType
    arrow = pa.schema([("pack", pa.int64()), ("ids", pa.list_(to_arrow_type(id_type))),
                       ("ends", pa.list_(pa.int64())), ("body", pa.binary()), ("bytes", pa.int64())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def row() -> pa.RecordBatch:
            ends, body = encode(texts)
            values = number, ids, ends, zstandard.ZstdCompressor().compress(body), len(body)
            return pa.RecordBatch.from_arrays([pa.array([x], type=t) for x, t in zip(values, arrow.types)], schema=arrow)

        for batch in batches:
            for one, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                value = value.as_py()
                if texts and size + len(value) > pack_bytes:
                    yield row()
                    number, ids, texts, size = number + 1, [], [], 0
                ids.append(one)
                texts.append(value)
                size += len(value)
        if texts:
            yield row()

    packed = rows.mapInArrow(gather, f"pack long, ids array<{id_type.simpleString()}>, ends array<long>, "
                                     "body binary, bytes long")
    return bucketed(packed, "pack", total // TASK_BYTES + 1), total


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def body_of(row: dict) -> bytes:
    return zstandard.ZstdDecompressor().decompress(row["body"], max_output_size=max(1, row["bytes"]))


def byte_places(numbers: np.ndarray) -> np.ndarray:
    """A row for each place of the bytes of 64-bit numbers, or of rows of them."""
    places = 8 * (numbers.shape[1] if numbers.ndim > 1 else 1)
    each = numbers.astype("<u8", order="C", copy=False).view(np.uint8).reshape(-1, places)
    out = np.empty(each.shape[::-1], np.uint8)
    for k in range(places):
        out[k] = each[:, k]
    return out


def to_bytes(numbers: np.ndarray) -> bytes:
    """64-bit numbers, or rows of them, with equal places of all bytes together: sorted or small ones compress well so."""
    return byte_places(numbers).tobytes()


def from_bytes(*data: bytes, columns: int = 1) -> np.ndarray:
    """The numbers of :func:`to_bytes`, row after row, of one or more pieces."""
    places = np.concatenate([np.frombuffer(d, np.uint8).reshape(8 * columns, -1) for d in data], axis=1)
    out = np.empty(places.shape[::-1], np.uint8)
    for k, place in enumerate(places):
        out[:, k] = place
    return out.view("<u8").reshape(-1)


def question(pack: int, keys: np.ndarray, values: np.ndarray, buckets: int, bits: int = 64) -> pd.DataFrame:
    """Rows that ask about the first ``bits`` of sorted distinct ``keys``, one for each bucket concerned.

    Keys travel as the difference to the one before, which has fewer bytes.
    """
    limits = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(keys, limits).tolist(), len(keys)]
    keys = keys >> np.uint64(64 - bits)
    steps, starts = np.diff(keys, prepend=np.uint64(0)), [i for i, j in zip(cuts, cuts[1:]) if j > i]
    steps[starts] = keys[starts]
    steps, values = byte_places(steps), byte_places(values)
    asked = [(pack, b, steps[:, i:j].copy().tobytes(), values[:, i:j].copy().tobytes())
             for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
    return pd.DataFrame(asked, columns=["pack", "bucket", "keys", "values"])


def ask(packs: DataFrame, questions: Callable[[dict], tuple[np.ndarray, np.ndarray]], size: int,
        answer: Callable[[np.ndarray, np.ndarray], np.ndarray], name: str, bits: int = 64) -> DataFrame:
    """Stored table ``pack`` and ``name``, a list of ``bucket, reply, known, total``: the answers to each pack's ``(keys, values)``.

    ``answer`` gets the keys and values that all packs sent to a bucket, in order of pack, and returns
    a number for each key.  A key with several values has a row of them, laid end to end for ``answer``.
    ``known`` is how many distinct keys of the bucket have an answer over 0, and ``total`` the sum of its
    values.  ``size`` is that of all texts.  The table is split by pack as the packs are, so joining the two
    moves neither.  Only the first ``bits`` of the keys are sent; those that are equal so far count as one.
    """
    buckets = int(size / (BUCKET_BYTES * growth(size))) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("pack", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("values", pa.binary())])
        for row in rows_of(batches):
            keys, values = questions(row)
            asked = question(row["pack"], keys, values, buckets, bits)
            yield pa.RecordBatch.from_pandas(asked, schema=schema, preserve_index=False)

    def reply(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("pack")
        cuts = [0, *np.cumsum([len(k) // 8 for k in group["keys"]]).tolist()]
        keys = from_bytes(*group["keys"])
        for i, j in zip(cuts, cuts[1:]):
            np.cumsum(keys[i:j], out=keys[i:j])
        values = from_bytes(*group["values"], columns=len(group["values"].iloc[0]) // len(group["keys"].iloc[0]))
        answers = answer(keys, values)
        found, replies = np.sort(keys[answers > 0]), byte_places(answers)
        known = np.count_nonzero(found[1:] != found[:-1]) + (len(found) > 0)
        return pd.DataFrame({"pack": group["pack"], "bucket": group["bucket"], "known": known, "total": int(values.view(np.int64).sum()),
                             "reply": [replies[:, i:j].copy().tobytes() for i, j in zip(cuts, cuts[1:])]})

    asked = packs.mapInArrow(send, QUESTION)
    answered = asked.groupBy("bucket").applyInPandas(
        reply, "pack long, bucket long, known long, total long, reply binary")
    one = F.struct("bucket", "reply", "known", "total")
    gather = lambda rows: rows.groupBy("pack").agg(F.array_sort(F.collect_list(one)).alias(name))
    return bucketed(answered, "pack", size // TASK_BYTES + 1, gather)


def with_replies(packs: DataFrame, replies: DataFrame, name: str) -> DataFrame:
    """``packs`` with column ``name``: all replies to a pack, in order of bucket, thus of key."""
    return packs.join(replies, "pack", "left").withColumn(name, F.col(f"{name}.reply"))


def answers_of(replies: list[bytes] | None) -> np.ndarray:
    """The answers to a pack's sorted keys."""
    return from_bytes(*(replies or [b""]))


def totals(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Answer each key with the sum of its values."""
    _, place = np.unique(keys, return_inverse=True)
    return np.bincount(place, values).astype(np.uint64)[place]
