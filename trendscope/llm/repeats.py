"""Removing long byte strings that occur more than once in a corpus.

A suffix array would put equal strings side by side, but no machine can hold or compare all
suffixes of a large corpus.  So suffixes are sorted in separate buckets, and only those that
can have an equal:

1. A difference cover picks 17 of every 273 places.  For any two places there is a distance below
   273 that leads from both to picked places.  Hence two equal strings of 400 bytes
   contain two equal strings of 128 bytes that start at picked places.  These are ranked first.
2. Only suffixes with a picked place of repeated rank within reach are sorted, one
   bucket of suffixes at a time.  Ties over the full length are repeated strings.

Ranks and sort keys are 64-bit hashes of the strings: any order serves in which equal strings, and
only they, tie.  A string is hashed as a polynomial in two ways: modulo 2^64, which spreads well but
is blind to some regular patterns, and modulo a prime, which is not.  Two different strings tie by
chance once in about 2^64 pairs, and in such patterns once in 2^22.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trendscope.llm.packs import (
    PACK_BYTES, answers_of, ask, body_of, pack_texts, rows_of, with_replies,
)

#: Every distance modulo PERIOD is a difference of two of these places.
PERIOD = 273
COVER = [1, 2, 4, 8, 16, 32, 64, 91, 117, 128, 137, 182, 195, 205, 234, 239, 256]
BASE = 0x9E3779B97F4A7C15
PRIME = (1 << 31) - 1
PRIME_BASE = 1_284_865_837


@cache
def byte_values() -> np.ndarray:
    return np.random.default_rng(400).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@cache
def prime_powers(base: int, count: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % np.uint64(PRIME)])
    return out[:count]


class Strings:
    """Hashes of the strings of a pack of texts, by place."""

    def __init__(self, body: bytes, ends: list[int]):
        self.bytes = np.frombuffer(body, np.uint8)
        self.ends = np.array(ends, np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        room = 1 << max(19, len(body).bit_length())
        self.back = powers(pow(BASE, -1, 1 << 64), room)
        self.sums = np.zeros(len(body) + 1, np.uint64)
        np.cumsum(byte_values()[self.bytes] * powers(BASE, room)[:len(body)], out=self.sums[1:])
        self.prime_back = prime_powers(pow(PRIME_BASE, -1, PRIME), room)
        self.prime_sums = np.zeros(len(body) + 1, np.uint64)  # never overflows: each part is under 2^31
        values = (byte_values() % np.uint64(PRIME))[self.bytes] * prime_powers(PRIME_BASE, room)[:len(body)]
        np.cumsum(values % np.uint64(PRIME), out=self.prime_sums[1:])

    def hashes(self, at: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        prime = (self.prime_sums[at + length] - self.prime_sums[at]) % np.uint64(PRIME) * self.prime_back[at]
        return (self.sums[at + length] - self.sums[at]) * self.back[at] ^ prime % np.uint64(PRIME) * np.uint64(BASE)

    def whole(self, length: int) -> np.ndarray:
        """Whether a string of ``length`` bytes that starts at each place ends within its text."""
        steps = np.zeros(len(self.bytes) + 1, np.int32)
        fits = self.ends - self.starts >= length
        np.add.at(steps, self.starts[fits], 1)
        np.add.at(steps, self.ends[fits] - length + 1, -1)
        return np.cumsum(steps[:-1]) > 0


def within(marks: np.ndarray, before: int, after: int) -> np.ndarray:
    """Whether any mark lies from ``before`` places before to ``after`` places after each place."""
    sums = np.concatenate([np.zeros(before + 1, np.int32), np.cumsum(marks, dtype=np.int32)])
    sums = np.concatenate([sums, np.full(after, sums[-1], np.int32)])
    return sums[before + after + 1:] > sums[:len(marks)]


class Pack:
    """One pack's part in the search for strings of ``length`` bytes that occur again."""

    def __init__(self, row: dict, length: int):
        body = body_of(row)
        self.length, self.strings = length, Strings(body, row["ends"])
        s = self.strings
        sample = length - PERIOD + 1
        picked = np.zeros(PERIOD, bool)
        picked[COVER] = True
        places = np.resize(picked, len(s.bytes)) & s.whole(sample)
        self.places = np.flatnonzero(places)
        self.long = np.flatnonzero(s.ends - s.starts >= length)
        spans = zip(s.starts[self.long].tolist(), s.ends[self.long].tolist())
        texts = np.fromiter((xxhash.xxh3_64_intdigest(body[a:b]) for a, b in spans), np.uint64, len(self.long))
        self.ranks, self.at, self.times = np.unique(
            np.concatenate([s.hashes(self.places, sample), texts]), return_inverse=True, return_counts=True)

    def ask_ranks(self) -> tuple[np.ndarray, np.ndarray]:
        return self.ranks, self.times.astype(np.uint64)

    def ask_suffixes(self, rank_replies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes that can have an equal.  Of equal texts only the first sends its suffixes, twice."""
        s = self.strings
        answers = answers_of(rank_replies)[self.at]
        shared = np.zeros(len(s.bytes), bool)
        shared[self.places[answers[:len(self.places)] > 0]] = True
        able = within(shared, 0, PERIOD - 1) & s.whole(self.length)
        copies = answers[len(self.places):]
        self.copied = self.long[copies > 0]
        seen, twice = set(), np.zeros(len(s.bytes), bool)
        for text, rank, copy in zip(self.long, self.at[len(self.places):], copies):
            if copy:
                own = slice(s.starts[text], s.ends[text])
                if copy == FIRST and rank not in seen:
                    twice[own] = True
                else:
                    able[own] = False
                seen.add(rank)
        self.able = np.flatnonzero(able)
        keys = s.hashes(self.able, self.length)
        again = s.hashes(np.flatnonzero(able & twice), self.length)
        self.suffixes, at, times = np.unique(np.concatenate([keys, again]), return_inverse=True, return_counts=True)
        self.suffix_at = at[:len(keys)]
        return self.suffixes, times.astype(np.uint64)

    def removed(self, suffix_replies: list[bytes]) -> np.ndarray:
        """Whether each byte lies in a repeated string."""
        s = self.strings
        starts = np.zeros(len(s.bytes), bool)
        starts[self.able[answers_of(suffix_replies)[self.suffix_at] > 0]] = True
        covered = within(starts, self.length - 1, 0)
        for text in self.copied:
            covered[s.starts[text]:s.ends[text]] = True
        return covered


#: Answers about a key: it occurs once, in an earlier pack too, or again but not earlier.
ONCE, LATER, FIRST = 0, 1, 2


def repeated(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    again = np.concatenate([~new[1:], [False]]) | ~new | (times[order] > 1)
    out = np.empty(len(keys), np.uint64)
    out[order] = np.where(again, np.where(new, FIRST, LATER), ONCE)
    return out


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """``id, n_bytes, removed, kept`` for every row of ``docs``.

    Texts are taken as UTF-8 bytes.  Each byte that lies in a string of ``length`` bytes which also
    starts at any other place of the corpus is removed.  ``removed`` lists the removed runs as
    ``start, end``; ``kept`` holds the other bytes.  All places of a repeated string are
    removed, the first one included.  Strings never reach over the end of a text.  Rows that
    repeat a text are copies of each other.  Null texts are empty.  ``length`` is at least 304.
    """
    packs, total = pack_texts(docs, id, text, PACK_BYTES)
    ranks = ask(packs, lambda row: Pack(row, length).ask_ranks(), total, repeated, "ranks")
    packs = with_replies(packs, ranks, "ranks")
    suffixes = ask(packs, lambda row: Pack(row, length).ask_suffixes(row["ranks"]), total, repeated, "suffixes")
    packs = with_replies(packs, suffixes, "suffixes")
    id_type = packs.schema["ids"].dataType.elementType
    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    arrow = pa.schema([("id", to_arrow_type(id_type)), ("n_bytes", pa.int64()), ("removed", pa.list_(run)),
                       ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            pack = Pack(row, length)
            pack.ask_suffixes(row["ranks"])
            gone, rows = pack.removed(row["suffixes"]), []
            for name, start, end in zip(row["ids"], pack.strings.starts, pack.strings.ends):
                own = gone[start:end]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]])))
                runs = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
                rows.append((name, end - start, runs, pack.strings.bytes[start:end][~own].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), arrow.types)],
                                             schema=arrow)

    return packs.mapInArrow(cut, f"id {id_type.simpleString()}, n_bytes long, "
                                 "removed array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", id)


def without_repeats(spark, folder: str) -> DataFrame:
    """What is left of each document of the ``documents`` table without repeated strings of 400 bytes."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
