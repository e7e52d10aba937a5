"""Near duplicates by SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscope.operators.graph import connected_components
from trendscope.llm.running import unused
from trendscope.workspace import stored

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64 majority bits of the XXH64 hashes of all shingles, as a signed number; 0 without words."""
    words = text.lower().split()  # bytes: lowers A-Z and splits at ASCII white space only
    shingle = min(shingle, len(words))
    if not shingle:
        return 0
    total, ones = len(words) - shingle + 1, np.zeros(64, np.int64)
    for first in range(0, total, SHINGLES_AT_ONCE):
        part = words[first:first + SHINGLES_AT_ONCE + shingle - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(shingle))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in joined), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprints(text: str, shingle: int) -> Column:
    """Fingerprint of a text column as a long; null counts as empty."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: pairs of distinct fingerprints (column ``print``) that differ in at most ``max_bits`` bits.

    ``max_bits`` changed bits leave at least ``8 - max_bits`` of the eight bytes as they are.
    So the index lists fingerprints under every choice of that many byte positions with
    their values: two fingerprints meet in a list exactly if they share the guaranteed number
    of positional bytes.  A list can differ only in the other ``max_bits`` bytes, and
    lists with one entry are dropped before the join.  Pairs are then checked bit by bit.
    """
    keys = []
    for number, places in enumerate(combinations(range(8), 8 - max_bits)):
        mask = sum(0xFF << (8 * p) for p in places)
        mask -= (mask >> 63) << 64  # as a signed long
        keys.append(F.struct(F.lit(number).alias("places"), F.col("print").bitwiseAND(F.lit(mask)).alias("shared")))
    index = prints.select("print", F.explode(F.array(*keys)).alias("key")).select("key.*", "print")
    lists = index.groupBy("places", "shared").agg(F.count(F.lit(1)).alias("n"), F.min("print").alias("a"),
                                                  F.max("print").alias("b")).where("n > 1")
    lists = stored(lists, "simhash_lists")
    longer = index.join(lists.where("n > 2").select("places", "shared"), ["places", "shared"])
    longer = stored(longer, "simhash_entries")
    other = longer.withColumnRenamed("print", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = longer.withColumnRenamed("print", "a").join(other, ["places", "shared"]).where((F.col("a") < F.col("b")) & close)
    return lists.where((F.col("n") == 2) & close).select("a", "b").unionByName(pairs.select("a", "b")).distinct()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """``id, print, component``: every row's fingerprint and the smallest id it is linked to.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; links
    join into groups.  Texts are lower-cased (A-Z) and split into words at white space;
    repeated shingles count each time; a text shorter than a shingle is one shingle.
    Documents without words have fingerprint 0 and are linked like any other.  Only distinct
    fingerprints are compared, so copies never form pairs.  Null ids name no group that
    has another id.
    """
    rows = stored(docs.select(F.col(id).alias("id"), fingerprints(text, shingle).alias("print")), "simhash_prints")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("first")), "simhash_distinct")
    groups = stored(connected_components(close_pairs(prints, max_bits), "a", "b"), "simhash_groups")
    members = prints.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("group"))
    smallest = members.groupBy("group").agg(F.min("first").alias("component"))
    named = members.join(smallest, "group").select("print", "component")
    return rows.join(named, "print").select(F.col("id").alias(id), "print", "component")


def one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3,
                max_bits: int = 2) -> DataFrame:
    """``docs`` with only one row of each group of near duplicates: that of smallest id, null ids last.

    Rows are told apart even if their ids are equal or null, so each group keeps exactly one.
    """
    row = unused(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "simhash_input")
    rank = F.struct(F.col(id).isNull().alias("unnamed"), F.col(id).alias("id"), F.col(row).alias("row"))
    groups = near_duplicates(rows.select(rank.alias("rank"), F.col(text).alias("text")), "rank", "text", shingle, max_bits)
    kept = groups.where(F.col("rank").eqNullSafe(F.col("component"))).select(F.col("rank.row").alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def simhash_groups(spark, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of each document of the ``documents`` table."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))
