"""Scoring texts with a probabilistic suffix tree over words.

A state of the tree is the last word, or the last few words, of what has been read; the root is
the state without context.  A context becomes a state only if it is repeated and if knowing it
predicts the next word better than its shorter suffix does.  A word's probability comes from the
longest state that the text before it ends in, smoothed by absolute discounting:

    P(w | c) = max(n(c, w) - d, 0) / n(c) + d * kinds(c) / n(c) * P(w | suffix of c)

where ``kinds(c)`` is the number of different words after ``c``.  The root is the share of the
word with half a count added, with one more entry for all unknown words.

The counts of words, of contexts with their next words, and the states cover all training texts
and stay distributed: packs of texts look up what they need (see ``packs``).  Nothing of the
model passes through one machine, so the tree grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trendscope.llm.packs import (
    PACK_BYTES, answers_of, ask, body_of, from_bytes, pack_settings, pack_texts, rows_of, to_bytes, totals, with_replies,
)
from trendscope.workspace import stored

DISCOUNT = 0.75
#: The token that ends a text, and stands before its first word.
END = b""
#: Kinds, words seen once and gains travel as whole numbers of these parts of one.
UNITS = np.array([2.0 ** -12, 1, 2.0 ** -10])


def follow(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of contexts with one more word."""
    mixed = (context ^ (context >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + word
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def tokens_of(texts: list[bytes]) -> tuple[list[int], bytes]:
    """Number of tokens up to the end of each text; keys of the distinct tokens in order, then each token's place there.

    Texts are split and hashed here once; all later passes read numbers.
    """
    # What follows the white space at the end of a text is empty, as END is.
    lines = pa.array([text.lower().lstrip() + b" " if text.strip() else END for text in texts], pa.binary())
    tokens = pc.ascii_split_whitespace(lines.view(pa.string()))
    index = tokens.flatten().dictionary_encode()
    words = index.dictionary.view(pa.binary()).to_pylist()
    keys = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    order = np.argsort(keys)
    place = np.empty(len(keys), np.uint32)
    place[order] = np.arange(len(keys), dtype=np.uint32)
    at = place[index.indices.to_numpy()]
    return tokens.offsets[1:].to_pylist(), to_bytes(keys[order]) + at.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def before(values: np.ndarray, first: np.ndarray, start: int) -> np.ndarray:
    """Each token's value of the token before it; ``start`` for the first token of a text."""
    out = np.concatenate([values[:1], values[:-1]])
    out[first] = start
    return out


@dataclass
class Level:
    """The tokens of a pack after contexts of one length."""

    contexts: np.ndarray  # keys of the contexts
    inside: np.ndarray  # whether a token's context is frequent enough to be tested
    n: np.ndarray  # how often training texts have the context
    times: np.ndarray | None = None  # and how often with the token after it

    def tested(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct contexts to be tested, and the place there of each token after one."""
        return np.unique(self.contexts[self.inside], return_inverse=True)


class Words:
    """The tokens of a pack, and what the corpus has told of them so far: the replies in ``row``."""

    def __init__(self, row: dict, least: int = 0):
        body, ends = body_of(row), np.array(row["ends"], np.int64)
        kinds = (len(body) - 4 * int(ends[-1])) // 8
        self.keys = from_bytes(body[:8 * kinds])
        self.at = np.frombuffer(body, np.uint8, offset=8 * kinds).reshape(4, -1).T.copy().view("<u4").ravel()
        self.words = self.keys[self.at]
        self.ids = [x["id"] for x in row["ids"]]
        self.held_out = np.array([x["held_out"] for x in row["ids"]], bool)
        self.lengths = np.diff(ends, prepend=0)
        self.first = ends - self.lengths
        self.trains = np.repeat(~self.held_out, self.lengths)
        if "words" not in row:
            return
        self.count = answers_of(row["words"]).astype(np.float64)[self.at]
        # A text's first word follows the end of another; longer contexts lie within the text.
        n = before(self.count, self.first, self.count[ends[0] - 1])
        self.levels = [Level(before(self.words, self.first, xxhash.xxh64_intdigest(END)), n >= least, n)]
        for replies in row["grams"]:
            level, grams = self.levels[-1], self.grams()
            level.times = np.zeros(len(grams))
            level.times[level.inside] = answers_of(replies)[np.unique(grams[level.inside], return_inverse=True)[1]]
            n = before(level.times, self.first, 0)
            self.levels.append(Level(before(grams, self.first, 0), n >= least, n))

    def grams(self) -> np.ndarray:
        """Keys of the longest contexts so far with the token after them."""
        return follow(self.levels[-1].contexts, self.words)

    def counted_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct words, with their number in training texts."""
        return self.keys, np.bincount(self.at, self.trains, len(self.keys)).astype(np.uint64)

    def counted_grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct :meth:`grams` after contexts to be tested, with their number in training texts."""
        inside = self.levels[-1].inside
        found, at = np.unique(self.grams()[inside], return_inverse=True)
        return found, np.bincount(at, self.trains[inside], len(found)).astype(np.uint64)

    def evidence(self, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct contexts of the longest counted length to be tested, with three sums over the training tokens after each.

        They are the different next words (each gram adds 1 in all), those seen once, and the gain in log
        probability over the shorter context.  Each token is judged as if it had not been counted.
        What a word seen once gains also depends on the first sum, which :func:`states` adds.
        """
        *shorter_ones, x, _ = self.levels
        shorter = root
        for level in shorter_ones:
            shorter = np.maximum(level.times / np.maximum(level.n, 1), shorter)
        found, at = x.tested()
        used, here = x.inside & self.trains, at[self.trains[x.inside]]
        n, times = x.n[used], x.times[used]
        gain = np.log(np.where(times > 1, np.maximum(times - 1 - DISCOUNT, 1e-9) / shorter[used], DISCOUNT) / n)
        sums = np.stack([np.bincount(here, part, len(found)) for part in (1 / times, times == 1, gain)], 1)
        whole = np.rint(sums / UNITS).astype(np.int64)
        return found, (whole << 1 ^ whole >> 63).view(np.uint64)  # the sign comes last: small numbers have few bytes

    def chances(self, root: np.ndarray, replies: list[list[bytes]]) -> np.ndarray:
        """Probability of each token after the longest state before it; ``replies`` about contexts of each length."""
        chance = root
        for x, kinds in zip(self.levels, replies):
            own = np.zeros(len(root))
            own[x.inside] = (answers_of(kinds) * UNITS[0])[x.tested()[1]]
            longer = (np.maximum(x.times - DISCOUNT, 0) + DISCOUNT * own * chance) / np.maximum(x.n, 1)
            chance = np.where(own > 0, longer, chance)
        return chance


def states(contexts: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """Answer each context with the number of different words after it, or 0 if it is not worth a state."""
    _, place = np.unique(contexts, return_inverse=True)
    evidence = evidence.view(np.int64).reshape(-1, 3)
    sums = np.stack([np.bincount(place, part) for part in (evidence >> 1 ^ -(evidence & 1)).T], 1)
    kinds, single, gain = sums.T * UNITS[:, None]
    worth = (kinds > 0) & (gain + single * np.log(np.maximum(kinds, UNITS[0])) > 0)
    return np.where(worth, sums[:, 0], 0).astype(np.uint64)[place]


def suffix_tree_scores(docs: DataFrame, id: str = "doc_id", text: str = "text", held_out: str = "held_out",
                       depth: int = 3, least: int = 8) -> DataFrame:
    """``id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    The model learns from the rows whose boolean column ``held_out`` is not true and scores all
    rows.  Texts are lower-cased (A-Z) and split at white space; the end of a text is a token.  Scores are
    log10 probabilities of the whole text; ``base_score`` is that of the root alone.
    ``n_known`` counts tokens that occur in training texts.  Null texts are empty.  Rows that repeat count
    each time.

    Contexts have up to ``depth`` words.  Each one that training texts have at least ``least`` times is
    tested, however large the corpus is; it is a state if it predicts the next word better than its shorter
    suffix.
    """
    names = F.struct(F.col(id).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    packs, size = pack_texts(docs.select(names.alias("id"), text), "id", text, 2 * PACK_BYTES, tokens_of)

    bits = min(64, 20 + size.bit_length())  # two contexts are taken for one less than once in a million
    words = ask(packs, lambda row: Words(row).counted_words(), size, totals, "words")
    sums = words.select(F.inline("words")).groupBy("bucket").agg(F.max("known").alias("known"), F.max("total").alias("total"))
    known, total = (int(n or 0) for n in sums.agg(F.sum("known"), F.sum("total")).first())
    unit = total + 0.5 * (known + 1)

    def ask_states(row: dict) -> tuple[np.ndarray, np.ndarray]:
        w = Words(row, least)
        return w.evidence((w.count + 0.5) / unit)

    packs = with_replies(packs, words, "words").withColumn("grams", F.array().cast("array<array<binary>>"))
    none, kinds = F.array().cast("array<binary>"), []
    for length in range(1, depth + 1):
        grams = ask(packs, lambda row: Words(row, least).counted_grams(), size, totals, "found", bits)
        packs = with_replies(packs, grams, "found")
        packs = packs.withColumn("grams", F.concat("grams", F.array(F.coalesce("found", none)))).drop("found")
        kinds.append(ask(packs, ask_states, size, states, f"kinds_{length}", bits))
    for length, replies in enumerate(kinds, 1):
        packs = with_replies(packs, replies, f"kinds_{length}")
    packs = packs.withColumn("states", F.array(*(F.coalesce(f"kinds_{k}", none) for k in range(1, depth + 1))))

    spark_type = docs.schema[id].dataType
    id_type = to_arrow_type(spark_type)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            w = Words(row, least)
            root = (w.count + 0.5) / unit
            sums = lambda x: np.add.reduceat(x, w.first)
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(w.ids, id_type), "held_out": w.held_out, "n_tokens": w.lengths,
                "n_known": sums((w.count > 0).astype(np.int64)), "train_tokens": np.full(len(w.ids), total),
                "base_score": sums(np.log10(root)), "score": sums(np.log10(w.chances(root, row["states"])))})

    scores = packs.mapInArrow(score, f"id {spark_type.simpleString()}, held_out boolean, n_tokens long, n_known long, "
                                     "train_tokens long, base_score double, score double").withColumnRenamed("id", id)
    with pack_settings(docs.sparkSession):
        return stored(scores, "suffix_tree_scores")


def text_scores(spark, folder: str) -> DataFrame:
    """Scores of the ``documents`` table by a model that never sees a fifth of it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    return suffix_tree_scores(docs.withColumn("held_out", F.coalesce(fold == 1, F.lit(False))))
