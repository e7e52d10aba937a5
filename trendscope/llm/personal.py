"""Personal data in texts: what fixed patterns describe, and what a tagger learns to see like it."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendscope.llm import tagger
from trendscope.llm.secrets import listed

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Characters without which no kind of personal data can be written.
TELLING = re.compile("[0-9@]")
WINDOW, STEP = 96, 48
WINDOWS_AT_ONCE = 512
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,base:boolean>>"


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: around each at-sign, so long words cost no more than their length."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of all matches of the fixed patterns, in order."""
    if not TELLING.search(text):
        return []
    found = [(a, 0, b) for a, b in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def windows_of(text: str) -> list[int]:
    """Starts of the windows, each half over the next, that hold a telling character."""
    steps = {m.start() // STEP for m in TELLING.finditer(text)}
    return sorted({k * STEP for s in steps for k in (s - 1, s) if k >= 0})


def in_windows(values: np.ndarray, starts: list[int], fill: int) -> np.ndarray:
    padded = np.concatenate([values, np.full(WINDOW, fill, values.dtype)])
    return np.stack([padded[s:s + WINDOW] for s in starts])


def learned_spans(model: dict, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """``start, kind, end`` of what the tagger finds in each text.

    Where windows overlap, each character has the tag of the window in which it lies farther from
    an edge; spans are then read off the whole text.
    """
    if not texts:
        return []
    places = [(n, s) for n, t in enumerate(texts) for s in windows_of(t)]
    windows = np.vstack([in_windows(tagger.classes(t), windows_of(t), tagger.CLASSES - 1) for t in texts])
    tags = [np.zeros(len(t), np.int8) for t in texts]
    depth = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    seen = [np.full(len(t), -1, np.int8) for t in texts]
    for i in range(0, len(places), WINDOWS_AT_ONCE):
        group = places[i:i + WINDOWS_AT_ONCE]
        best = tagger.decode(model, windows[i:i + WINDOWS_AT_ONCE])
        for (n, s), own in zip(group, best):
            size = min(WINDOW, len(texts[n]) - s)
            better = depth[:size] > seen[n][s:s + size]
            tags[n][s:s + size][better] = own[:size][better]
            seen[n][s:s + size][better] = depth[:size][better]
    out = []
    for text, own in zip(texts, tags):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]]))).tolist()
        spans = [(a, int(own[a]) - 1, b) for a, b in zip(edges, edges[1:]) if own[a]]
        out.append([(a, k, b) for a, k, b in spans if b - a >= 7 and TELLING.search(text, a, b)])
    return out


def sampled_windows(text: str, most: int) -> list[int]:
    """At most ``most`` of the windows of a text, those of smallest hash, so that every part has the same chance."""
    return sorted(sorted(windows_of(text), key=lambda s: xxhash.xxh64_intdigest(text[s:s + WINDOW], s))[:most])


def fit_tagger(docs: DataFrame, text: str = "text", max_texts: int = 400, max_windows: int = 20) -> dict:
    """A tagger that learns from texts whose personal data the fixed patterns have labelled.

    It sees at most ``max_texts`` texts with telling characters, those of smallest hash, and
    of each at most ``max_windows`` windows around such characters, from all over the text.  Returns
    nothing to apply if there are none.
    """
    telling = docs.where(F.regexp_like(text, F.lit(TELLING.pattern))).select(F.col(text).alias("text"))
    place = F.xxhash64("text")
    limit = telling.select(place.alias("place")).distinct().orderBy("place").limit(max_texts).agg(F.max("place")).first()[0]
    if limit is None:
        return {}

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for t in rows["text"]:
                starts, tags = sampled_windows(t, max_windows), np.zeros(len(t), np.int8)
                for a, kind, b in base_spans(t):
                    tags[a:b] = kind + 1
                yield pd.DataFrame({"windows": [in_windows(tagger.classes(t), starts, tagger.CLASSES - 1).tobytes()],
                                    "tags": [in_windows(tags, starts, 0).tobytes()]})

    found = telling.where(place <= limit).distinct().mapInPandas(label, "windows binary, tags binary").toPandas()
    found = found.sort_values(["windows", "tags"])
    windows, tags = (np.frombuffer(b"".join(found[c]), np.int8).reshape(-1, WINDOW) for c in ("windows", "tags"))
    return tagger.train(windows, tags, len(KINDS) + 1)


def personal_data(docs: DataFrame, model: dict, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with column ``spans``: ``start, rank, end, kind, base`` in order of start and kind.

    Places count code points.  Every match of the fixed patterns is listed (``base``), then
    what the tagger finds outside them.  Null texts have no spans.
    """
    @F.pandas_udf(SPANS)
    def of(texts: pd.Series) -> pd.Series:
        base = [base_spans(t) for t in texts]
        out = [[(a, k, b, True) for a, k, b in own] for own in base]
        telling = [n for n, t in enumerate(texts) if model and TELLING.search(t)]
        for n, own in zip(telling, learned_spans(model, [texts.iloc[n] for n in telling])):
            out[n] += [(a, k, b, False) for a, k, b in own if all(b <= c or d <= a for c, _, d in base[n])]
        return pd.Series([[{"start": a, "rank": k, "end": b, "kind": KINDS[k], "base": known}
                           for a, k, b, known in sorted(own)] for own in out])

    return docs.withColumn(spans, of(F.coalesce(text, F.lit(""))))


def personal_spans(spark, folder: str) -> DataFrame:
    """Personal data in each document of the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = personal_data(docs, fit_tagger(docs)).select("doc_id", "spans")
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
