"""A quality classifier that reads a text passage by passage.

Attention-based multiple-instance learning: a label belongs to a whole text, while what
earns it may be in a few passages.  Every passage is encoded; learned, gated attention
weighs the passages of a text; the weighted mean is classified.  All parts are trained
together from the labels of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 100
PAIR_BINS = 128
#: Classes of bytes: other, space, lower case, upper case, digit, punctuation, not ASCII.
CLASSES = np.zeros(256, np.int64)
for _class, _chars in enumerate((b" ", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                 b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", bytes(range(128, 256))), 1):
    CLASSES[list(_chars)] = _class
FEATURES = PAIR_BINS + 7 + 3
HIDDEN = 24
TEXTS_AT_ONCE_BYTES = 1 << 20


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of ``texts``, and the row where each text begins.

    Shares of hashed byte pairs and byte classes, the share of different words, mean word length
    and passage length.  A text without words is one passage of zeros.
    """
    passages, facts, first = [], [], []
    for text in texts:
        first.append(len(passages))
        words = text.split()
        for i in range(0, max(1, len(words)), PASSAGE_WORDS):
            part = words[i:i + PASSAGE_WORDS]
            passage = b" ".join(part)
            passages.append(passage)
            facts.append((len(set(part)) / max(1, len(part)), len(passage) / max(1, len(part)) / 10,
                          len(part) / PASSAGE_WORDS))
    sizes = np.array([len(p) for p in passages])
    body = np.frombuffer(b"".join(passages), np.uint8).astype(np.int64)
    row = np.repeat(np.arange(len(passages)), sizes)
    pairs = (body[:-1] * 31 + body[1:] * 7) % PAIR_BINS
    same = row[:-1] == row[1:]
    scale = np.maximum(sizes, 1)[:, None]
    counts = np.bincount(row[:-1][same] * PAIR_BINS + pairs[same], minlength=len(passages) * PAIR_BINS)
    classes = np.bincount(row * 7 + CLASSES[body], minlength=len(passages) * 7)
    out = np.hstack([np.sqrt(counts.reshape(-1, PAIR_BINS) / scale) * 2, classes.reshape(-1, 7) / scale * 2,
                     np.array(facts)])
    return out.astype(np.float32), np.array(first)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def forward(model: dict, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, dict]:
    """Score of each text, and the values on the way."""
    text = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
    h = np.tanh(x @ model["encode"] + model["encode_bias"])
    view, gate = np.tanh(h @ model["view"]), sigmoid(h @ model["gate"])
    pull = (view * gate) @ model["attend"]
    pull = np.exp(pull - np.maximum.reduceat(pull, first)[text])
    weight = pull / np.add.reduceat(pull, first)[text]
    mean = np.add.reduceat(weight[:, None] * h, first)
    return sigmoid(mean @ model["judge"] + model["judge_bias"]), {
        "text": text, "h": h, "view": view, "gate": gate, "weight": weight, "mean": mean}


def gradients(model: dict, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict:
    """Gradients of the mean cross entropy."""
    score, v = forward(model, x, first)
    error = (score - label) / len(label)
    h, weight, text = v["h"], v["weight"], v["text"]
    on_mean = (error[:, None] * model["judge"])[text]
    worth = (on_mean * h).sum(1)
    on_pull = weight * (worth - np.add.reduceat(weight * worth, first)[text])
    both = on_pull[:, None] * model["attend"]
    on_view = both * v["gate"] * (1 - v["view"] ** 2)
    on_gate = both * v["view"] * v["gate"] * (1 - v["gate"])
    on_h = weight[:, None] * on_mean + on_view @ model["view"].T + on_gate @ model["gate"].T
    on_h *= 1 - h ** 2
    return {"encode": x.T @ on_h, "encode_bias": on_h.sum(0), "view": h.T @ on_view, "gate": h.T @ on_gate,
            "attend": (v["view"] * v["gate"]).T @ on_pull, "judge": v["mean"].T @ error, "judge_bias": error.sum()}


def train(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 20, batch: int = 64, seed: int = 5) -> dict:
    """Fit the classifier to texts, each given as the features of its passages, by Adam."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "view": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
              "attend": (HIDDEN,), "judge": (HIDDEN,), "judge_bias": ()}
    model = {k: rng.normal(0, 0.2, s) * (not k.endswith("bias")) for k, s in shapes.items()}
    mean, square, step = dict.fromkeys(model, 0.0), dict.fromkeys(model, 0.0), 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), batch):
            own = order[i:i + batch]
            first = np.cumsum([0] + [len(texts[k]) for k in own[:-1]])
            step += 1
            for k, g in gradients(model, np.vstack([texts[k] for k in own]), first, labels[own]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                rate = 0.01 * (1 - epoch / epochs)
                model[k] = model[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
                max_texts: int = 8000, max_passages: int = 64) -> dict:
    """A classifier of texts, learned from the labelled documents.

    Learns from at most ``max_texts`` labelled documents, those of smallest hashed id, and of each from
    at most ``max_passages`` passages, chosen all over the text.  The features of this sample are what the
    driver gets.  Without any label, every score is 0.5.
    """
    chosen = labels.where(F.col(label).isNotNull()).select(F.col(id).alias("_id"), F.col(label).cast("double").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_texts)
    texts = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    sample = texts.join(F.broadcast(chosen), F.col("id") == F.col("_id")).select("id", "text", F.col("_label").alias("label"))

    def some(passages: np.ndarray) -> np.ndarray:
        step = max(1.0, len(passages) / max_passages)
        return passages[np.arange(0, len(passages), step).astype(int)[:max_passages]]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["text"] = [some(features([t])[0]).tobytes() for t in rows["text"]]
            yield rows

    found = sample.mapInPandas(encode, sample.schema).toPandas().sort_values(["id", "text"])
    texts = [np.frombuffer(t, np.float32).reshape(-1, FEATURES) for t in found["text"]]
    return train(texts, found["label"].to_numpy(np.float64))


def quality_scores(docs: DataFrame, model: dict, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with column ``score``, from 0 to 1: how likely the text has label 1.

    Only the text counts, all of it.  Null counts as empty.
    """
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        scores, group, size = [], [], 0
        for number, t in enumerate(texts, 1):
            group.append(t)
            size += len(t)
            if size >= TEXTS_AT_ONCE_BYTES or number == len(texts):
                scores.append(forward(model, *features(group))[0])
                group, size = [], 0
        return pd.Series(np.concatenate([np.zeros(0), *scores]))

    return docs.withColumn(score, of(F.coalesce(text, F.lit("")).cast("binary")))


def document_quality(spark, folder: str) -> DataFrame:
    """Quality of each text of the ``documents`` table; a third of the labels is held out from learning."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    fold = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    scored = quality_scores(docs, fit_quality(docs, labels.where(~fold)))
    return scored.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
