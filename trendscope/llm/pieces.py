"""Encoding texts with a sentencepiece model, each piece tied to the bytes it came from.

A text is first normalised: at every place the longest prefix that the model's compiled character map
knows is replaced, and each resulting byte remembers where it came from.  The model then cuts the
normalised text into pieces, and these are projected back to spans of the original bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands for a space in pieces.
SPACE = "▁"
BATCH_ROWS = 256


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            value, shift, at = value | (byte & 127) << shift, shift + 7, at + 1
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, message[at:at + size]
        at += size


class CharacterMap:
    """A compiled character map: a double-array trie of what to replace, then the replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.texts = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest known prefix of ``text[at:]``, 0 if none, and its replacement."""
        if not self.units:
            return 0, b""
        length, value = 0, 0
        node = self._children(0, self.units[0])
        for k in range(at, len(text)):
            node ^= text[k]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != text[k]:
                break
            node = self._children(node, unit)
            if unit >> 8 & 1:
                length, value = k + 1 - at, self.units[node] & 0x7FFFFFFF
        return length, self.texts[value:self.texts.index(b"\0", value)] if length else b""

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10) << ((unit & 512) >> 6)


class Model:
    """A sentencepiece model, its normalisation taken apart from its pieces."""

    def __init__(self, model: bytes):
        message = list(fields(model))
        rules = {k: v for key, value in message if key == 3 for k, v in fields(value)}
        self.map = CharacterMap(rules.get(2, b""))
        self.prefixed, self.trimmed, self.escaped = (bool(rules.get(k, 1)) for k in (3, 4, 5))
        pieces = [dict(fields(value)) for key, value in message if key == 1]
        kinds = [p.get(3, 1) for p in pieces]  # 2: unknown text, 6: a single byte
        texts = [p[1].decode() for p in pieces]
        self.sizes = np.array([1 if kind == 6 else len(t.encode()) for t, kind in zip(texts, kinds)])
        self.unknown = [k for k, kind in enumerate(kinds) if kind == 2]
        # Where only spaces change, a piece's text tells how many original bytes it stands for.
        self.simple = self.prefixed and self.escaped and not (self.map.units or self.trimmed)
        self.spaced_sizes = self.sizes - [(len(SPACE.encode()) - 1) * t.count(SPACE) for t in texts]
        self.full = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The same pieces with all normalisation off: in this format a later field overrides an earlier one.
        off = bytes([3 << 3 | 2, 8, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0, 5 << 3, 0])
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=model + off)

    def normalised(self, text: str) -> tuple[str, list[int]]:
        """The normalised text; for each of its bytes, and for its end, the place in the original bytes."""
        source, out, places, at = text.encode(), bytearray(), [], 0
        while at < len(source):
            size, new = self.map.longest(source, at)
            if size:
                out += new
                places += [at] * len(new)
            else:  # an unmapped character stays, byte by byte
                size = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
                out += source[at:at + size]
                places += range(at, at + size)
            at += size
        places.append(len(source))
        if self.trimmed:  # no spaces before the text, and one between words
            kept = [k for k, byte in enumerate(out) if byte != 32 or (k > 0 and out[k - 1] != 32)]
            out, places = bytes(out[k] for k in kept), [places[k] for k in kept] + places[-1:]
        if self.prefixed and out:
            out, places = b" " + out, places[:1] + places
        mark = SPACE.encode()
        if self.escaped:
            places = [p for byte, p in zip(out, places) for _ in range(len(mark) if byte == 32 else 1)] + places[-1:]
            out = out.replace(b" ", mark)
        while self.trimmed and out.endswith(mark if self.escaped else b" "):
            out = out[:-len(mark) if self.escaped else -1]
            del places[len(out) + 1:]
        return out.decode(), places

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], np.ndarray]]:
        """Ids of the pieces of each text, and how many of its bytes each piece stands for."""
        simple = [self.simple and SPACE not in t for t in texts]
        ready = [(SPACE + t.replace(" ", SPACE) if t else t, None) if s else self.normalised(t)
                 for t, s in zip(texts, simple)]
        for (text, places), ids in zip(ready, self.plain.encode([t for t, _ in ready], num_threads=1)):
            at = np.array(ids, np.int32)
            if places is None:
                sizes = self.spaced_sizes[at]
                sizes[:1] -= 1  # the space put before the text stands for no byte of it
            else:
                sizes, unknown = self.sizes[at], np.isin(at, self.unknown)
                if unknown.any():  # only its text tells how long an unknown piece is
                    sizes[unknown] = [len(p.encode()) for p, u in zip(self.plain.encode(text, out_type=str), unknown) if u]
                sizes = np.diff(np.array(places)[np.cumsum(sizes)], prepend=0)
            yield ids, sizes


def lists(values: list) -> pa.Array:
    """An Arrow column of lists of 32-bit numbers."""
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.asarray(v, np.int32) for v in values]))


def encode_pieces(docs: DataFrame, model: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, ids, sizes, decoded`` for every row of ``docs``, by the sentencepiece model in the file ``model``.

    ``ids`` are those that the library gives for the text, without marks for its begin and end.
    ``sizes`` says how many UTF-8 bytes of the text each piece stands for, one after another; a space put
    before the text has none.  ``decoded`` is the text that the ids stand for.

    Null texts are empty and have no pieces.  Rows that repeat are encoded alike.  The file is read
    once, on the driver.
    """
    with open(model, "rb") as file:
        content = file.read()
    id_type = docs.schema[id].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Model(content)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                ids, sizes = map(list, zip(*pieces.encode(part.column(1).to_pylist())))
                columns = [part.column(0), lists(ids), lists(sizes),
                           pa.array(pieces.full.decode(ids, num_threads=1), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "sizes", "decoded"])

    rows = docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"id {id_type.simpleString()}, ids array<int>, sizes array<int>, decoded string"
                           ).withColumnRenamed("id", id)


def document_pieces(spark, folder: str, model: str | None = None) -> DataFrame:
    """Pieces of the ``documents`` table, and the text they stand for, by their hashes.

    Without ``model`` this takes the file ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = encode_pieces(docs, model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"),
                        F.aggregate("sizes", F.lit(0).cast("long"), lambda n, x: n + x).alias("n_bytes"))
