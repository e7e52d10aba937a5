"""Pieces against those of the library, under several normalisation rules."""

import os
import random
from hashlib import sha256

import pytest
import sentencepiece

from trendscope.llm import pieces

ODD = ["", " ", "  a", "a  b ", "▁a ▁ b", "a▁ b", "x\ty\n z", "é́ 漢字 😀 \x00 q", "<0x41> <s> </s> <unk>", "　a　 b", "a" * 5000]


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_odd_texts_are_encoded_and_decoded_as_by_the_library(spark, model_file):
    docs = spark.createDataFrame([*enumerate(ODD), (99, None), (99, None)], "doc_id long, text string")
    found = pieces.encode_pieces(docs.selectExpr("*", "1 as ids", "2 as decoded"), model_file).collect()
    assert len(found) == len(ODD) + 2
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for row in found:
        text = dict(enumerate(ODD)).get(row["doc_id"], "")
        assert row["ids"] == library.encode(text)
        assert row["decoded"] == library.decode(row["ids"])
        assert sum(row["sizes"]) == len(text.encode())


def test_each_piece_stands_for_its_own_bytes(model_file):
    model = pieces.Model(open(model_file, "rb").read())
    text = "Grüße  an 漢 alle"
    (ids, sizes), = model.encode([text])
    at, spans = 0, []
    for size in sizes:
        spans.append(text.encode()[at:at + size])
        at += size
    written = [model.full.id_to_piece(i) for i in ids]
    for piece, span in zip(written[1:], spans[1:]):
        if not piece.startswith("<0x"):
            assert piece.replace("▁", " ").encode() == span
    assert written[0] == "▁" + spans[0].decode()


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("flags", [b"", bytes([4 << 3, 1]), bytes([3 << 3, 0])])  # also with trimming; without a first space
def test_character_maps_normalise_as_the_library_does(model_file, rule, flags):
    def field(number, value):
        size, length = len(value), []
        while size > 127:
            length.append(size & 127 | 128)
            size >>= 7
        return bytes([number << 3 | 2, *length, size]) + value

    normalizer = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    rules = dict(pieces.fields(normalizer))[3]
    model = pieces.Model(open(model_file, "rb").read() + field(3, rules + flags))
    draw = random.Random(1)
    texts = ["".join(draw.choices("aé́̀ｱﾞ①㌔ﬁ　  \t ÅÅ漢가가​½Ⅷb▁", k=9)) for _ in range(500)]
    for text, (ids, sizes) in zip(texts, model.encode(texts)):
        assert ids == model.full.encode(text)
        assert all(s >= 0 for s in sizes) and sum(sizes) <= len(text.encode())


def test_hashes_of_documents(spark, model_file, tmp):
    spark.createDataFrame([(1, "Hello  world"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp}/documents.parquet")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = {r["doc_id"]: r for r in pieces.document_pieces(spark, tmp, model_file).collect()}
    for id, text in ((1, "Hello  world"), (2, "")):
        ids = library.encode(text)
        assert rows[id]["n_tokens"] == len(ids)
        assert rows[id]["ids_sha256"] == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[id]["decoded_sha256"] == sha256(library.decode(ids).encode()).hexdigest()
