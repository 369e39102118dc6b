"""Encoding and decoding by backtracking, against the sentencepiece library.

The texts are made up for the tests; names of special pieces are in them on purpose.
"""

import hashlib
import random

import pytest
import sentencepiece

from postwright.llm import pieces
from postwright.llm.pieces import PieceCodec, decode_ids, encode_texts, encoded_documents
from postwright.llm.tokens import tokenizer_path

PATH = tokenizer_path("piece_bpe_32k.model")
TEXTS = [None, "", " ", "  ", "\n", "\n\n a\n b  \n", "a", " a", "a ", "a  b", "▁a▁▁b", " " * 37 + "x", " " * 15, " " * 31 + "\n", "a" * 17, "\x00a\x00",
         "日本語テスト 漢字", "x" * 5000, "<s></s><unk><0x0A>", "🙂 a🙂b", "\ufffd a", "hello, wörld! l’été", "\t\t\tif  x:\r\n", "1234 5678", "=" * 90,
         "the cat sat. " * 3000, "łódź že és", "e\u0301 a", "the cat sat. " * 3000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(PATH)


def encoded(codec, text):
    return memoryview(codec.encode(text)).cast("i").tolist()


def test_ids_and_texts_equal_the_library(codec, library, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_UNITS", 500)  # units are forgotten and met again
    monkeypatch.setattr(pieces, "MAX_PAIRS", 5000)
    rng = random.Random(1)
    parts = ["a", "e", "t", "h", "in", "er", " ", "  ", "\n", ".", "é", "ñ", "▁", "1", "日", "🙂", "the", "ing", "s", "X", "-", "=", "\t", "ł", "ж"]
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(20_000)]
    for text, ids in zip(texts, library.encode(texts), strict=True):
        assert encoded(codec, text) == ids
        assert codec.decode(ids) == library.decode(ids)


def test_long_texts_without_spaces(codec, library):
    for text in ("abcab" * 30_000, "ab, " * 30_000, " " * 50_000, "漢字" * 20_000):
        assert encoded(codec, text) == library.encode(text)


def test_any_ids_decode_as_in_the_library(codec, library):
    rng = random.Random(2)
    for _ in range(20_000):
        ids = [rng.choice([rng.randrange(300), rng.randrange(32_000)]) for _ in range(rng.randint(0, 6))]
        assert codec.decode(ids) == library.decode(ids)
    for outside in (-1, 32_000):
        with pytest.raises((ValueError, IndexError)):
            codec.decode([outside])


def test_tables(spark, library):
    rows = [(i, t, "x", [1]) for i, t in enumerate(TEXTS)]
    # Columns named like those the operators make, a repeated row and a null key.
    df = spark.createDataFrame([*rows, rows[5], (None, "no key", "x", None)], "doc_id bigint, text string, key string, ids array<int>")
    found = decode_ids(encode_texts(df, PATH), PATH).collect()
    assert len(found) == len(TEXTS) + 2
    for r in found:
        text = "no key" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.ids == library.encode(text) and r.text == text.replace("▁", " ")
    assert decode_ids(encode_texts(df.limit(0), PATH), PATH).collect() == []


def test_null_ids_have_no_text(spark):
    df = spark.createDataFrame([(1, None), (2, [])], "doc_id bigint, ids array<int>")
    assert {r.doc_id: r.text for r in decode_ids(df, PATH).collect()} == {1: None, 2: ""}


def test_digests(spark, work, library):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").write.parquet(f"{work}/documents.parquet")
    rows = {r.doc_id: r for r in encoded_documents(spark, work).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids))]
        assert [rows[i].n_tokens, rows[i].ids_sha256, rows[i].decoded_sha256] == [len(ids), *digests]
