"""Token encoding, counts, the token store and packing, against encoding each text whole.

The texts are made up for the tests; special strings are in them on purpose.
"""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postwright.llm import token_files
from postwright.llm.packing import Packer, pack_documents
from postwright.llm.token_counts import count_tokens
from postwright.llm.token_files import EliasFano, read_token_store, write_token_store
from postwright.llm.tokens import TextEncoder, text_blocks, tokenizer_path

TEXTS = [
    None, "", " ", "\n\n", "a b", "a  b", "a\nb \n c\t\n d", "A. b, c. e.g. etc., x!. y", "é. ß, ×. ÷, …. a.. b.,",
    "<|endoftext|> hi<|endoftext|>there's it's 12 345", "l’été : d’un b", "\x00 a \x1c b!\x1c!", "İstanbul ΑΣ ΑΣ. 日本語 テスト",
    "é ́a", "x" * 5000, "the cat sat. " * 3000, "don 't  'll ' s", "end ", "the cat sat. " * 3000,
]
VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def whole(name, text, end=()):
    ids = Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *end], "<u4")


def table(spark):
    # Columns named like those the operators make, and a repeated row.
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows[::-1], rows[4]], "doc_id bigint, text string, key string, start int")


@pytest.mark.parametrize("name", VOCABULARIES)
def test_pieces_give_the_ids_of_whole_texts(name):
    encoder = TextEncoder(tokenizer_path(name))
    expected = [whole(name, t).tobytes() for t in TEXTS]
    for _ in range(3):  # new pieces, pieces on trial, pieces remembered
        assert list(encoder.encode_column(pa.array(TEXTS))) == expected


def test_long_texts_are_cut_at_safe_places():
    text = b"one two\nthree " * 1000
    blocks = list(text_blocks(text, 100))
    assert b"".join(blocks) == text and len(blocks) > 50
    assert all(b[:1] in b" \n" for b in blocks[1:])


def test_counts(spark):
    rows = count_tokens(table(spark), tokenizer_path(VOCABULARIES[0])).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert (r.n_bytes, r.n_tokens) == (len((TEXTS[r.doc_id] or "").encode()), len(whole(VOCABULARIES[0], TEXTS[r.doc_id])))


def test_counts_of_an_empty_table(spark):
    assert count_tokens(table(spark).limit(0), tokenizer_path(VOCABULARIES[0])).collect() == []


def test_sentencepiece_counts(spark):
    import sentencepiece

    path = tokenizer_path("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["a b", "Hello there. How are you?", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.n_tokens for r in count_tokens(df, path).collect()} == {
        i: len(model.encode(t or "")) for i, t in enumerate(texts)}


@pytest.mark.parametrize("values", [[0], [5], [0, 0, 0], [1, 1, 7, 1000, 1000, 10 ** 12], list(range(0, 5000, 7)), [3] * 200])
def test_elias_fano_round_trip(values):
    data = EliasFano.encode(np.array(values))
    packed = EliasFano(data)
    assert packed.values().tolist() == values
    assert [packed.select(i) for i in range(len(values))] == values
    with pytest.raises(IndexError):
        packed.select(len(values))


def test_boundaries_take_little_space():
    ends = np.cumsum(np.random.default_rng(0).integers(1, 1000, 10_000))
    assert len(EliasFano.encode(ends)) * 8 < 12 * len(ends)


def test_token_store(spark, work, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 1000)
    name = VOCABULARIES[1]
    write_token_store(table(spark).distinct(), f"{work}/store", tokenizer_path(name), end_id=2)
    rows = read_token_store(spark, f"{work}/store").orderBy("doc_id").collect()
    start = 0
    for r, t in zip(rows, TEXTS, strict=True):
        ids = whole(name, t, [2])
        assert (r.start, bytes(r.ids)) == (start, ids.tobytes())
        start += len(ids)


def test_empty_token_store(spark, work):
    write_token_store(table(spark).limit(0), f"{work}/store", tokenizer_path(VOCABULARIES[1]), end_id=2)
    assert read_token_store(spark, f"{work}/store").collect() == []


def test_packing_places_every_id_once(spark):
    name = VOCABULARIES[0]
    rows = pack_documents(table(spark).distinct(), tokenizer_path(name), end_id=1).collect()
    for i, t in enumerate(TEXTS):
        ids, at = whole(name, t, [1]), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert bytes(r.ids) == ids[at:at + r.length].tobytes()
            at += r.length
        assert at == len(ids)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.setdefault(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] += r.length
    context = {r.sequence_id: r.context for r in rows}
    assert sequences == context and all(c <= 2048 and c & (c - 1) == 0 for c in context.values())


def test_steps_have_equal_capacity():
    random = np.random.default_rng(1)
    packer = Packer((64, 128, 256), 1024, 0)
    for i in range(500):
        packer.add(i, bytes(4 * int(random.integers(1, 400))))
    packer.pack()
    steps, seen = {}, set()
    for _, _, _, _, _, sequence, _, size, step in packer.rows:
        if sequence not in seen:
            seen.add(sequence)
            steps[step] = steps.get(step, 0) + size
    assert sum(total != 1024 for total in steps.values()) <= 1 and max(steps.values()) == 1024


def test_checksums_match(spark):
    ids = np.array([1, 70_000], "<u4").tobytes()
    assert spark.range(1).select(F.crc32(F.lit(ids))).first()[0] == zlib.crc32(ids)
