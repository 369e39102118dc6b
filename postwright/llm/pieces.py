"""Exact encoding and decoding with merge-type sentencepiece vocabularies, by backtracking.

The vocabulary defines an encoding as merges: characters are joined pair by
pair, the best-scored piece first and the leftmost of equals.  Replaying the
merges costs more the longer a text is.  Here pieces are laid from left to
right instead, the longest one first, which an Aho-Corasick automaton finds
for all places in one pass:

* Two pieces may be neighbours only if merging their joined characters gives
  these two again.  A sequence whose neighbours all pass is the encoding, since
  merges across a border depend on nothing but the two pieces beside it.
* Where no piece fits, the last one is taken back for a shorter one.  The
  encoding of what lies before a place is unique, so a place that failed once
  fails always; one bit for each place keeps it from being tried again.

Texts are cut where no piece of the vocabulary reaches across: before spaces,
around line breaks and between Latin letters and other characters.  Each process remembers the ids of what lies between.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.llm.arrow import map_batches, rename
from postwright.llm.tables import read_documents
from postwright.llm.tokens import tokenizer_path

SPACE = "▁"  # stands for a space in pieces
LETTERS = "a-zA-ZÀ-ÖØ-öø-ʯḀ-ỿ"  # Latin
UNIT = re.compile(rf" *[{LETTERS}]+| *[^ \n{LETTERS}]+| +|\n+")
# A piece that reaches across the border of two units.
ACROSS = re.compile(rf"[{LETTERS}][^{LETTERS}]|[^{LETTERS}{SPACE}][{LETTERS}{SPACE}]|\n")
UNKNOWN = 0
# What one process remembers: encoded units of at most so many characters, twice over, and checked pairs of pieces.
MAX_UNITS = 300_000
MAX_UNIT_CHARS = 64
MAX_PAIRS = 1_000_000


def _each_invalid_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-invalid-byte", _each_invalid_byte)


class PieceCodec:
    """Encodes and decodes texts with one sentencepiece ``.model`` file of merge type with byte pieces."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        kind = model.SentencePiece
        normal = {i: p.piece for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        form = model.normalizer_spec
        characters = set("".join(normal.values()))
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback
                or form.precompiled_charsmap or form.remove_extra_whitespaces or not form.add_dummy_prefix or not form.escape_whitespaces
                or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in model.pieces) or model.pieces[UNKNOWN].type != kind.UNKNOWN
                or not characters <= set(normal.values()) or any(map(ACROSS.search, normal.values()))):
            raise ValueError(f"{path} is no merge-type vocabulary with byte pieces and texts taken as they are")

        self._scores = {piece: model.pieces[i].score for i, piece in normal.items()}
        self._surface = [normal.get(i, "") for i in range(len(model.pieces))]
        self._size = [len(piece) or 1 for piece in self._surface]
        ids = {piece: i for i, piece in normal.items()}
        self._shorter = [next((ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in ids), -1) for p in self._surface]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, i in ids.items():
            self._automaton.add_word(piece, i)
        self._automaton.make_automaton()
        self._bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kind.BYTE}
        self._pairs: dict[int, bool] = {}
        self._units: dict[str, bytes] = {}
        self._older_units: dict[str, bytes] = {}

        self._decoded = [piece.replace(SPACE, " ").encode() for piece in self._surface]
        self._decoded[UNKNOWN] = model.trainer_spec.unk_surface.encode()
        for byte, i in self._bytes.items():
            self._decoded[i] = bytes([byte])
        self._control = {i for i, p in enumerate(model.pieces) if p.type == kind.CONTROL}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging its characters pair by pair."""
        parts = list(text)
        while True:
            best, at = float("-inf"), -1
            for i in range(len(parts) - 1):
                score = self._scores.get(parts[i] + parts[i + 1])
                if score is not None and score > best:
                    best, at = score, i
            if at < 0:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging keeps two neighbours apart and whole; ``left`` is -1 at the beginning.  Unknown characters never merge."""
        parts = [self._surface[i] for i in (left, right) if i > UNKNOWN]
        fit = self.merged("".join(parts)) == parts
        if len(self._pairs) >= MAX_PAIRS:
            self._pairs.clear()
        self._pairs[(left + 1) * len(self._surface) + right] = fit
        return fit

    def laid(self, text: str) -> list[int]:
        """Ids of the pieces of ``text``, spaces already replaced; a character that no piece has is ``UNKNOWN``."""
        size, shorter, pairs, n, kinds = self._size, self._shorter, self._pairs, len(text), len(self._size)
        longest = array("i", bytes(4 * n + 4))
        for end, piece in self._automaton.iter(text):
            longest[end + 1 - size[piece]] = piece
        failed = bytearray(n // 8 + 1)
        path: list[int] = []
        last, at, piece = -1, 0, longest[0]
        while at < n:
            while piece >= 0:
                end = at + size[piece]
                if not failed[end >> 3] >> (end & 7) & 1:
                    fits = pairs.get((last + 1) * kinds + piece)
                    if fits or fits is None and self._fit(last, piece):
                        break
                piece = shorter[piece]
            if piece >= 0:
                path.append(piece)
                last, at, piece = piece, end, longest[end]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = path.pop()
                at -= size[piece]
                last = path[-1] if path else -1
        return path

    def _encode_units(self, units: list[str]) -> list[bytes]:
        """Ids of each unit as 32-bit integers; unknown characters become the pieces of their UTF-8 bytes.

        The units are laid in one go, with line breaks between them, which no piece reaches across.
        """
        borders = accumulate(len(unit) + 1 for unit in units)
        text = "\n".join(units).replace(" ", SPACE)
        at, ids, ends, border = 0, array("i"), [0], next(borders, 0) - 1
        for piece in self.laid(text):
            if piece != UNKNOWN:
                ids.append(piece)
            elif at == border:
                ends.append(4 * len(ids))
                border = next(borders) - 1
            else:
                ids.extend(self._bytes[b] for b in text[at].encode())
            at += self._size[piece]
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(ends, [*ends[1:], len(raw)], strict=True)][:len(units)]

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers."""
        if not text:
            return b""
        units = UNIT.findall(" " + text.replace(SPACE, " "))
        found = list(map(self._units.get, units))
        if None in found:
            gaps = [n for n, ids in enumerate(found) if ids is None]
            new = {units[n]: self._older_units.get(units[n]) for n in gaps}
            unseen = [unit for unit, ids in new.items() if ids is None]
            new.update(zip(unseen, self._encode_units(unseen), strict=True))
            for n in gaps:
                found[n] = new[units[n]]
            if len(self._units) >= MAX_UNITS:
                self._older_units, self._units = self._units, {}
            self._units.update((unit, ids) for unit, ids in new.items() if len(unit) <= MAX_UNIT_CHARS)
        return b"".join(found)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; control pieces show nothing and each byte that is no UTF-8 shows as U+FFFD."""
        if ids and min(ids) < 0:
            raise ValueError("ids are not negative")
        runs = [ids]
        if not self._control.isdisjoint(ids):  # bytes on both sides of one don't make up a character
            runs = [list(run) for control, run in groupby(ids, self._control.__contains__) if not control]
        text = "".join(b"".join(map(self._decoded.__getitem__, run)).decode("utf-8", "each-invalid-byte") for run in runs)
        return text[1:] if runs and runs[0] and self._surface[runs[0][0]].startswith(SPACE) else text


@lru_cache(maxsize=1)
def codec(path: str) -> PieceCodec:
    """The process's codec for ``path``; worker processes keep it between tasks."""
    return PieceCodec(path)


def encode_texts(texts: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) of each row: the ids that the sentencepiece library gives for the whole text, without begin and end ids.

    A null text counts as empty and has no ids.  Repeated rows are encoded
    each, null keys pass through, other columns are ignored, and an empty table
    gives an empty result.  ``vocabulary`` is the path of the ``.model`` file on every machine.
    """
    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        encode = codec(vocabulary).encode
        found = [encode(t.as_py() or "") for t in batch["text"]]
        offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in found])]).astype(np.int32)
        yield {"key": batch["key"], "ids": pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), np.int32))}

    return map_batches(rename(texts, key=key, text=text), work, f"key {dict(texts.dtypes)[key]}, ids array<int>").withColumnRenamed("key", key)


def decode_ids(encoded: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(key, ids, text) of each row: the text that the sentencepiece library gives for the ids.

    Null ids have a null text, and no ids an empty one; a null among them is an
    error, as is an id outside the vocabulary.  Repeated rows are decoded each,
    null keys pass through, other columns are ignored, and an empty table gives
    an empty result.
    """
    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        decode = codec(vocabulary).decode
        yield {"key": batch["key"], "ids": batch["ids"],
               "text": [decode(row.values.to_numpy().tolist()) if row.is_valid else None for row in batch["ids"]]}

    return (map_batches(rename(encoded, key=key, ids=ids), work, f"key {dict(encoded.dtypes)[key]}, ids array<int>, text string")
            .withColumnsRenamed({"key": key, "ids": ids}))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    vocabulary = tokenizer_path("piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(read_documents(spark, folder), vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
