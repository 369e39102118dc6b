"""Packing documents into training sequences of several context sizes.

Each document is encoded, closed with an end id and routed to the tier of the
smallest context size that holds it; what exceeds the largest context is cut
off into full sequences of its own.  A sequence begins with the longest
waiting piece and has its tier's size.  The room behind that piece goes to the
longest waiting pieces that fit, which come from shorter tiers, and the last
bit to the start of one more piece, whose rest goes on waiting.  Every
sequence is thus exactly full.  What is left at the end of a task fills
sequences of smaller powers of two.

Sequences are dealt to steps of equal capacity, mixing the tiers, so that all
training steps cost the same.  Each task packs the documents it has encoded:
nothing is shuffled, and at most ``WAITING_TOKENS`` ids or ``WAITING_PIECES``
pieces wait in memory.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.llm.arrow import map_partitions, rename
from postwright.llm.tables import read_documents
from postwright.llm.tokens import TextEncoder, encoder, tokenizer_path

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 64 * 2048
WAITING_TOKENS = 2_000_000
WAITING_PIECES = 20_000
OUTPUT_PIECES = 5_000
# Sequence and step numbers of a task follow its partition number in the high bits.
TASK_BITS = 36


class Piece(NamedTuple):
    """Ids ``start`` to ``start + length`` of one document; pieces order by length."""

    length: int
    number: int
    start: int
    key: object
    doc_tokens: int
    ids: memoryview

    def cut(self, length: int) -> tuple[Piece, Piece]:
        head = self._replace(length=length, ids=self.ids[:4 * length])
        return head, self._replace(length=self.length - length, start=self.start + length, ids=self.ids[4 * length:])


class Packer:
    """Packs one task's documents; ``rows`` holds the finished pieces."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, first_id: int):
        self.tiers = sorted(tiers)
        self.step_tokens = step_tokens
        self.waiting: list[Piece] = []
        self.waiting_tokens = 0
        self.rows: list[tuple] = []
        self.documents = 0
        self.next_sequence = self.next_step = first_id
        self.open_steps: dict[int, int] = {}

    def add(self, key, ids: bytes) -> None:
        n, largest = len(ids) // 4, self.tiers[-1]
        piece = Piece(n, self.documents, 0, key, n, memoryview(ids))
        self.documents += 1
        while piece.length > largest:
            head, piece = piece.cut(largest)
            self._close([head], largest)
        self._wait(piece)

    def _wait(self, piece: Piece) -> None:
        insort(self.waiting, piece)
        self.waiting_tokens += piece.length

    def _take(self, i: int) -> Piece:
        piece = self.waiting.pop(i)
        self.waiting_tokens -= piece.length
        return piece

    def pack(self, keep_tokens: int = 0) -> None:
        """Fill sequences until at most ``keep_tokens`` ids wait."""
        while self.waiting and self.waiting_tokens > keep_tokens:
            pieces = [self._take(-1)]
            size = next(t for t in self.tiers if t >= pieces[0].length)
            room = size - pieces[0].length
            while room and self.waiting:
                i = bisect_right(self.waiting, room, key=lambda p: p.length)
                if i:
                    pieces.append(self._take(i - 1))
                else:
                    head, rest = self._take(0).cut(room)
                    pieces.append(head)
                    self._wait(rest)
                room -= pieces[-1].length
            if room:
                self._close_remainder(pieces, size - room)
            else:
                self._close(pieces, size)

    def _close_remainder(self, pieces: list[Piece], tokens: int) -> None:
        """The last pieces of a task, in sequences of falling powers of two."""
        pieces = pieces[::-1]
        while tokens:
            size = room = 1 << (tokens.bit_length() - 1)
            part = []
            while room:
                piece = pieces.pop()
                if piece.length > room:
                    piece, rest = piece.cut(room)
                    pieces.append(rest)
                part.append(piece)
                room -= piece.length
            self._close(part, size)
            tokens -= size

    def _step(self, size: int) -> int:
        step = next((s for s, room in self.open_steps.items() if room >= size), None)
        if step is None:
            step = self.next_step
            self.next_step += 1
            self.open_steps[step] = self.step_tokens
        self.open_steps[step] -= size
        if not self.open_steps[step]:
            del self.open_steps[step]
        return step

    def _close(self, pieces: list[Piece], size: int) -> None:
        step, offset = self._step(size), 0
        for p in pieces:
            self.rows.append((p.key, p.start, p.length, bytes(p.ids), p.doc_tokens, self.next_sequence, offset, size, step))
            offset += p.length
        self.next_sequence += 1


COLUMNS = ("key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step_id")


def pack_documents(texts: DataFrame, vocabulary: str, end_id: int, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS, key: str = "doc_id", text: str = "text",
                   keep_encoder: bool = True) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: the key; ``start`` (ids of its document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the end id),
    ``sequence_id``, ``offset`` within the sequence, ``context`` (the
    sequence's size) and ``step_id``.  Each id lies in exactly one piece, and a
    sequence's pieces fill it without gaps.  Tiers are powers of two;
    ``step_tokens`` is a multiple of the largest.

    A null text counts as empty and gives the end id alone.  Repeated rows are
    packed each, null keys pass through, other columns are ignored, and an
    empty table gives an empty result.  Sequence and step numbers are unique
    within one result, not consecutive.

    Worker processes keep the encoder, and the pieces it remembers, for their
    next task; without ``keep_encoder`` they free that memory for other work.
    """
    if any(t & (t - 1) for t in tiers) or step_tokens % max(tiers):
        raise ValueError("tiers must be powers of two and step_tokens a multiple of the largest")
    kind = dict(texts.dtypes)[key]
    schema = (f"key {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
              "`offset` bigint, context int, step_id bigint")
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        packer = Packer(tiers, step_tokens, TaskContext.get().partitionId() << TASK_BITS)

        def finished(least: int) -> Iterator[dict]:
            while len(packer.rows) > least:
                rows, packer.rows = packer.rows[:OUTPUT_PIECES], packer.rows[OUTPUT_PIECES:]
                yield dict(zip(COLUMNS, zip(*rows), strict=True))

        encode = (encoder if keep_encoder else TextEncoder)(vocabulary).encode_column
        for batch in batches:
            ids = encode(batch["text"])
            for k, i in zip(batch["key"], ids, strict=True):
                packer.add(k.as_py(), i + end)
                if packer.waiting_tokens > WAITING_TOKENS or len(packer.waiting) > WAITING_PIECES:
                    packer.pack(packer.waiting_tokens // 2)
                yield from finished(OUTPUT_PIECES)
        packer.pack()
        yield from finished(0)

    return map_partitions(rename(texts, key=key, text=text), pack, schema).withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each id of every document lies in sequences of at most 2048 tokens, with checksums of the pieces."""
    return packing_table(read_documents(spark, folder))


def packing_table(documents: DataFrame, keep_encoder: bool = True) -> DataFrame:
    """The pieces of ``documents`` packed with the 49k word vocabulary, ids replaced by their CRC-32."""
    pieces = pack_documents(documents, tokenizer_path("word_bpe_49k.json"), end_id=1, keep_encoder=keep_encoder)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "context", "step_id")
