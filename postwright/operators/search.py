"""Searching texts for very many terms at once, literally.

Terms may be as many as the texts, so they are neither compiled into the plan nor tested one by one.  They are hashed
into a bitmap of fixed size, which every task gets.  A text offers its substrings that the bitmap knows, and those are
matched with the terms by an ordinary aggregation and join.  What the bitmap lets through by chance finds no term there.

Substrings are hashed by doubling: the hash of 2n bytes comes from those of its halves.  So all lengths together take a few
passes over a text.  A term of any length is known by the two longest such pieces at its start and its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 16 MB; with 10 million terms about a seventh of it is set.
BITMAP_BITS = 2 ** 27
# Bits in one row of Spark's bitmap aggregate.
BITMAP_ROW = 32768
# Bytes of text hashed at once, unless a single text is longer.
CHUNK = 1_000_000


def _mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """A hash of two hashes, or of a hash and a number; products wrap around at 64 bits."""
    h = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + np.atleast_1d(b).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def _piece(length: int) -> int:
    """The longest power of two within ``length``."""
    return 1 << (length.bit_length() - 1)


def _hashes(data: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """(n, hash of the n bytes from each position) for n = 1, 2, 4 and so on up to ``longest``."""
    h, n = _mix(data.astype(np.uint64), 1), 1
    while n <= longest and len(h):
        yield n, h
        h, n = _mix(h[:-n], h[n:]), 2 * n


def _bits(h: np.ndarray, length: int, bits: int) -> np.ndarray:
    return (_mix(h, length) % np.uint64(bits)).astype(np.int64)


def _known(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(bytes, offsets, number of the first text) of consecutive texts, about ``CHUNK`` bytes each; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first
        first = last


def term_bitmap(terms: DataFrame, term: str, bits: int = BITMAP_BITS) -> np.ndarray:
    """The bitmap of all terms: for each, a bit for its beginning and one for the whole."""
    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets, _ in _chunks(batch.column(0)):
                lengths = np.diff(offsets)
                found = [np.empty(0, np.int64)]
                for n, h in _hashes(data, int(lengths.max(initial=0))):
                    own = (lengths >= n) & (lengths < 2 * n)
                    start, length = offsets[:-1][own], lengths[own]
                    found.append(_bits(h[start], n, bits))
                    found.append(_bits(_mix(h[start], h[start + length - n]), length, bits))
                at = np.unique(np.concatenate(found))
                yield pa.RecordBatch.from_arrays([pa.array(at // BITMAP_ROW), pa.array(at % BITMAP_ROW)], names=["row", "bit"])

    rows = terms.select(term).mapInArrow(positions, "row BIGINT, bit BIGINT").groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in rows.toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)[:len(bitmap) - row["row"] * BITMAP_ROW // 8]
        bitmap[row["row"] * BITMAP_ROW // 8:][:len(part)] = part
    return bitmap


def count_texts_with_terms(texts: DataFrame, key: str, text: str, terms: DataFrame, term: str, count_as: str,
                           bits: int = BITMAP_BITS) -> DataFrame:
    """``terms`` with the number of texts that contain each term as a substring, case and all.

    Texts are counted by their ``key``, so repeated rows count once.  ``terms`` has one row per term.  Null and empty terms
    are in no text, null texts contain none.
    """
    lengths = sorted(r[0] for r in terms.select(F.octet_length(term)).distinct().collect() if r[0])
    bitmap = texts.sparkSession.sparkContext.broadcast(term_bitmap(terms, term, bits))

    def substrings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets, first in _chunks(batch.column(1)):
                text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                left = offsets[1:][text_of] - np.arange(len(data))  # bytes from each position to its text's end
                for n, h in _hashes(data, lengths[-1] if lengths else 0):
                    begins = np.flatnonzero(_known(bitmap.value, _bits(h, n, bits)) & (left[:len(h)] >= n))
                    for length in (x for x in lengths if _piece(x) == n):
                        at = begins[left[begins] >= length]
                        whole = _mix(h[at], h[at + length - n])
                        hit = _known(bitmap.value, _bits(whole, length, bits))
                        at, whole = at[hit], whole[hit]
                        # one occurrence in each text is enough
                        order = np.lexsort((whole, text_of[at]))
                        at, whole = at[order], whole[order]
                        new = np.ones(len(at), bool)
                        new[1:] = (whole[1:] != whole[:-1]) | (text_of[at][1:] != text_of[at][:-1])
                        at = at[new]
                        if len(at):
                            found = pa.array([data[i:i + length].tobytes() for i in at], pa.binary())
                            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + text_of[at])), found], names=["key", "found"])

    kind = texts.schema[key].dataType.simpleString()
    found = texts.select(key, text).mapInArrow(substrings, f"key {kind}, found BINARY")
    counts = found.groupBy("found").agg(F.count_distinct("key").alias(count_as))
    known = terms.join(counts, F.col(term).cast("binary") == F.col("found"), "left").drop("found")
    return known.withColumn(count_as, F.coalesce(count_as, F.lit(0)))
