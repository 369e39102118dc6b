"""Exact removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes is repeated when the same bytes also start
anywhere else, in another document or the same one.  Sorting every suffix of a
corpus would show all of them, side by side, but costs many times its size.
Here only suffixes at anchors are sorted:

1. Each string's anchor is the place of the smallest hash of a few bytes among
   its first places (``WINDOW``, half of it for short strings), so equal strings have equal anchors.  Neighbouring
   strings mostly share theirs: a run of about 64 strings, or 32 short ones, has one suffix.
2. A suffix is a short sequence of tokens: a fingerprint of the bytes behind
   the anchor that all of its strings contain, then one of all bytes in its
   run.  Sampled splitters range-partition the suffixes by their tokens, with
   the place as a last resort, so a passage that many documents share spreads
   over several buckets.  Each bucket is sorted by a multikey quicksort.
3. Neighbours with both tokens equal are repeated runs.  Where only the first
   is equal, or the other bucket across a boundary might hold an equal one, the
   run's strings are compared one by one, by their own fingerprints.

Fingerprints are 64-bit polynomial hashes; a run needs two equal ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.llm.arrow import map_batches, map_partitions
from postwright.llm.tables import read_documents, staged

LENGTH = 400
# Most places among which a string's anchor lies, and bytes hashed at each.
WINDOW = 128
GRAM = 24
# Window starts in one buffer of work, and bits that hold a place in it.
BUFFER_STARTS = 1 << 18
PLACE_BITS = 20

# What separates words.
SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))

BASE = 0x9E3779B97F4A7C15
MIX = 0xD6E8FEB86659FD93


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the base modulo 2^64, of its inverse, and a random value for each byte."""
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    values = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
    return np.multiply.accumulate(up), np.multiply.accumulate(down), values


class Hashes:
    """Hashes of any substring of a buffer, from sums over its prefixes."""

    def __init__(self, data: bytes | bytearray):
        self._up, self._down, values = _powers(1 << PLACE_BITS)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[np.frombuffer(data, np.uint8)] * self._up[:len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each substring, well mixed."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def grams(self) -> np.ndarray:
        """The hash of the ``GRAM`` bytes at each place."""
        return mixed((self._sums[GRAM:] - self._sums[:-GRAM]) * self._down[:len(self._sums) - GRAM])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(MIX)
    return x ^ x >> np.uint64(32)


def buffers(texts: Iterable[tuple[int, bytes]], length: int) -> Iterator[tuple[bytearray, np.ndarray]]:
    """Texts laid end to end in buffers, as (bytes, parts).

    A part is (text's number, its first byte's place in the text, its place in
    the buffer, its size).  Long texts are split into parts that overlap, so that each string
    of ``length`` bytes starts in exactly one part; shorter texts are left out.
    """
    data, parts, starts = bytearray(), [], 0
    for number, text in texts:
        for first in range(0, len(text) - length + 1, BUFFER_STARTS):
            part = text[first:first + BUFFER_STARTS + length - 1]
            parts.append((number, first, len(data), len(part)))
            data += part
            starts += len(part)
            if starts >= BUFFER_STARTS:
                yield data, np.array(parts, np.int64)
                data, parts, starts = bytearray(), [], 0
    if parts:
        yield data, np.array(parts, np.int64)


def string_starts(parts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The part and the place in the buffer of every string of ``length`` bytes."""
    counts = parts[:, 3] - length + 1
    part = np.repeat(np.arange(len(parts)), counts)
    return part, np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts, counts) + parts[part, 2]


def anchored_runs(data: bytearray, parts: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """One row for each run of neighbouring strings with the same anchor: part, start, size and two tokens."""
    hashes = Hashes(data)
    grams = hashes.grams()
    least = grams & ~np.uint64((1 << PLACE_BITS) - 1) | np.arange(len(grams), dtype=np.uint64)
    window = WINDOW if length > WINDOW + GRAM else WINDOW // 2
    step = 1
    while step < window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    part, starts = string_starts(parts, length)
    anchors = (least[starts] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    size = np.diff(first, append=len(anchors))
    begin, anchor = starts[first], anchors[first]
    whole = hashes.of(begin, begin + size + length - 1)
    shape = ((anchor - begin) * WINDOW + size).astype(np.uint64)
    return {"part": part[first], "start": begin, "size": size,
            "first_token": hashes.of(anchor, anchor + length - window + 1), "second_token": mixed(whole + shape * np.uint64(BASE))}


def multikey_order(tokens: list[np.ndarray]) -> np.ndarray:
    """Multikey quicksort: order by the first token, then every run of equals by the next one."""
    order = np.arange(len(tokens[0]))
    run = np.zeros(len(order), np.int64)
    for token in tokens:
        tied = np.flatnonzero(np.bincount(run)[run] > 1)
        order[tied] = order[tied][np.lexsort((token[order[tied]], run[tied]))]
        ordered = token[order]
        run = np.cumsum(changes(run) | changes(ordered)) - 1
    return order


def changes(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it, and at the first."""
    out = np.ones(len(values), bool)
    out[1:] = values[1:] != values[:-1]
    return out


# A run of strings in 64 bits: its first string's place in the text, and their number less one.
SIZE_BITS = 8


def sorted_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """(key, tag, run, repeated) for the runs of strings that have, or might have, an equal elsewhere.

    ``repeated`` runs have one.  The strings of the others must be compared by
    themselves; a repeated run is among those too when one of them may equal a part of it.
    """
    kind = dict(texts.dtypes)["key"]

    def suffixes(batch: pa.RecordBatch) -> Iterator[dict]:
        raw = batch["text"].cast(pa.binary())
        for data, parts in buffers(((i, t.as_py()) for i, t in enumerate(raw) if t.is_valid), length):
            runs = anchored_runs(data, parts, length)
            part = parts[runs["part"]]
            start = runs["start"] - part[:, 2] + part[:, 1]
            rows = pa.array(part[:, 0])
            yield {"first_token": runs["first_token"].view(np.int64), "second_token": runs["second_token"].view(np.int64),
                   "key": batch["key"].take(rows), "tag": batch["tag"].take(rows), "run": start << SIZE_BITS | runs["size"] - 1}

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        bucket = [b for b in batches if b.num_rows]
        if not bucket:
            return
        bucket = pa.Table.from_batches(bucket)
        tokens = [bucket[name].to_numpy() for name in ("first_token", "second_token")]
        order = multikey_order(tokens)
        first, second = (t[order] for t in tokens)
        new_first = changes(first)
        new_both = new_first | changes(second)
        group, both = np.cumsum(new_first) - 1, np.cumsum(new_both) - 1
        repeated = np.bincount(both)[both] > 1
        # The first and last group may go on in the next bucket.
        mixed_group = (np.bincount(group[new_both])[group] > 1) | (group == 0) | (group == group[-1])
        for flag, chosen in ((True, repeated), (False, new_both & mixed_group)):
            rows = bucket.select(["key", "tag", "run"]).take(pa.array(order[chosen])).combine_chunks()
            for b in rows.to_batches():
                yield {**{name: b[name] for name in ("key", "tag", "run")}, "repeated": np.full(b.num_rows, flag)}

    columns = f"key {kind}, tag smallint, run bigint"
    ranged = (map_batches(texts, suffixes, f"first_token bigint, second_token bigint, {columns}")
              .repartitionByRange("first_token", "second_token", "key", "run"))
    return map_partitions(ranged, neighbours, f"{columns}, repeated boolean")


def strings_at_words(raw: np.ndarray, length: int, edges: np.ndarray | Sequence[int] = ()) -> np.ndarray:
    """For each string of ``length`` bytes whether it begins or ends with a word, or lies within one.

    A string and the bytes beside it decide, so equal strings mostly agree.  At ``edges``, where these are unknown, a word may begin and end.
    """
    space, lead = np.append(SPACE[raw], True), np.append((raw >= 0xE3) & (raw <= 0xE9), False)
    before, after = np.append(True, space[:-1]), np.append([False] * 3, lead[:-3])
    edge = np.zeros(len(space), bool)
    edge[np.asarray(edges, int)] = True
    begins, ends = ~space & (before | lead | edge), ~before & (space | lead | after[:len(space)] | edge)
    count, starts = np.cumsum(begins | ends), len(raw) - length + 1
    return begins[:starts] | ends[length:] | (count[length - 1:-1] == count[:starts])


def repeated_strings(texts: DataFrame, runs: DataFrame, length: int, at_words: bool = False) -> DataFrame:
    """(key, tag, run) of each single string in ``runs`` (key, tag, runs) that occurs more than once among them.

    With ``at_words``, only the strings that ``strings_at_words`` chooses are compared, about a third of them.
    """
    kind = dict(texts.dtypes)["key"]

    def strings(batch: pa.RecordBatch) -> Iterator[dict]:
        raw = batch["text"].cast(pa.binary())
        places = [(i, run >> SIZE_BITS, (run & (1 << SIZE_BITS) - 1) + length)
                  for i, of_text in enumerate(batch["runs"]) for run in of_text.as_py()]
        texts_of = {}

        def slices():
            for n, (i, start, size) in enumerate(places):
                if i not in texts_of:
                    texts_of.clear()
                    texts_of[i] = raw[i].as_py()
                yield n, texts_of[i][start:start + size]

        for data, parts in buffers(slices(), length):
            part, starts = string_starts(parts, length)
            if at_words:
                edges = np.concatenate([parts[:, 2], [len(data)]])
                chosen = strings_at_words(np.frombuffer(data, np.uint8), length, edges)[starts]
                part, starts = part[chosen], starts[chosen]
            place = np.array([places[n][:2] for n in parts[:, 0]], np.int64)[part]
            rows = pa.array(place[:, 0])
            yield {"string": Hashes(data).of(starts, starts + length).view(np.int64), "key": batch["key"].take(rows),
                   "tag": batch["tag"].take(rows), "run": place[:, 1] + starts - parts[part, 2] << SIZE_BITS}

    found = map_batches(joined(texts, runs, "inner"), strings, f"string bigint, key {kind}, tag smallint, run bigint")
    common = found.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    return found.join(common, "string").select("key", "tag", "run")


def joined(texts: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """``texts`` with the columns of ``other`` for the same key (null equals null) and tag."""
    o = other.select(F.col("key").alias("_key"), F.col("tag").alias("_tag"), *other.columns[2:])
    return texts.join(o, F.col("key").eqNullSafe(F.col("_key")) & (F.col("tag") == F.col("_tag")), how).drop("_key", "_tag")


def merged(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order of their begins, those that touch or overlap joined."""
    end = np.maximum.accumulate(end)
    new = np.ones(len(begin), bool)
    new[1:] = begin[1:] > end[:-1]
    return begin[new], end[np.append(new[1:], True)] if len(begin) else end


def covered(runs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the maximal spans of bytes that strings of ``runs`` cover."""
    runs = np.sort(runs)
    begin = runs >> SIZE_BITS
    return merged(begin, begin + (runs & (1 << SIZE_BITS) - 1) + length)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the words of a UTF-8 text: what white space separates, and each Chinese or Japanese character."""
    raw = np.frombuffer(text, np.uint8)
    space = np.append(SPACE[raw], True)
    alone = np.flatnonzero((raw >= 0xE3) & (raw <= 0xE9))
    cut = np.zeros(len(raw) + 4, bool)
    cut[0] = cut[alone] = cut[alone + 3] = True
    cut = cut[:len(raw) + 1]
    cut[1:] |= space[:-1] | space[1:]
    return np.flatnonzero(cut[:-1] & ~space[:-1]), np.flatnonzero(cut[1:] & ~space[:-1]) + 1


def covered_words(text: bytes, runs: np.ndarray, length: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the passages of at least ``least`` whole words whose strings at words are all in ``runs``."""
    if len(text) < length:
        return np.array([], int), np.array([], int)
    runs = np.sort(runs)
    begin = runs >> SIZE_BITS
    begin, end = merged(begin, begin + (runs & (1 << SIZE_BITS) - 1) + 1)
    starts = np.flatnonzero(strings_at_words(np.frombuffer(text, np.uint8), length))
    run = np.searchsorted(begin, starts, "right") - 1
    turns = np.flatnonzero(np.diff(((run >= 0) & (starts < end[run])).astype(int), prepend=0, append=0))
    begin, end = starts[turns[::2]], starts[turns[1::2] - 1] + length
    word_begin, word_end = word_bounds(text)
    first, stop = np.searchsorted(word_begin, begin), np.searchsorted(word_end, end, "right")
    enough = stop - first >= least
    return merged(word_begin[first[enough]], word_end[stop[enough] - 1])


def remove_repeats(texts: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text",
                   carry: Sequence[str] = (), least_words: int = 0) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) for each row, and the columns of ``carry`` as they are.

    ``kept`` holds the bytes of the UTF-8 text outside every string of
    ``length`` bytes that also starts anywhere else; all copies go, the first
    too.  ``n_spans`` counts the maximal runs of removed bytes.

    With ``least_words``, only passages of so many whole words go, in which every string that
    begins or ends with a word is repeated; parts of words beside them stay.

    Strings never cross texts.  A null text counts as empty and keeps null;
    texts shorter than ``length`` stay whole.  Repeated rows are copies of each other and lose
    their text when it is long enough.  Null keys are kept, and rows that share
    a key are told apart by their texts.  Other columns are ignored; an empty
    table gives an empty result.
    """
    if length <= WINDOW // 2 + GRAM:
        raise ValueError(f"length must exceed {WINDOW // 2 + GRAM} bytes")
    # The tag tells apart different texts under one key.
    tag = F.xxhash64(texts[text]).bitwiseAND(0x7FFF).cast("smallint")
    carried = F.struct(F.lit(0).alias("_"), *[texts[c] for c in carry])
    source = texts.select(texts[key].alias("key"), texts[text].alias("text"), carried.alias("carried"), tag.alias("tag"))
    suffixes = staged(sorted_suffixes(source.drop("carried"), length), "repeated-runs")
    compared = suffixes.where("not repeated").groupBy("key", "tag").agg(F.collect_list("run").alias("runs"))
    strings = repeated_strings(source, compared, length, at_words=least_words > 0)
    runs = (suffixes.where("repeated").select("key", "tag", "run").unionAll(strings)
            .groupBy("key", "tag").agg(F.collect_list("run").alias("runs")))

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        out = {"key": batch["key"], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": [], "carried": batch["carried"]}
        for t, found in zip(batch["text"].cast(pa.binary()), batch["runs"], strict=True):
            data = t.as_py() or b""
            begin = end = np.array([], int)
            if found.is_valid:
                places = found.values.to_numpy()
                begin, end = covered_words(data, places, length, least_words) if least_words else covered(places, length)
            kept = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(data)], strict=True))
            for name, value in zip(("n_bytes", "n_removed", "n_spans", "kept"),
                                   (len(data), len(data) - len(kept), len(begin), kept if t.is_valid else None), strict=True):
                out[name].append(value)
        yield out

    kinds = dict(source.dtypes)
    schema = f"key {kinds['key']}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, carried {kinds['carried']}"
    out = map_batches(joined(source, runs, "left"), cut, schema)
    return out.select(F.col("key").alias(key), "n_bytes", "n_removed", "n_spans", "kept", *[F.col("carried")[c].alias(c) for c in carry])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once, as a digest."""
    out = remove_repeats(read_documents(spark, folder))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"))
