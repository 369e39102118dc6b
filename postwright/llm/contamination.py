"""Benchmark phrases in training texts, found through a positional inverted index.

The index is stored in segments, one row each, written by the task that read
their texts.  A segment numbers its terms and lists for each, in order, the
places where it occurs; its texts lie end to end, with a gap between them, so
one number is both the text and the position.

A phrase is searched from its rarest terms.  The places of the rarest one,
less its offset in the phrase, are where the phrase may begin; each further
term, in order of rarity over the whole corpus, keeps only those places where
it follows at its own offset.  What is left after the last are exact matches.
All phrases of a block go through these steps together in sorted arrays.

The same lists give proximity matches: texts that have all terms of a phrase,
in any order, within a span of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.llm.arrow import map_batches, map_partitions, rename
from postwright.llm.tables import read_documents, staged
from postwright.llm.words import words_of
from postwright.sources.tables import read_table

PHRASE_WORDS = 10
# A phrase whose words all occur within so many words is a proximity match.
NEAR_SPAN = 15
# Bytes of text in one segment, and about how many phrases are searched in one pass over the index.
SEGMENT_BYTES = 2_000_000
BLOCK_PHRASES = 100_000


def build_index(texts: DataFrame) -> DataFrame:
    """Segments of the positional index of ``texts`` (key, text), with the keys and word counts of their texts.

    The places of term i are those of ``places`` (32-bit) from ``ends[i - 1]``
    to ``ends[i]``.  Text i begins at place ``begins[i]`` and is followed by a
    gap, so no phrase runs across.
    """
    kind = dict(texts.dtypes)["key"]

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        task, number = TaskContext.get().partitionId(), 0
        numbers: dict[bytes, int] = {}
        keys, counts, ids, size = [], [], [], 0

        def finished() -> dict:
            begins = np.cumsum([0, *(n + 1 for n in counts[:-1])])
            terms = np.concatenate(ids)
            places = np.arange(len(terms)) + np.repeat(np.arange(len(counts)), counts)
            return {"segment": [task << 32 | number], "keys": [keys], "counts": [counts], "begins": [begins],
                    "terms": [list(numbers)], "ends": [np.cumsum(np.bincount(terms, minlength=len(numbers)))],
                    "places": [places[np.argsort(terms, kind="stable")].astype("<i4").tobytes()]}

        for batch in batches:
            for k, t in zip(batch["key"], batch["text"].cast(pa.binary()), strict=True):
                words = words_of(t.as_py())
                keys.append(k.as_py())
                counts.append(len(words))
                for w in set(words).difference(numbers):
                    numbers[w] = len(numbers)
                ids.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                size += len(t.as_buffer() or b"") if t.is_valid else 0
                if size >= SEGMENT_BYTES:
                    yield finished()
                    number, numbers, keys, counts, ids, size = number + 1, {}, [], [], [], 0
        if keys:
            yield finished()

    return map_partitions(texts, segments, f"segment bigint, keys array<{kind}>, counts array<bigint>, begins array<bigint>, "
                                           "terms array<binary>, ends array<bigint>, places binary")


class Segment:
    """The posting lists that one segment has for the terms of a vocabulary."""

    def __init__(self, row: dict, vocabulary: dict[bytes, int]):
        known = [(vocabulary[t], i) for i, t in enumerate(row["terms"].values.to_pylist()) if t in vocabulary]
        term, i = np.array(sorted(known), np.int64).reshape(-1, 2).T
        ends = np.append(0, row["ends"].values.to_numpy())
        sizes = ends[i + 1] - ends[i]
        places = np.frombuffer(row["places"].as_buffer(), "<i4")
        # Postings of all terms in one ascending array: the term, then the place; then a last one beyond all.
        self.postings = np.append(np.repeat(term << 32, sizes) | places[spread(ends[i], sizes)], np.iinfo(np.int64).max)
        self.sizes = np.zeros(len(vocabulary), np.int64)
        self.sizes[term] = sizes
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.begins = row["begins"].values.to_numpy()
        self.counts = row["counts"].values.to_numpy()

    def text_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins, places, side="right") - 1

    def next_place(self, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where each term next occurs at or after a place; beyond all places if nowhere."""
        found = self.postings[np.searchsorted(self.postings, terms << 32 | np.maximum(places, 0))]
        return np.where(found >> 32 == terms, found & 0xFFFFFFFF, 1 << 40)

    def rarest(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, place) of each occurrence of the first terms of phrases that have all their terms in the segment."""
        phrase = np.flatnonzero(((self.sizes[terms] > 0) | (terms < 0)).all(axis=1))
        n = self.sizes[terms[phrase, 0]]
        return np.repeat(phrase, n), self.postings[spread(self.firsts[terms[phrase, 0]], n)] & 0xFFFFFFFF

    def phrase_matches(self, terms: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, place) where the terms of a phrase, rarest first and -1 past the last, follow at their offsets."""
        phrase, place = self.rarest(terms)
        place = place - offsets[phrase, 0]
        for i in range(1, terms.shape[1]):
            term, wanted = terms[phrase, i], place + offsets[phrase, i]
            stays = (term < 0) | (self.next_place(term, wanted) == wanted)
            phrase, place = phrase[stays], place[stays]
        return phrase, place

    def near_matches(self, terms: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, text) where all terms of a phrase occur within ``span`` words of a text, in any order."""
        phrase, place = self.rarest(terms)
        for i in range(1, terms.shape[1]):
            term = terms[phrase, i]
            stays = (term < 0) | (self.next_place(term, place - span + 1) < place + span)
            phrase, place = phrase[stays], place[stays]
        # Every span that holds the rarest term's place.
        text = self.text_at(place)
        start = place[:, None] - np.arange(span)
        end = np.minimum(start + span, (self.begins + self.counts)[text][:, None])
        holds = start >= self.begins[text][:, None]
        for i in range(1, terms.shape[1]):
            term = terms[phrase, i][:, None]
            holds &= (term < 0) | (self.next_place(np.broadcast_to(term, start.shape), start) < end)
        found = np.unique(np.stack([phrase, text], 1)[holds.any(axis=1)], axis=0)
        return found[:, 0], found[:, 1]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of each of several slices, one slice after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def item_phrases(items: DataFrame, phrase_words: int) -> DataFrame:
    """(phrase, items): the distinct phrases of ``items`` (item, text), words joined by spaces, and who has them."""
    def windows(batch: pa.RecordBatch) -> Iterator[dict]:
        phrases, owners = [], []
        for i, t in enumerate(batch["text"].cast(pa.binary())):
            words = words_of(t.as_py())
            for start in range(max(len(words) - phrase_words + 1, min(len(words), 1))):
                phrases.append(b" ".join(words[start:start + phrase_words]))
                owners.append(i)
        yield {"phrase": phrases, "item": batch["item"].take(pa.array(owners, pa.int64()))}

    return (map_batches(items.where("item is not null"), windows, "phrase binary, item string")
            .groupBy("phrase").agg(F.collect_set("item").alias("items")))


def search(index: DataFrame, phrases: list, near_span: int) -> DataFrame:
    """Matches of some phrases in each text: (segment, text, key, n_words, hits, items, near_items)."""
    split = [bytes(p["phrase"]).split() for p in phrases]
    owners = [p["items"] for p in phrases]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for words in split for w in words))}

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for names, ends in zip(batch["terms"], batch["ends"], strict=True):
                n = np.diff(ends.values.to_numpy(), prepend=0)
                known = [(vocabulary[t], i) for i, t in enumerate(names.values.to_pylist()) if t in vocabulary]
                term, i = np.array(known, np.int64).reshape(-1, 2).T
                total[term] += n[i]
        yield {"term": np.flatnonzero(total), "n": total[total > 0]}

    counted = map_partitions(index.select("terms", "ends"), frequencies, "term int, n bigint").groupBy("term").agg(F.sum("n")).collect()
    rarity = np.zeros(len(vocabulary), np.int64)
    for term, n in counted:
        rarity[term] = n
    longest = max(map(len, split), default=1)
    terms = np.full((len(split), longest), -1, np.int64)
    offsets = np.zeros(terms.shape, np.int64)
    lengths = np.array([len(words) for words in split], np.int64)
    for row, words in enumerate(split):
        ids = np.array([vocabulary[w] for w in words])
        order = np.argsort(rarity[ids], kind="stable")
        terms[row, :len(ids)], offsets[row, :len(ids)] = ids[order], order

    def matches(batch: pa.RecordBatch) -> Iterator[dict]:
        for r in range(batch.num_rows):
            row = {name: batch[name][r] for name in batch.schema.names}
            segment = Segment(row, vocabulary)
            n = len(segment.counts)
            hits, found, near = [[] for _ in range(n)], [set() for _ in range(n)], [set() for _ in range(n)]
            phrase, place = segment.phrase_matches(terms, offsets)
            hit = np.unique(spread(place, lengths[phrase]))
            text = segment.text_at(hit)
            for t, h in zip(text.tolist(), (hit - segment.begins[text]).tolist(), strict=True):
                hits[t].append(h)
            for sets, (p, t) in ((found, (phrase, segment.text_at(place))), (near, segment.near_matches(terms, near_span))):
                for a, b in np.unique(np.stack([p, t], 1), axis=0).tolist():
                    sets[b].update(owners[a])
            yield {"segment": np.full(n, row["segment"].as_py()), "text": np.arange(n), "key": row["keys"].values,
                   "n_words": segment.counts, "hits": hits, "items": [list(s) for s in found], "near_items": [list(s) for s in near]}

    kind = dict(index.dtypes)["keys"].removeprefix("array<").removesuffix(">")
    return map_batches(index, matches, f"segment bigint, text int, key {kind}, n_words bigint, hits array<int>, "
                                       "items array<string>, near_items array<string>")


def find_contamination(texts: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS, near_span: int = NEAR_SPAN,
                       key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, n_words, hits, items, near_items) for each text.

    A phrase is ``phrase_words`` consecutive words of an item; an item with
    fewer words, but not none, is one phrase.  ``hits`` are the positions of the text's words
    inside any occurrence of a phrase, ``items`` the ids (as strings, sorted)
    of the items with such phrases, and ``near_items`` those with a phrase
    whose words all occur within ``near_span`` words, in any order.

    Null and empty texts have no words.  Items without an id are left out, and
    items that share an id count as one.  Repeated rows are reported each, null
    keys pass through, other columns are ignored; without texts the result is
    empty, and without items nothing is hit.  Phrases are searched in blocks of
    about ``BLOCK_PHRASES``, each against the whole index.
    """
    index = staged(build_index(rename(texts, key=key, text=text)), "text-index", large_rows=True)
    phrases = staged(item_phrases(items.select(items[item].cast("string").alias("item"), items[item_text].alias("text")),
                                  phrase_words), "item-phrases")
    blocks = -(-phrases.count() // BLOCK_PHRASES) or 1
    found = None
    for block in range(blocks):
        chosen = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block).collect()
        matches = search(index, chosen, near_span)
        found = matches if found is None else found.unionAll(matches)
    merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items", "near_items")]
    return (found.groupBy("segment", "text").agg(F.first("key").alias(key), F.first("n_words").alias("n_words"), *merged)
            .drop("segment", "text"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in ten-word phrases of the benchmark, and of which items."""
    found = find_contamination(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
                        F.size("near_items").alias("n_near_items"))
