"""Near-duplicate documents by 64-bit SimHash fingerprints, found with Golay-code keys.

A fingerprint has bit b set when over half of the text's word shingles have it
set in their hash.  Documents link when their fingerprints differ in at most
two bits.

Candidates come from fuzzy hash keys instead of comparisons of all pairs.  A
fingerprint is cut into three segments; with two errors in all, at least one
segment is free of them.  The next segment then has at most two, and is
decoded by the perfect binary Golay code of 23 bits: every word lies within
three bits of exactly one codeword.  Two words that differ in at most two bits
have a word between them, one bit from each, so the codewords nearest to a word
and to its one-bit neighbours, at most six, always include a common one.  A
key is an exact segment together with such a codeword's index.

Fingerprints that share a key are compared.  In a key with many of them (a
large group of near copies), comparing all pairs would grow with its square;
there, fingerprints link through the words between them instead: all
fingerprints within one bit of the same word are within two bits of each
other, and no word has more than 65 of them.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.llm.arrow import map_batches, rename
from postwright.llm.components import connected_components
from postwright.llm.tables import read_documents, staged

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# (first bit, bits) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Keys shared by more fingerprints than this link them through the words between them.
PAIRWISE_KEY_SIZE = 64

GOLAY_BITS = 23
GOLAY_CHECK_BITS = 11
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, the code's generator polynomial.
GOLAY_GENERATOR = 0b101011100011
SHINGLE_BLOCK = 200_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: lower-cased A-Z, words between white space; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*[words[i:] for i in range(shingle_words)])))
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, len(shingles), SHINGLE_BLOCK):
        hashes = np.array([digest(s, HASH_SEED) for s in shingles[start:start + SHINGLE_BLOCK]], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(shingles), bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders by the generator of the words' upper 12 bits, and the error of at most three bits behind each remainder."""
    upper = np.arange(1 << GOLAY_BITS - GOLAY_CHECK_BITS, dtype=np.uint32) << GOLAY_CHECK_BITS
    for bit in range(GOLAY_BITS - 1, GOLAY_CHECK_BITS - 1, -1):
        upper ^= (upper >> bit & 1) * np.uint32(GOLAY_GENERATOR << (bit - GOLAY_CHECK_BITS))
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(GOLAY_BITS), n)], np.uint32)
    errors = np.zeros(1 << GOLAY_CHECK_BITS, np.uint32)
    errors[_remainders(patterns, upper)] = patterns
    return upper, errors


def _remainders(words: np.ndarray, upper: np.ndarray) -> np.ndarray:
    return upper[words >> GOLAY_CHECK_BITS] ^ words & (1 << GOLAY_CHECK_BITS) - 1


def golay_index(words: np.ndarray) -> np.ndarray:
    """12-bit index of the codeword nearest to each 23-bit word."""
    upper, errors = _golay_tables()
    return (words ^ errors[_remainders(words, upper)]) >> GOLAY_CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs: fingerprints (uint64) at most two bits apart share at least one key."""
    rows, keys = [], []
    for i, (first, bits) in enumerate(SEGMENTS):
        exact = fingerprints >> np.uint64(first) & np.uint64((1 << bits) - 1)
        first, bits = SEGMENTS[(i + 1) % len(SEGMENTS)]
        near = (fingerprints >> np.uint64(first) & np.uint64((1 << bits) - 1)).astype(np.uint32)
        flips = np.array([0, *(1 << b for b in range(bits))], np.uint32)
        codes = np.sort(golay_index(near[:, None] ^ flips), axis=1)
        new = np.ones(codes.shape, bool)
        new[:, 1:] = codes[:, 1:] != codes[:, :-1]
        row, col = np.nonzero(new)
        rows.append(row)
        keys.append(np.uint64(i << 34) | exact[row] << np.uint64(12) | codes[row, col].astype(np.uint64))
    return np.concatenate(rows), np.concatenate(keys).astype(np.int64)


def simhash_fingerprints(texts: DataFrame, shingle_words: int = SHINGLE_WORDS, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """(key, bits) of every row, ``bits`` being the fingerprint's 64 bits as a bigint."""
    kind = dict(texts.dtypes)[key]

    def work(batch: pa.RecordBatch):
        raw = batch["text"].cast(pa.binary())
        prints = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in raw), np.uint64, len(raw))
        yield {"key": batch["key"], "bits": prints.view(np.int64)}

    return map_batches(rename(texts, key=key, text=text), work, f"key {kind}, bits bigint").withColumnRenamed("key", key)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most two bits apart, given distinct (node, bits).

    Each link joins nodes whose fingerprints are truly that close.  Large keys
    give enough links to connect their nodes, not every pair.
    """
    def work(batch: pa.RecordBatch):
        rows, keys = fuzzy_keys(batch["bits"].to_numpy(zero_copy_only=False).view(np.uint64))
        yield {"key": keys, "node": batch["node"].take(pa.array(rows)), "bits": batch["bits"].take(pa.array(rows))}

    keyed = map_batches(prints, work, "key bigint, node bigint, bits bigint")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    keyed = staged(keyed.join(shared, "key"), "fingerprint-keys")

    small = keyed.where(F.col("size") <= PAIRWISE_KEY_SIZE)
    other = small.select("key", F.col("node").alias("b"), F.col("bits").alias("other"))
    pairs = (small.join(other, "key")
             .where((F.col("node") < F.col("b")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= MAX_DISTANCE))
             .select(F.col("node").alias("a"), "b"))

    large = keyed.where(F.col("size") > PAIRWISE_KEY_SIZE).select("node", "bits").distinct()
    flips = F.array(F.lit(0), *[F.lit((1 << b) - (1 << 64 if b == 63 else 0)) for b in range(64)])
    between = large.select("node", F.explode(F.transform(flips, lambda f: f.bitwiseXOR(F.col("bits")))).alias("word"))
    meeting = between.groupBy("word").agg(F.min("node").alias("a"), F.collect_list("node").alias("near"))
    stars = meeting.where(F.size("near") > 1).select("a", F.explode("near").alias("b")).where("a <> b")
    return pairs.unionAll(stars).distinct()


def simhash_groups(texts: DataFrame, shingle_words: int = SHINGLE_WORDS, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id): each row's fingerprint in hex and the smallest key linked to it.

    Keys are bigints.  Null and empty texts, and texts of white space, have
    fingerprint zero and link like any other.  Texts with fewer words than a
    shingle count as one shingle.  Repeated rows share a fingerprint and thus a
    group.  Rows with a null key keep their fingerprint, have no component and
    link nothing.  Other columns are ignored; an empty table gives an empty
    result.
    """
    prints = staged(simhash_fingerprints(texts, shingle_words, key, text).withColumnRenamed(key, "doc"), "fingerprints")
    distinct = prints.where("doc is not null").groupBy("bits").agg(F.min("doc").alias("node"))
    distinct = staged(distinct, "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct))
    named = distinct.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component"))
    return prints.join(named, "bits", "left").select(
        F.col("doc").alias(key), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc").isNotNull(), F.col("component")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash_groups(read_documents(spark, folder))
