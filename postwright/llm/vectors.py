"""Near-duplicate embeddings: cross-polytope hashing with multiprobe buckets, then exact cosines.

A vector is rotated at random (sign flips and fast Hadamard transforms) and
hashed to the nearest signed axis; close vectors mostly share it.  Several
such axes in a row make a bucket, and each table of buckets has rotations of its own.  A
vector also enters the buckets it nearly fell in, which finds more pairs with
fewer tables.

Vectors that share a bucket are compared by matrix products in blocks of
bounded size.  A pair counts where it meets first, so it is never counted
twice and pairs are never listed: a block returns each vector's number of
links, and just enough links to connect what belongs together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.llm.arrow import map_batches, map_partitions
from postwright.llm.components import connected_components
from postwright.llm.tables import staged
from postwright.sources.tables import read_table

MIN_COSINE = 0.95
TABLES = 8
# Axes in a row that name a bucket, and buckets each vector enters per table.  More axes suit larger tables.
AXES = 3
PROBES = 4
# Second choices considered on each axis.
CHOICES = 3
# Vectors of one bucket that are compared at a time.
BLOCK = 1_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the row length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), n // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x / n ** 0.5


@lru_cache(maxsize=4)
def _signs(size: int) -> np.ndarray:
    return np.random.default_rng(size).choice([-1.0, 1.0], (TABLES, AXES, 3, size))


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """The buckets of each unit vector: an array (vectors, TABLES, PROBES), the nearest bucket first."""
    n, size = len(vectors), max(2, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((n, size))
    padded[:, :vectors.shape[1]] = vectors
    out = np.empty((n, TABLES, PROBES), np.int64)
    choices = min(CHOICES, size)
    options = np.stack(np.meshgrid(*[np.arange(choices)] * AXES, indexing="ij"), -1).reshape(-1, AXES)
    for table in range(TABLES):
        losses, axes = [], []
        for axis in range(AXES):
            x = padded
            for signs in _signs(size)[table, axis]:
                x = hadamard(x * signs)
            order = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :choices]
            value = np.take_along_axis(x, order, axis=1)
            losses.append(np.abs(value[:, :1]) - np.abs(value))
            axes.append(2 * order + (value < 0))
        loss = sum(losses[a][:, options[:, a]] for a in range(AXES))
        code = np.zeros((n, len(options)), np.int64)
        for a in range(AXES):
            code = code * (2 * size) + axes[a][:, options[:, a]]
        nearest = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
        found = np.take_along_axis(code, nearest, axis=1)
        out[:, table] = np.pad(found, ((0, 0), (0, PROBES - found.shape[1])), mode="edge")
    return out


def table_bits(table: np.ndarray, length: int) -> np.ndarray:
    """The upper bits of a bucket's name: its table, and the vectors' length."""
    return table.astype(np.int64) << 56 | length << 40


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of one length, in double precision, divided by their norms."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def meet_here(codes: np.ndarray, a: np.ndarray, b: np.ndarray, table: int, code: int) -> np.ndarray:
    """Whether this bucket is the first one that the vectors of each pair share."""
    common = codes[a, :table + 1, :, None] == codes[b, :table + 1, None, :]
    smaller = common[:, table] & (codes[a, table, :, None] < code)
    return ~(common[:, :table].any(axis=(1, 2, 3)) | smaller.any(axis=(1, 2)))


def compare_block(block: pa.Table, min_cosine: float) -> dict | None:
    """For each vector of a block with links: its node, a node it belongs with, and the links counted here."""
    side = block["side"].to_numpy()
    vectors = unit_vectors(block["vector"].combine_chunks())
    if side[0] == side[-1] == 0:
        a, b = np.nonzero(np.triu(vectors @ vectors.T >= min_cosine, 1))
    else:
        left, right = np.flatnonzero(side == 1), np.flatnonzero(side == 2)
        a, b = np.nonzero(vectors[left] @ vectors[right].T >= min_cosine)
        a, b = left[a], right[b]
    if not len(a):
        return None
    bucket = block["bucket"][0].as_py()
    table, code = bucket >> 56, bucket & (1 << 40) - 1
    linked, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    codes = bucket_codes(vectors[linked])
    copies, node = block["copies"].to_numpy()[linked], block["node"].to_numpy()[linked]
    links = np.zeros(len(linked), np.int64)
    for start in range(0, len(a), 100_000):
        i, j = a[start:start + 100_000], b[start:start + 100_000]
        first = meet_here(codes, i, j, table, code)
        np.add.at(links, i[first], copies[j[first]])
        np.add.at(links, j[first], copies[i[first]])
    group, before = node.copy(), None
    while before is None or (group != before).any():
        before = group.copy()
        np.minimum.at(group, a, before[b])
        np.minimum.at(group, b, before[a])
    return {"a": node, "b": group, "links": links}


def vector_links(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """(a, b, links) from distinct vectors (node, copies, vector).

    The sum of ``links`` over a node counts the vectors, copies included, that
    lie at ``min_cosine`` or more from it; (a, b) connect what is linked.
    """
    def buckets(batch: pa.RecordBatch) -> Iterator[dict]:
        sizes = batch["vector"].value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = pa.array(np.flatnonzero(sizes == size))
            codes = bucket_codes(unit_vectors(batch["vector"].take(rows)))
            names = codes % (1 << 40) | table_bits(np.arange(TABLES), int(size))[:, None]
            node = np.repeat(batch["node"].take(rows).to_numpy(), TABLES * PROBES)
            yield {"bucket": names.ravel(), "node": node}

    entered = map_batches(vectors, buckets, "bucket bigint, node bigint").distinct()
    shared = entered.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    # A large bucket is dealt to blocks, and every two blocks are compared.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (entered.join(shared, "bucket").withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .select("bucket", "node", "own", other.alias("other"))
             .select("bucket", "node", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                     F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side")))
    keys = ["bucket", "first", "second"]
    # Blocks compared with themselves hold side 0 alone; others hold sides 1 and 2.
    ordered = dealt.join(vectors, "node").repartition(*keys).sortWithinPartitions(*keys, "side")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, table]) if waiting else table
            names = [waiting[k].to_numpy() for k in keys]
            starts = np.flatnonzero(np.any([np.diff(k) != 0 for k in names], axis=0)) + 1
            for start, end in zip([0, *starts], starts):
                yield compare_block(waiting.slice(start, end - start), min_cosine)
            waiting = waiting.slice(starts[-1] if len(starts) else 0)
        if waiting:
            yield compare_block(waiting, min_cosine)

    return map_partitions(ordered, lambda batches: filter(None, compare(batches)), "a bigint, b bigint, links bigint")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, key: str = "vec_id",
                           vector: str = "embedding") -> DataFrame:
    """(key, n_links, component_id, kept) of each row.

    ``n_links`` counts the other rows at a cosine of ``min_cosine`` or more,
    ``component_id`` is the smallest key reachable by links, and ``kept`` marks
    the row that has it.  Every link is checked in double precision; a pair at
    the limit is missed about twice in 100,000 times, and closer ones less often.

    Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing, as do vectors of different lengths.  Equal
    vectors are compared once.  Keys are bigints; a row with a null key links
    with nothing.  Other columns are ignored; an empty table gives an empty
    result.
    """
    rows = vectors.select(vectors[key].alias("key"), vectors[vector].alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = F.col("key").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0)
    distinct = staged(rows.where(usable).groupBy("vector").agg(F.min("key").alias("node"), F.count(F.lit(1)).alias("copies")),
                      "distinct-vectors")
    links = staged(vector_links(distinct, min_cosine), "vector-links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    found = (distinct.join(counts, "node", "left").join(connected_components(links.select("a", "b")), "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    matched = rows.where(usable).join(found, "vector").select("key", "n_links", "component")
    alone = rows.where(~usable).select("key", F.lit(0).cast("bigint"), "key")
    return matched.unionAll(alone).select(F.col("key").alias(key), "n_links", F.col("component").alias("component_id"),
                                          (F.col("key") == F.col("component")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links, groups and representatives among all embeddings, whatever their labels."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
