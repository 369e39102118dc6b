"""Centroid clustering with distances kept current instead of computed anew.

The squared distance of a vector x to a centroid c is |x|^2 - 2 x.c + |c|^2.
Each vector keeps its products x.c with all centroids.  When centroids move, a
product changes by x times the move, and only where a component of the centroid
changed at all; later rounds move few components, by little.  With whole numbers this
is exact, so products never drift however many rounds they live through.

One round is one pass over the vectors: update the products, assign each vector
to its nearest centroid, and add up the members of each cluster.  Products stay in Spark's cache
from one round to the next.  Every step works on a row alone, so what a lost executor held is computed again from the
written vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.llm.arrow import map_batches, rename
from postwright.llm.embeddings import added_up, is_finite, matrix, whole_numbers
from postwright.llm.tables import staged
from postwright.sources.tables import read_table

CLUSTERS = 8
ROUNDS = 10


@dataclass(frozen=True)
class Clustering:
    """``members`` is (key, cluster, distance), the distance squared; the other two hold one entry for each cluster."""

    members: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def moved(vectors: np.ndarray, products: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Products of each vector with each centroid after the centroids changed."""
    products = products.copy()
    for centroid, by in enumerate(change):
        at = np.flatnonzero(by)
        if len(at):
            products[:, centroid] += vectors[:, at] @ by[at]
    return products


def assigned(state: DataFrame, before: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """(key, vector, products, cluster, distance) after the centroids went from ``before`` to ``centroids``."""
    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        if not batch.num_rows:
            return
        x = matrix(batch["vector"]).astype(np.int64)
        products = moved(x, matrix(batch["products"]), centroids - before)
        distances = (x * x).sum(axis=1)[:, None] - 2 * products + (centroids * centroids).sum(axis=1)
        nearest = distances.argmin(axis=1)
        offsets = np.arange(0, products.size + 1, products.shape[1], dtype=np.int32)
        yield {"key": batch["key"], "vector": batch["vector"], "products": pa.ListArray.from_arrays(offsets, products.ravel()),
               "cluster": nearest, "distance": distances[np.arange(len(x)), nearest]}

    kind = dict(state.dtypes)["key"]
    return map_batches(state.select("key", "vector", "products"), work,
                       f"key {kind}, vector array<int>, products array<bigint>, cluster int, distance bigint").persist()


def cluster_vectors(vectors: DataFrame, start: Sequence[Sequence[int]], rounds: int = ROUNDS, key: str = "vec_id",
                    vector: str = "vector") -> Clustering:
    """Assign vectors of whole numbers to the nearest of the centroids that begin at ``start`` and move ``rounds`` times.

    A centroid moves to the mean of its vectors, each component rounded down;
    one without vectors stays.  Of equally near centroids the first counts.
    Vectors that are null or of another length than the centroids are left out.
    Repeated rows count each, null keys pass through, other columns are ignored, and an empty table has no members.
    Components so large that a distance might not fit a bigint are an error (from 2^27 for 64 of them).
    """
    spark = vectors.sparkSession
    rows = rename(vectors, key=key, vector=vector)
    kind = dict(rows.dtypes)["key"]
    if not start:
        return Clustering(spark.createDataFrame([], f"`{key}` {kind}, cluster int, distance bigint"), [], [])
    size, zeros = len(start[0]), F.array_repeat(F.lit(0).cast("bigint"), len(start))
    fits = F.forall("vector", lambda c: c.between(-isqrt(2 ** 60 // size), isqrt(2 ** 60 // size)))
    checked = F.when(fits, F.col("vector").cast("array<int>")).otherwise(
        F.raise_error(F.lit("a component is too large for exact distances")).cast("array<int>"))
    rows = staged(rows.where(F.size("vector") == size).select("key", checked.alias("vector")), "cluster-vectors")

    before, centroids = np.zeros((len(start), size), np.int64), np.array(start, np.int64)
    older, state = None, assigned(rows.withColumn("products", zeros), before, centroids)

    def totals(batch: pa.RecordBatch) -> np.ndarray:
        """For each cluster the sum of its vectors, and how many they are."""
        out, cluster, x = np.zeros((len(start), size + 1), np.int64), batch["cluster"].to_numpy(), matrix(batch["vector"])
        for c in np.unique(cluster):
            out[c] = [*x[cluster == c].sum(axis=0, dtype=np.int64), (cluster == c).sum()]
        return out

    for _ in range(rounds):
        total = added_up(state.select("cluster", "vector"), totals).reshape(-1, size + 1)
        if older is not None:
            older.unpersist()
        before, centroids = centroids, centroids.copy()
        filled = [c for c, of_cluster in enumerate(total) if of_cluster[-1]]
        centroids[filled] = total[filled, :-1] // total[filled, -1:]
        older, state = state, assigned(state, before, centroids)
    members = staged(state.select(F.col("key").alias(key), "cluster", "distance"), "cluster-members")
    for done in filter(None, (older, state)):
        done.unpersist()
    inertia = {r["cluster"]: r["inertia"] for r in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    return Clustering(members, centroids.tolist(), [inertia.get(c, 0) for c in range(len(start))])


def first_by_hash(vectors: DataFrame, salt: str, count: int = CLUSTERS, key: str = "vec_id", vector: str = "vector") -> list[list[int]]:
    """The vectors whose salted keys have the smallest SHA-256, as a choice at random that every run repeats; null keys come last."""
    name = F.sha2(F.concat(F.lit(salt), F.col(key).cast("string")), 256)
    return [r[0] for r in vectors.orderBy(name.asc_nulls_last(), vector).limit(count).select(vector).collect()]


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding of 64 components, in steps of 1/1024, with the spread of the clusters."""
    embeddings = read_table(spark, folder, "embeddings").where((F.size("embedding") == 64) & is_finite(F.col("embedding")))
    vectors = embeddings.select("vec_id", whole_numbers(F.col("embedding"), 1024).alias("vector"))
    found = cluster_vectors(vectors, first_by_hash(vectors, "3:"))
    clusters = spark.createDataFrame([(i, *row) for i, row in enumerate(zip(found.inertia, found.centroids, strict=True))],
                                     "cluster int, cluster_inertia bigint, centroid array<bigint>")
    return (found.members.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(sum(found.inertia)).cast("bigint").alias("inertia"),
                    F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")))
