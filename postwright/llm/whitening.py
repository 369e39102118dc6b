"""Whitening by shifted CholeskyQR: principal components of vectors without squaring their condition number.

The eigenvectors of a covariance matrix lose half their digits when the matrix
is formed and decomposed as it is.  Here the centred rows A are made orthogonal instead:

1. One pass over the rows adds up their Gram matrix; its Cholesky factor R,
   after a small shift that keeps it positive, nearly orthogonalises A: Q = A / R.
2. Further passes solve each row by the factors so far, and refine them the same way until
   the Gram matrix of Q is the identity.
3. A = Q R holds for the product of all factors.  Its singular values and right
   singular vectors are those of A, and Q times the left ones is A whitened.

Each pass reads every row once and returns one small matrix a task, added up by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.llm.arrow import map_batches, rename
from postwright.llm.embeddings import added_up, is_finite, matrix, whole_numbers
from postwright.llm.tables import staged
from postwright.sources.tables import read_table

COMPONENTS = 16
MAX_PASSES = 10
# How far the whitened rows' covariance may be from the identity before another pass.
TOLERANCE = 1e-11


@dataclass(frozen=True)
class Whitening:
    """What one fit learned: everything here is as small as a few vectors."""

    n: int
    sums: tuple[int, ...]
    directions: np.ndarray  # one column for each component, over the root of its variance
    explained: np.ndarray
    identity_error: float


def centred(rows: np.ndarray, sums: tuple[int, ...], n: int) -> np.ndarray:
    """Rows less their mean, each difference rounded once."""
    whole, rest = np.divmod(np.array(sums), n)
    return (rows - whole) - rest / n


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """rows / factor for an upper triangular factor, by substitution."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def upper_factor(gram: np.ndarray, first: bool) -> np.ndarray:
    """Cholesky factor of a Gram matrix, shifted at first and wherever rounding errors could make it indefinite."""
    values = np.linalg.eigvalsh(gram)
    shift = 11 * len(gram) * (len(gram) + 1) * np.finfo(float).eps * values[-1]
    while first or values[0] < shift:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 100
    return np.linalg.cholesky(gram).T


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, vector: str = "vector") -> Whitening | None:
    """Learn a whitening from the distinct vectors of whole numbers in a table; None if they do not vary.

    Repeated vectors count once.  Null and empty vectors are ignored, and so are
    those of another length than most (of equally frequent lengths, the longest counts).
    Directions without variance give no component, so there may be fewer than ``components``.
    """
    rows = rename(vectors, vector=vector).where(F.size("vector") > 0).distinct()
    rows = staged(rows.withColumn("vector", F.col("vector").cast("array<bigint>")), "distinct-vectors")
    usual = rows.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if usual is None:
        return None
    size, n = usual
    rows = rows.where(F.size("vector") == size)
    sums = tuple(added_up(rows, lambda batch: matrix(batch["vector"]).sum(axis=0)).tolist())

    factors: list[np.ndarray] = []
    product = np.eye(size)
    variance = 0.0
    while True:
        def gram(batch: pa.RecordBatch) -> np.ndarray:
            x = centred(matrix(batch["vector"]), sums, n)
            for factor in factors:
                x = solved(x, factor)
            return x.T @ x

        g = added_up(rows, gram, "double").reshape(size, size)
        if not factors:
            variance = float(np.trace(g))
            if not variance:
                return None
        else:
            left, values, right = np.linalg.svd(product)
            real = int((values > values[0] * size * 1e-13).sum())
            k = min(components, real)
            error = float(np.abs(left[:, :real].T @ g @ left[:, :k] - np.eye(real, k)).max())
            if error <= TOLERANCE or len(factors) == MAX_PASSES:
                return Whitening(n, sums, right[:k].T / values[:k] * n ** 0.5, values[:k] ** 2 / variance, error)
        factors.append(upper_factor(g, first=not factors))
        product = factors[-1] @ product


def deviations(rows: np.ndarray, sums: tuple[int, ...], n: int) -> list[int]:
    """For each row the sum of (n * x - sum)^2 over its components, exactly."""
    whole, rest = np.divmod(np.array(sums), n)
    off = rows - whole
    if (float(np.abs(off).max(initial=0)) + 1) * n * rows.shape[1] ** 0.5 >= 2 ** 31.5:
        off = off.astype(object)
    return ((n * off - rest) ** 2).sum(axis=1).tolist()


def whiten(vectors: DataFrame, fit: Whitening | None, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error): one row for each vector and component.

    Components are numbered from 1 by falling variance.  ``explained`` is a component's share of all variance, and
    ``deviation`` the exact squared distance from the mean, times n squared; it is an error if that exceeds a bigint.
    Null vectors and those of another length than the fit's give no rows, nor does anything without a fit.
    Repeated rows are whitened each, null keys pass through, and other columns are ignored.
    """
    schema = (f"key {dict(vectors.dtypes)[key]}, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    rows = rename(vectors, key=key, vector=vector)
    rows = rows.where(F.size("vector") == len(fit.sums)) if fit else rows.limit(0)

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        if not batch.num_rows:
            return
        x = matrix(batch["vector"])
        k = len(fit.explained)
        again = np.repeat(np.arange(len(x)), k)
        yield {"key": batch["key"].take(pa.array(again)), "component": np.tile(np.arange(1, k + 1), len(x)), "n": np.full(len(again), fit.n),
               "deviation": pa.array(deviations(x, fit.sums, fit.n), pa.int64()).take(pa.array(again)),
               "whitened": (centred(x, fit.sums, fit.n) @ fit.directions).ravel(), "explained": np.tile(fit.explained, len(x)),
               "identity_error": np.full(len(again), fit.identity_error)}

    return map_batches(rows.withColumn("vector", F.col("vector").cast("array<bigint>")), work, schema).withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 16 principal components with unit variance, from components in steps of 1/64."""
    embeddings = read_table(spark, folder, "embeddings").where(is_finite(F.col("embedding")))
    vectors = embeddings.select("vec_id", whole_numbers(F.col("embedding"), 64, 1_000_000).alias("vector"))
    return whiten(vectors, fit_whitening(vectors))
