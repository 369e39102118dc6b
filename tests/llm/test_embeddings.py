"""Whitening and centroid clustering against numpy on small vectors made up for the tests."""

import hashlib

import numpy as np
import pytest

from postwright.llm.clusters import cluster_vectors, clustered_embeddings
from postwright.llm.whitening import deviations, fit_whitening, whiten, whitened_embeddings

# Columns named like those the operators make.
SCHEMA = "vec_id bigint, vector array<bigint>, cluster string, component string, n string, key string"


def table(spark, rows):
    return spark.createDataFrame([(k, None if v is None else [int(c) for c in v], "x", "x", "x", "x") for k, v in rows], SCHEMA)


def whitened_by(df, fit):
    out = {}
    for r in whiten(df, fit).collect():
        out.setdefault(r.vec_id, {})[r.component] = r
    return out


@pytest.mark.parametrize("spread", [1, 10 ** 4])
def test_components_of_badly_conditioned_vectors(spark, spread):
    random = np.random.default_rng(1)
    x = np.floor(random.normal(size=(400, 6)) * [spread * 50, 300, 40, 30, 9, 4] @ np.linalg.qr(random.normal(size=(6, 6)))[0]).astype(int) + 10 ** 6
    x = np.unique(x, axis=0)
    df = table(spark, [*enumerate(x), (1000, x[0]), (None, x[1]), (1001, None), (1002, [1, 2]), (1003, [])])
    fit = fit_whitening(df, 4)
    rows = whitened_by(df, fit)
    assert rows.keys() == {*range(len(x)), 1000, None} and fit.n == len(x)
    a = x - x.mean(axis=0)
    _, values, axes = np.linalg.svd(a, full_matrices=False)
    expected = np.abs(a @ axes[:4].T / values[:4] * len(x) ** 0.5)
    got = np.array([[rows[i][c].whitened for c in range(1, 5)] for i in range(len(x))])
    assert np.allclose(np.abs(got), expected, atol=1e-7)
    assert np.allclose(got.T @ got / len(x), np.eye(4), atol=1e-9)
    assert np.allclose([rows[0][c].explained for c in range(1, 5)], values[:4] ** 2 / (values ** 2).sum(), rtol=1e-9)
    assert rows[0][1].identity_error < 1e-9
    sums = [int(s) for s in x.sum(axis=0)]
    assert all(rows[i][1].deviation == sum((len(x) * int(c) - s) ** 2 for c, s in zip(x[i], sums)) for i in range(len(x)))


def test_directions_without_variance_give_no_component(spark):
    x = [(1, 2, 3, 7), (2, 4, 6, 7), (5, 10, 15, 7), (0, 0, 9, 7)]
    rows = whitened_by(table(spark, enumerate(x)), fit_whitening(table(spark, enumerate(x))))
    assert all(r.keys() == {1, 2} for r in rows.values())
    assert sum(rows[i][2].whitened ** 2 for i in range(4)) == pytest.approx(4)


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [3, 4]), (2, [3, 4])]):
        df = table(spark, rows)
        assert fit_whitening(df) is None and whiten(df, None).collect() == []


def test_large_deviations_stay_exact():
    x, n, sums = np.array([[3 * 10 ** 7, -5]]), 100, (10 ** 8 + 1, 7)
    assert deviations(x, sums, n) == [sum((n * int(c) - s) ** 2 for c, s in zip(x[0], sums))]


def clustered(x, centroids, rounds):
    c = np.array(centroids)
    for k in range(rounds + 1):
        d = ((x[:, None] - c) ** 2).sum(axis=2)
        nearest = d.argmin(axis=1)
        if k < rounds:
            for i in set(nearest):
                c[i] = x[nearest == i].sum(axis=0) // (nearest == i).sum()
    return nearest, d.min(axis=1), c


def test_clusters_equal_brute_force(spark):
    random = np.random.default_rng(2)
    x = random.integers(-40, 40, (500, 5))
    x[:50] = x[0]
    start = [x[0], x[1], x[1], x[2], [900] * 5]  # one twice, and one that is never nearest
    df = table(spark, [*enumerate(x), (1000, None), (1001, [1, 2])])
    for rounds in (0, 1, 6):
        nearest, distance, centroids = clustered(x, start, rounds)
        found = cluster_vectors(df, [[int(c) for c in s] for s in start], rounds)
        assert found.centroids == centroids.tolist()
        assert {r.vec_id: (r.cluster, r.distance) for r in found.members.collect()} == {i: (nearest[i], distance[i]) for i in range(len(x))}
        assert found.inertia == [int(distance[nearest == c].sum()) for c in range(5)]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_clusters_of_odd_tables(spark):
    assert cluster_vectors(table(spark, []), []).members.collect() == []
    assert cluster_vectors(table(spark, []), [[1, 2]]).members.collect() == []
    twice = cluster_vectors(table(spark, [(1, [0, 0]), (1, [0, 0]), (None, [5, 6])]), [[0, 0]], 2)
    assert sorted((r.vec_id or 0, r.distance) for r in twice.members.collect()) == [(0, 32), (1, 5), (1, 5)]
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(table(spark, [(1, [2 ** 40, 0])]), [[0, 0]])


def embeddings(spark, work):
    """Two rows are copies, and the last ones hold what no operator can use."""
    random = np.random.default_rng(3)
    x = random.normal(size=(60, 64)).astype(np.float32).tolist()
    x[7] = x[3]
    bad = [None, [None] + x[0][1:], [float("nan")] + x[0][1:], [float("inf")] + x[0][1:]]
    spark.createDataFrame(list(enumerate(x + bad)), "vec_id bigint, embedding array<float>").write.parquet(f"{work}/embeddings.parquet")
    return np.array(x)


def test_embedding_queries(spark, work):
    x = embeddings(spark, work)
    rows = whitened_embeddings(spark, work).collect()
    assert len(rows) == 60 * 16 and {r.n for r in rows} == {59}
    whole = np.floor(x * 1024).astype(int)
    first = sorted(range(60), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    nearest, distance, centroids = clustered(whole, whole[first], 10)
    found = {r.vec_id: r for r in clustered_embeddings(spark, work).collect()}
    assert found.keys() == set(range(60))
    for i, r in found.items():
        digest = hashlib.sha256(",".join(map(str, centroids[nearest[i]])).encode()).hexdigest()
        assert (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) == (
            nearest[i], distance[i], distance[nearest == nearest[i]].sum(), distance.sum(), digest)


def test_embedding_queries_on_empty_tables(spark, work):
    spark.createDataFrame([], "vec_id bigint, embedding array<float>").write.parquet(f"{work}/embeddings.parquet")
    assert whitened_embeddings(spark, work).collect() == [] and clustered_embeddings(spark, work).collect() == []
