"""Clustering and evaluation against brute-force NumPy versions on small
generated point sets, plus invariants between the k-medoid variants."""

import hashlib

import numpy as np
import pytest
from vecflow.operators import evaluate as ev
from vecflow.operators.kmeans import lloyd
from vecflow.operators.vectors import distances


def _points(spark, X, labels=None):
    rows = [(i, [float(v) for v in x], None if labels is None else labels[i]) for i, x in enumerate(X)]
    return spark.createDataFrame(rows, "key bigint, vec array<double>, label string")


def _blobs(n=120, dim=4, k=3, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 5, (k, dim))
    lab = rng.integers(0, k, n)
    return centres[lab] + rng.normal(0, 1, (n, dim)), lab


def test_distances_metrics():
    rng = np.random.default_rng(0)
    X, C = rng.normal(size=(7, 5)), rng.normal(size=(3, 5))
    for metric, ref in [("euclidean", lambda a, b: np.sqrt(((a - b) ** 2).sum())),
                        ("sqeuclidean", lambda a, b: ((a - b) ** 2).sum()),
                        ("manhattan", lambda a, b: np.abs(a - b).sum()),
                        ("cosine", lambda a, b: 1 - a @ b / np.linalg.norm(a) / np.linalg.norm(b))]:
        D = distances(X, C, metric)
        assert np.allclose(D, [[ref(a, b) for b in C] for a in X])


def test_lloyd_matches_numpy(spark):
    X, _ = _blobs()
    start = X[:3].copy()
    out, C = lloyd(_points(spark, X), "key", start, 10)
    ref = start.copy()
    for _ in range(10):
        lab = np.argmin(((X[:, None] - ref[None]) ** 2).sum(2), axis=1)
        new = np.array([X[lab == j].mean(0) if (lab == j).any() else ref[j] for j in range(3)])
        if np.array_equal(new, ref):
            break
        ref = new
    lab = np.argmin(((X[:, None] - ref[None]) ** 2).sum(2), axis=1)
    got = {r["key"]: r["cluster"] for r in out.collect()}
    assert [got[i] for i in range(len(X))] == lab.tolist()
    assert np.allclose(C, ref)


def test_weighted_lloyd_counts_weights(spark):
    X = np.array([[0.0], [1.0], [10.0], [11.0]])
    df = spark.createDataFrame([(i, [float(x[0])], w) for i, (x, w) in enumerate(zip(X, [1.0, 3.0, 1.0, 1.0]))],
                               "key bigint, vec array<double>, weight double")
    _, C = lloyd(df, "key", np.array([[0.0], [10.0]]), 5, weight="weight")
    assert np.allclose(C, [[0.75], [10.5]])


def _dbscan_numpy(X, eps, min_pts, sampled=None):
    D = distances(X, X)
    nb = D <= eps
    counts = nb.sum(axis=1)
    core = counts >= min_pts if sampled is None else (counts >= min_pts) & sampled
    n = len(X)
    comp = {}
    for s in np.nonzero(core)[0]:
        if s in comp:
            continue
        stack, seen = [s], {s}
        while stack:
            v = stack.pop()
            for u in np.nonzero(nb[v] & core)[0]:
                if u not in seen:
                    seen.add(u)
                    stack.append(u)
        m = min(seen)
        for v in seen:
            comp[v] = m
    out = []
    for i in range(n):
        if i in comp:
            out.append(comp[i])
            continue
        cands = [(D[i, c], c) for c in np.nonzero(core)[0] if nb[i, c] and c != i]
        out.append(comp[min(cands)[1]] if cands else -1)
    return out


def _hot_spot_points(seed):
    """Blobs plus a third of the rows stacked on one location and a tight
    cluster beside it, so that one grid cell is far fuller than the rest."""
    X, _ = _blobs(120, 3, 3, seed=seed)
    rng = np.random.default_rng(seed)
    hot = np.repeat(X[:1], 70, axis=0)
    tight = X[1] + rng.normal(scale=0.05, size=(25, 3))
    return np.vstack([X, hot, tight])


def test_silhouette_brute_force(spark):
    X, lab = _blobs(70, 3, 3, seed=12)
    labels = [str(x) for x in lab]
    got = ev.silhouette(_points(spark, X, labels), "key", None).first()["silhouette"]
    D = distances(X, X)
    s = []
    for i in range(len(X)):
        same = [j for j in range(len(X)) if labels[j] == labels[i] and j != i]
        if not same:
            s.append(0.0)
            continue
        a = D[i, same].mean()
        b = min(D[i, [j for j in range(len(X)) if labels[j] == g]].mean() for g in set(labels) if g != labels[i])
        s.append((b - a) / max(a, b))
    assert got == pytest.approx(np.mean(s))


def test_silhouette_sample_ignores_partitioning(spark):
    X, lab = _blobs(300, 3, 3, seed=13)
    pts = _points(spark, X, [str(x) for x in lab])
    a = ev.silhouette(pts.repartition(1), "key", 50, 42).first()[0]
    b = ev.silhouette(pts.repartition(7), "key", 50, 42).first()[0]
    assert a == pytest.approx(b, abs=1e-12)


def test_metric_selection(spark):
    X, lab = _blobs(30, 2, 2, seed=14)
    pts = _points(spark, X, [str(x) if i % 5 else None for i, x in enumerate(lab)])
    assert ev.evaluate(pts, "key", []).count() == 0
    metrics = {r["metric"] for r in ev.evaluate(pts, "key").collect()}
    assert metrics == {"silhouette", "nClusters", "clusterSizes", "noiseFraction"}
    noise = ev.noise_fraction(pts).first()[0]
    assert noise == pytest.approx(6 / 30)


def test_pairwise_distances_blocked_equals_broadcast(spark):
    from vecflow.plans.cluster_queries import pairwise_distances
    X, _ = _blobs(40, 3, 2, seed=23)
    pts = _points(spark, X)
    small = {(r["i"], r["j"]): r["distance"] for r in pairwise_distances(pts, "key").collect()}
    blocked = {(r["i"], r["j"]): r["distance"] for r in pairwise_distances(pts, "key", max_rows=10).collect()}
    D = distances(X, X)
    assert set(small) == set(blocked) == {(i, j) for i in range(len(X)) for j in range(len(X)) if i != j}
    assert all(abs(blocked[p] - small[p]) < 1e-9 and abs(small[p] - D[p]) < 1e-9 for p in small)


def test_label_scores_of_a_small_case_by_hand(spark):
    # centres (1, 0) and (10, 1), each point 1 away from its centre; their mean is (5.5, 0.5)
    rows = [(0, [0.0, 0.0], "a"), (1, [2.0, 0.0], "a"), (2, [10.0, 0.0], "b"), (3, [10.0, 2.0], "b"), (4, [99.0, 99.0], None)]
    pts = spark.createDataFrame(rows, "key long, vec array<double>, label string")
    assert ev.davies_bouldin_value(pts) == pytest.approx(2 / 82 ** 0.5)
    assert ev.calinski_harabasz_value(pts) == pytest.approx((4 * 82 / 4) / (4 / 2))
    for few in (pts.where("label = 'a'"), pts.limit(0)):
        assert ev.davies_bouldin_value(few) is None and ev.calinski_harabasz_value(few) is None
    assert ev.calinski_harabasz_value(pts.where("key in (0, 2)")) is None


def test_label_scores_of_very_many_labels(spark):
    # pairs at 3k and 3k + 1: every label's mean distance is 0.5, and its neighbour is 3 away
    k = 20_001
    pts = spark.range(2 * k).selectExpr("id as key", "array(cast(3 * (id div 2) + id % 2 as double)) as vec", "id div 2 as label")
    assert ev.davies_bouldin_value(pts) == pytest.approx(1 / 3)
    assert ev.calinski_harabasz_value(pts) == pytest.approx((2 * 9 * k * (k * k - 1) / 12 / (k - 1)) / (0.5 * k / k))


def test_evaluation_sample_is_the_smallest_hashes(spark):
    pts = spark.range(3000).selectExpr("id % 2900 as key", "if(id % 7 = 0, null, 'x') as label")
    keys = [r.key for r in pts.where("label is not null").collect()]
    order = sorted(keys, key=lambda k: hashlib.md5(f"{k}:5".encode()).hexdigest())
    for size in (1, 40, 2000, 9999):
        assert sorted(r.key for r in ev.evaluation_sample(pts, "key", size, 5).collect()) == sorted(order[:size])
    copies = spark.range(500).selectExpr("1L as key", "'x' as label")
    assert ev.evaluation_sample(copies, "key", 10, 5).count() == 10
