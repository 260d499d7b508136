"""k-means: Lloyd rounds from given start centres (optionally weighted), and
the library estimators (k-means with a k-means|| start, bisecting k-means).

One Lloyd round is one pass over the cached points: each task assigns its
rows to the nearest centre and emits only per-centre weighted sums (k x dim
numbers); the driver receives the k new centres. Nothing of size n moves.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecflow.operators.vectors import broadcast, collect_block, distances, map_batches, nearest_two, stack


def _round_sums(pts: DataFrame, C: np.ndarray, weight: str | None, fits: Sequence[slice] = (slice(None),)) -> tuple[np.ndarray, np.ndarray]:
    """Weighted sums and weights per nearest centre after one assignment. ``fits`` are the rows of C that
    belong together: every point joins one centre of each."""
    spark = pts.sparkSession
    bc = broadcast(spark, C)
    k, dim = C.shape
    cols = ["vec"] + ([weight] if weight else [])

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        cm = bc.value
        X = stack(pdf["vec"], cm.shape[1])
        w = pdf[weight].to_numpy(dtype=np.float64) if weight else np.ones(len(pdf))
        apart = distances(X, cm, "sqeuclidean")
        share = np.zeros_like(apart)
        for fit in fits:
            share[np.arange(len(X)), (fit.start or 0) + np.argmin(apart[:, fit], axis=1)] = w
        sums, wsum = share.T @ X, share.sum(axis=0)
        used = np.nonzero(wsum > 0)[0]
        return pd.DataFrame({"cluster": used.astype(np.int32), "w": wsum[used],
                             "s": [sums[j] for j in used]})

    part = map_batches(pts.select(*cols), fn, "cluster int, w double, s array<double>")
    # one vector aggregate per cluster (k rows out), partial sums combined map-side
    agg = part.groupBy("cluster").agg(F.sum("w").alias("w"), Summarizer.sum(array_to_vector("s")).alias("s"))
    rows = agg.collect()
    S = np.zeros((k, dim))
    W = np.zeros(k)
    for r in rows:
        S[r["cluster"]] = r["s"].toArray()
        W[r["cluster"]] = r["w"]
    return S, W


def unit(vec: Column) -> Column:
    """A vector divided by its Euclidean length."""
    length = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda total, x: total + x * x))
    return F.transform(vec, lambda x: x / length)


def first_vectors(pts: DataFrame, key: str, k: int) -> np.ndarray:
    """Vectors of the k smallest distinct keys, smallest first.

    Each batch passes on its own k at most, so the table is not shuffled to find repeated keys. Only the
    vectors of the keys found are read."""
    def least(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.drop_duplicates(key).sort_values(key).head(k)

    keys = map_batches(pts.select(key).where(F.col(key).isNotNull()), least, f"{key} {dict(pts.dtypes)[key]}").distinct().orderBy(key).limit(k)
    few = pts.select(key, "vec").where(F.col(key).isin([row[0] for row in keys.collect()])).dropDuplicates([key])
    return collect_block(few, key, max_rows=k, order=[key])[1]


def lloyd(pts: DataFrame, key: str, start: np.ndarray, rounds: int, weight: str | None = None,
          metric: str = "euclidean") -> tuple[DataFrame, np.ndarray]:
    """Lloyd k-means from fixed start centres (ids 0..k-1 in row order).

    A round assigns every point to its nearest centre (ties to the smaller
    id) and moves each centre to the weighted mean of its points; a centre
    without points stays. Stops early when the centres no longer move, which
    gives the same result as running all rounds. Returns the final
    assignment (key, cluster, d2 = squared distance) and the centres.

    With the metric ``cosine`` only directions count (spherical k-means): points and centres
    are taken at length 1, where d2 is 2 - 2 * cosine similarity. Points must not be all 0, and
    a centre whose points add up to 0 stays. Manhattan distance needs medians instead of means:
    see :func:`vecflow.operators.medians.kmedians`.
    """
    if metric not in ("euclidean", "cosine"):
        raise ValueError(f"Lloyd k-means is not defined for the {metric} distance")
    vec = unit(F.col("vec")).alias("vec") if metric == "cosine" else F.col("vec")
    cached = pts.select(key, vec, *([weight] if weight else [])).persist(StorageLevel.MEMORY_AND_DISK)
    C = np.array(start, dtype=np.float64)
    if metric == "cosine" and len(C):
        C /= np.linalg.norm(C, axis=1, keepdims=True)
    try:
        for _ in range(rounds):
            S, W = _round_sums(cached, C, weight)
            new = C.copy()
            if metric == "cosine":
                W = np.linalg.norm(S, axis=1)
            nz = W > 0
            new[nz] = S[nz] / W[nz, None]
            if np.array_equal(new, C):
                break
            C = new
        final = nearest_two(cached, key, list(range(C.shape[0])), C, "sqeuclidean")
        out = final.select(key, F.col("center").cast("int").alias("cluster"), F.col("d_nearest").alias("d2"))
        return out, C
    finally:
        cached.unpersist(blocking=False)


def farthest_first(pts: DataFrame, key: str, k: int) -> np.ndarray:
    """Start centres far from each other: the vector of the smallest key, then again and again the one
    farthest from its nearest centre so far (ties to the smaller key). At most as many as there are points."""
    centres = first_vectors(pts, key, 1)
    for _ in range(1, min(k, pts.limit(k).count())):
        def farthest(rows: pd.DataFrame, centres: np.ndarray = centres) -> pd.DataFrame:
            return rows.assign(gap=distances(stack(rows["vec"]), centres, "sqeuclidean").min(axis=1)).sort_values(["gap", key], ascending=[False, True]).head(1)

        far = map_batches(pts.select(key, "vec"), farthest, f"{key} {dict(pts.dtypes)[key]}, vec array<double>, gap double")
        centres = np.vstack([centres, far.orderBy(F.desc("gap"), key).first()["vec"]])
    return centres


def lloyd_together(pts: DataFrame, starts: Sequence[np.ndarray], rounds: int) -> list[np.ndarray]:
    """Centres of several Lloyd fits over the same points. A round of all fits is one pass over the points."""
    ends = np.cumsum([len(start) for start in starts])
    fits = [slice(end - len(start), end) for end, start in zip(ends.tolist(), starts)]
    C = np.concatenate(starts).astype(np.float64)
    for _ in range(rounds):
        S, W = _round_sums(pts, C, None, fits)
        new = np.where(W[:, None] > 0, S / np.maximum(W, 1)[:, None], C)
        if np.array_equal(new, C):
            break
        C = new
    return [C[fit] for fit in fits]


def _ml_input(pts: DataFrame, key: str, weight: str | None) -> DataFrame:
    cols = [F.col(key), array_to_vector(F.col("vec")).alias("features")]
    if weight:
        cols.append(F.col(weight).cast("double").alias(weight))
    return pts.select(*cols)


def kmeans_ml(pts: DataFrame, key: str, k: int, max_iter: int = 20, seed: int = 42,
              weight: str | None = None) -> tuple[DataFrame, np.ndarray]:
    """k-means with a k-means|| start (Spark ML). Returns (key, cluster) and centres."""
    est = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster",
                 initMode="k-means||")
    if weight:
        est = est.setWeightCol(weight)
    data = _ml_input(pts, key, weight)
    model = est.fit(data)
    out = model.transform(data).select(key, F.col("cluster").cast("int").alias("cluster"))
    return out, np.array([c.tolist() for c in model.clusterCenters()])


def bisecting_kmeans_ml(pts: DataFrame, key: str, k: int, max_iter: int = 20, seed: int = 42,
                        weight: str | None = None) -> tuple[DataFrame, np.ndarray]:
    """Bisecting k-means (Spark ML): repeated two-way splits until k clusters."""
    est = BisectingKMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster")
    if weight:
        est = est.setWeightCol(weight)
    data = _ml_input(pts, key, weight)
    model = est.fit(data)
    out = model.transform(data).select(key, F.col("cluster").cast("int").alias("cluster"))
    return out, np.array([c.tolist() for c in model.clusterCenters()])


def assign(pts: DataFrame, key: str, C: np.ndarray, ids: Sequence[int] | None = None) -> DataFrame:
    """Every point with its nearest centre (key, cluster, distance)."""
    ids = list(range(C.shape[0])) if ids is None else list(ids)
    return nearest_two(pts, key, ids, C).select(key, F.col("center").cast("int").alias("cluster"),
                                                 F.col("d_nearest").alias("distance"))

