"""Vector building blocks: distances, nearest centres and weighted centroids.

Points are DataFrames with a key column and an ``array<double>`` vector.
Everything that compares many points with a few (centres, medoid
candidates, an evaluation sample) streams the points through
``mapInPandas`` and holds the few as one broadcast NumPy matrix whose row
count is checked before it is collected. Each task then emits per-batch
partial results (one row per centre or per point), never the pairs, so the
shuffle carries aggregates only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.functions.columns import col, to_double_array

# Largest number of vectors that may be gathered into one broadcast block.
MAX_BLOCK_ROWS = 20_000
# Working-set size (doubles) of one chunk of the difference tensor.
_CHUNK_DOUBLES = 4_000_000
# The same for sums that are added up position by position.
_CACHED_DOUBLES = 32_768
# From so many dimensions on, squared distances come from a matrix product, except where
# they are below this share of the squared lengths, which would leave them few exact digits.
_PRODUCT_DIM, _NEARBY = 16, 1e-3

METRICS = ("euclidean", "sqeuclidean", "cosine", "manhattan")


def points(df: DataFrame, key: str, vec: str, *extra: str) -> DataFrame:
    """(key, vec as array<double>, extra columns...)."""
    return df.select(col(key), to_double_array(col(vec)).alias("vec"), *[col(e) for e in extra])


def stack(values: pd.Series, dim: int | None = None) -> np.ndarray:
    """A pandas column of equal-length arrays as one float64 matrix."""
    if len(values) == 0:
        return np.empty((0, dim or 0), dtype=np.float64)
    rows = values.tolist()
    if len(set(map(len, rows))) > 1:
        raise ValueError("vectors differ in length")
    return np.concatenate(rows).astype(np.float64, copy=False).reshape(len(rows), -1)


def _squared(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances by a matrix product; those of nearby points from element differences."""
    out = X @ (-2.0 * C.T)
    own, other = np.einsum("ij,ij->i", X, X), np.einsum("ij,ij->i", C, C)
    out += own[:, None]
    out += other
    if out.min() >= _NEARBY * (own.max() + other.max()):
        return out
    i, j = np.nonzero(~(out >= _NEARBY * (own[:, None] + other)))
    step = max(1, _CHUNK_DOUBLES // X.shape[1])
    for at in range(0, len(i), step):
        diff = X[i[at:at + step]] - C[j[at:at + step]]
        out[i[at:at + step], j[at:at + step]] = np.einsum("ij,ij->i", diff, diff)
    return out


def distances(X: np.ndarray, C: np.ndarray, metric: str = "euclidean") -> np.ndarray:
    """All distances between rows of X and rows of C (|X| x |C|), in chunks.
    Nearby points keep full precision."""
    n, m = X.shape[0], C.shape[0]
    out = np.empty((n, m), dtype=np.float64)
    if n == 0 or m == 0:
        return out
    if metric == "cosine":
        dot = X @ C.T
        nx = np.sqrt(np.einsum("ij,ij->i", X, X))
        nc = np.sqrt(np.einsum("ij,ij->i", C, C))
        with np.errstate(divide="ignore", invalid="ignore"):
            return 1.0 - dot / np.outer(nx, nc)
    if metric == "manhattan":
        # position by position, for so many points at a time that they stay in a core's cache
        step = max(1, _CACHED_DOUBLES // m)
        for i in range(0, n, step):
            total = np.zeros((m, len(X[i:i + step])))
            for x, c in zip(np.ascontiguousarray(X[i:i + step].T), C.T):
                apart = x - c[:, None]
                total += np.abs(apart, out=apart)
            out[i:i + step] = total.T
        return out
    product = X.shape[1] >= _PRODUCT_DIM
    step = max(1, _CHUNK_DOUBLES // max(1, m * (1 if product else X.shape[1])))
    for i in range(0, n, step):
        if product:
            out[i:i + step] = _squared(X[i:i + step], C)
            continue
        diff = X[i:i + step, None, :] - C[None, :, :]
        out[i:i + step] = np.einsum("ijk,ijk->ij", diff, diff)
    if metric == "euclidean":
        np.sqrt(out, out=out)
    elif metric != "sqeuclidean":
        raise ValueError(f"unknown distance metric: {metric}")
    return out


def collect_block(df: DataFrame, key: str, vec: str = "vec", max_rows: int = MAX_BLOCK_ROWS,
                  order: Sequence[str] | None = None) -> tuple[list, np.ndarray]:
    """Gather a bounded set of vectors to the driver (keys, matrix).

    Refuses when the set holds more than ``max_rows`` rows, so nothing that
    grows with the data is ever gathered."""
    q = df.select(key, vec)
    if order:
        q = q.orderBy(*order)
    rows = q.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"block of more than {max_rows} vectors refused")
    keys = [r[0] for r in rows]
    mat = np.array([np.asarray(r[1], dtype=np.float64) for r in rows]) if rows else np.empty((0, 0))
    return keys, mat


def broadcast(spark: SparkSession, value):
    return spark.sparkContext.broadcast(value)


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``."""
    def run(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            if len(pdf):
                yield fn(pdf)
    return df.mapInPandas(run, schema)


def nearest_two(pts: DataFrame, key: str, centre_ids: Sequence[int], C: np.ndarray,
                metric: str = "euclidean", keep: Sequence[str] = ()) -> DataFrame:
    """Nearest and second-nearest centre of every point.

    Output: key, keep..., center (id of the nearest; ties to the smaller id),
    d_nearest, d_second (equal to d_nearest when only one centre exists)."""
    spark = pts.sparkSession
    ids = np.asarray(centre_ids, dtype=np.int64)
    order = np.argsort(ids, kind="stable")
    bc = broadcast(spark, (ids[order], C[order]))
    key_type = dict(pts.dtypes)[key]
    keep_types = ", ".join(f"{k} {dict(pts.dtypes)[k]}" for k in keep)
    schema = f"{key} {key_type}, " + (keep_types + ", " if keep else "") + \
        "center bigint, d_nearest double, d_second double"

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        cid, cm = bc.value
        D = distances(stack(pdf["vec"], cm.shape[1]), cm, metric)
        first = np.argmin(D, axis=1)
        d1 = D[np.arange(len(D)), first]
        if D.shape[1] > 1:
            D2 = D.copy()
            D2[np.arange(len(D)), first] = np.inf
            d2 = D2.min(axis=1)
        else:
            d2 = d1
        out = {key: pdf[key]}
        for k in keep:
            out[k] = pdf[k]
        out.update(center=cid[first], d_nearest=d1, d_second=d2)
        return pd.DataFrame(out)

    return map_batches(pts.select(key, "vec", *(k for k in keep if k != "vec")), fn, schema)


def weighted_sums(pts: DataFrame, group: str, weight: str | None = None, group_type: str | None = None) -> DataFrame:
    """Per-group weighted vector sums, pre-aggregated inside each batch.

    Output long rows (group, pos, wsum, w) already summed over the whole
    table: one row per group and position."""
    gtype = group_type or dict(pts.dtypes)[group]
    cols = [group, "vec"] + ([weight] if weight else [])

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        X = stack(pdf["vec"])
        w = pdf[weight].to_numpy(dtype=np.float64) if weight else np.ones(len(pdf))
        frames = []
        for g, idx in pdf.groupby(group, sort=False, dropna=False).indices.items():
            s = (X[idx] * w[idx, None]).sum(axis=0)
            frames.append(pd.DataFrame({group: [g] * X.shape[1], "pos": np.arange(X.shape[1], dtype=np.int32),
                                        "wsum": s, "w": np.full(X.shape[1], w[idx].sum())}))
        return pd.concat(frames, ignore_index=True)

    part = map_batches(pts.select(*cols), fn, f"{group} {gtype}, pos int, wsum double, w double")
    return part.groupBy(group, "pos").agg(F.sum("wsum").alias("wsum"), F.sum("w").alias("w"))
