"""Whitening of embeddings by their leading principal components, found by spectrum slicing.

The entries are put on an integer grid first, so that means and deviations are exact and
copies of a vector count once. Partitions add up their share of the covariance; only that
matrix, whose size depends on the length of the vectors alone, reaches Spark's driver.

There the spectrum is sliced: an LDL' factorisation of the covariance minus a shift has as
many positive pivots as there are eigenvalues above the shift (Sylvester's law of inertia).
Halving intervals by these counts isolates each eigenvalue with its number, and Rayleigh
quotient iteration, which converges cubically, finds it there. A result outside of its
interval is refused and the interval halved again, so none is skipped or taken twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.session import run_dir

COMPONENTS = 16
#: Grid lines for each unit of an entry, and the number of the line at 0.
GRID, ORIGIN = 64, 1_000_000
#: Larger entries count as not finite; their grid numbers would overflow when summed.
LARGEST = 2 ** 30
_PIVOT = (1 + 17 ** 0.5) / 8


class Whitening(NamedTuple):
    """``vectors`` has one column for each component; ``n`` grid vectors sum up to ``sums``."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    #: The distinct vectors.
    fitted_on: DataFrame | None = None


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of LDL' (Bunch and Kaufman 1977)."""
    a = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(a) > 1:
        r = 1 + int(np.abs(a[1:, 0]).argmax())
        beside = abs(a[r, 0])
        further = np.abs(np.delete(a[r], r)).max()
        if abs(a[0, 0]) >= _PIVOT * beside or abs(a[0, 0]) * further >= _PIVOT * beside ** 2:
            rows, n = [], 1
        elif abs(a[r, r]) >= _PIVOT * further:
            rows, n = [0, r], 1
        else:
            rows, n = [1, r], 2
        if rows:
            a[rows] = a[rows[::-1]]
            a[:, rows] = a[:, rows[::-1]]
        pivot, cross = a[:n, :n], a[n:, :n]
        # a pivot of two rows has one eigenvalue of each sign
        positive += 1 if n == 2 else int(pivot[0, 0] > 0)
        a = a[n:, n:] - cross @ np.linalg.solve(pivot, cross.T) if pivot.any() else a[n:, n:]
    return positive + int(len(a) and a[0, 0] > 0)


def _solve(matrix: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """One step of inverse iteration; a shift that is an eigenvalue to the last bit moves by a few bits."""
    shifts = (shift, shift + len(matrix) * np.spacing(np.trace(matrix)))
    for s in shifts:
        try:
            out = np.linalg.solve(matrix - s * np.eye(len(matrix)), right)
            if np.isfinite(out).all():
                return out
        except np.linalg.LinAlgError:
            pass
    return right


def _inverse_iteration(matrix: np.ndarray, shift: float, found: np.ndarray, count: int, steps: int) -> np.ndarray:
    """Orthonormal columns, also to those found, near the eigenvectors next to ``shift``."""
    block = np.random.default_rng(len(matrix)).standard_normal((len(matrix), count))
    for _ in range(steps):
        block = _solve(matrix, shift, block)
        for _ in range(2):
            block = np.linalg.qr(block - found @ (found.T @ block))[0]
    return block


def _rayleigh(matrix: np.ndarray, start: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``start`` and its unit vector, by Rayleigh quotient iteration."""
    v = _inverse_iteration(matrix, start, found, 1, 3)[:, 0]
    least, best = np.inf, (start, v)
    while True:
        value = float(v @ matrix @ v)
        off = float(np.linalg.norm(matrix @ v - value * v))
        if off >= least:
            return best
        least, best = off, (value, v)
        v = _solve(matrix, value, v)
        v /= np.linalg.norm(v)
        v -= found @ (found.T @ v)
        v /= np.linalg.norm(v)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``count`` largest eigenvalues above 0 of a covariance, falling, and their unit vectors as columns.

    Eigenvalues that no shift can tell apart get an orthonormal basis of their common space."""
    trace = float(np.trace(matrix))
    least = trace * len(matrix) * 4 * np.finfo(float).eps
    counted: dict[float, int] = {}

    def above(shift: float) -> int:
        return counted[shift] if shift in counted else counted.setdefault(shift, eigenvalues_above(matrix, shift))

    count = min(count, above(least)) if trace > 0 else 0
    found, values = np.zeros((len(matrix), 0)), []
    while len(values) < count:
        # the next eigenvalue lies in (low, high]
        low, high = least, trace * 1.01
        while True:
            middle, new = (low + high) / 2, above(low) - len(values)
            if high - low <= least:
                vectors = _inverse_iteration(matrix, middle, found, new, 4)
                rates = [float(v @ matrix @ v) for v in vectors.T]
                break
            if new == 1 and above(high) == len(values):
                rate, vector = _rayleigh(matrix, middle, found)
                if low < rate <= high:
                    vectors, rates = vector[:, None], [rate]
                    break
            low, high = (middle, high) if above(middle) > len(values) else (low, middle)
        # the sign is free: the largest entry is positive
        vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
        found = np.concatenate([found, vectors], axis=1)
        values += rates
    return np.array(values[:count]), found[:, :count]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _add_up(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``of`` over blocks of all vectors: each partition adds up its own, then Spark those of all."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_matrix(batch)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "total"])

    return vectors.mapInArrow(add, f"at long, total {kind}").groupBy("at").agg(F.sum("total").alias("total")).toPandas().sort_values("at")["total"].to_numpy()


def on_grid(vectors: DataFrame) -> DataFrame:
    """vec_id and x, the grid numbers of the vector, of every row whose entries are all finite."""
    entry = F.col("embedding").cast("array<double>")
    usable = F.forall(entry, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(usable) \
        .select("vec_id", F.transform(entry, lambda c: F.floor(c * GRID) + ORIGIN).alias("x"))


def fit(x: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct vectors of ``x``, which all have one length; None if there are none."""
    target = run_dir(x.sparkSession, "whitening")
    x.select("x").distinct().write.parquet(target)
    distinct = x.sparkSession.read.parquet(target)
    n = distinct.count()
    if not n:
        return None
    sums = _add_up(distinct, lambda v: v.sum(axis=0), "long")

    def products(v: np.ndarray) -> np.ndarray:
        centred = (n * v - sums) / n
        return centred.T @ centred

    covariance = _add_up(distinct, products).reshape(len(sums), -1) / n
    values, vectors = leading_eigenpairs((covariance + covariance.T) / 2, components)
    return Whitening(n, sums, values, vectors, values / max(np.trace(covariance), 1e-300), distinct)


def _white(x: np.ndarray, by: Whitening) -> np.ndarray:
    return (by.n * x - by.sums) / by.n @ by.vectors / np.sqrt(by.values)


def identity_error(by: Whitening) -> float:
    """How far the covariance of the whitened vectors that ``by`` was fitted on is from the identity, at most in any entry."""
    k = len(by.values)
    if not k:
        return 0.0
    means_and_products = _add_up(by.fitted_on, partial(_moments, by=by._replace(fitted_on=None))) / by.n
    means, products = means_and_products[:k], means_and_products[k:].reshape(k, k)
    return float(np.abs(products - np.outer(means, means) - np.eye(k)).max())


def _moments(x: np.ndarray, by: Whitening) -> np.ndarray:
    white = _white(x, by)
    return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])


def _apply(batches: Iterator[pa.RecordBatch], by: Whitening, error: float) -> Iterator[pa.RecordBatch]:
    k = len(by.values)
    for batch in batches:
        if batch.num_rows and k:
            x = _matrix(batch)
            off = by.n * x - by.sums
            fits = (off.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * 0.999
            m = len(x)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(m), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                pa.array(np.full(m * k, by.n)), pa.array(np.repeat((off * off).sum(axis=1), k), mask=np.repeat(~fits, k)), pa.array(_white(x, by).ravel()),
                pa.array(np.tile(by.explained, m)), pa.array(np.full(m * k, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector, one row for each of the leading components.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Rows whose vector is null,
    empty or holds an entry that is null or not finite have no result. Vectors have one length:
    that of most rows, the longer one in a tie; others have no result either. Copies of a vector count
    once in the fit, but every row has its result, also where ids repeat or are null.

    Returns vec_id, component (from 1, by falling variance), n (vectors fitted on), deviation
    (squared distance from the mean, times n * n, in grid units; null beyond a long), whitened, explained (share of the variance)
    and identity_error, the same in every row. Only components with any variance are
    returned, so a table of one distinct vector has no rows, like an empty one."""
    rows = on_grid(vectors)
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).take(1)
    rows = rows.where(F.size("x") == (lengths[0]["length"] if lengths else 0))
    by = fit(rows, components)
    schema = f"vec_id {dict(rows.dtypes)['vec_id']}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if by is None:
        return rows.sparkSession.createDataFrame([], schema)
    return rows.mapInArrow(partial(_apply, by=by._replace(fitted_on=None), error=identity_error(by)), schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along the 16 leading components."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
