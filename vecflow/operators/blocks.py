"""Blocked all-pairs work without a cross join.

Some measures compare every point with every candidate (PAM's swap costs,
the medoid of a cluster). Points and candidates are hashed into blocks of
at most ``block_rows`` rows; each point block is sent to every candidate
block and vice versa, so each (point block, candidate block) pair meets in
one cogroup of bounded size. The function run on a group returns partial
sums only; the caller sums them over the point blocks. Within-group
variants block each group separately, so a group holding a large share of
all rows is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecflow.operators.vectors import distances
from vecflow.session import run_dir

DEFAULT_BLOCK_ROWS = 512
#: Points of a packed block at most, and of a partition of blocks, about.
PACKED_ROWS, PARTITION_ROWS = 2048, 16_384
#: Points of a block that are compared with another block at a time.
_STEP = 128

#: What a score needs to know of each point, from the vectors of a block: arrays with a row per point.
State = Callable[[np.ndarray], tuple[np.ndarray, ...]]
#: Some sums for every candidate, from the state and weights of points and their distances (points x candidates).
Score = Callable[[tuple[np.ndarray, ...], np.ndarray, np.ndarray], np.ndarray]


def _n_blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def cross_blocks(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                 fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str,
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Run ``fn(left_block, right_block)`` on every pair of blocks."""
    nl = _n_blocks(left.count(), block_rows)
    nr = _n_blocks(right.count(), block_rows)
    lb = F.pmod(F.xxhash64(F.col(left_key)), F.lit(nl)).cast("int")
    rb = F.pmod(F.xxhash64(F.col(right_key)), F.lit(nr)).cast("int")
    L = left.withColumn("_lb", lb).withColumn("_rb", F.explode(F.sequence(F.lit(0), F.lit(nr - 1))))
    R = right.withColumn("_rb", rb).withColumn("_lb", F.explode(F.sequence(F.lit(0), F.lit(nl - 1))))
    return _cogroup(L, R, ["_lb", "_rb"], fn, schema)


def _guard(fn, schema: str):
    def run(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        if len(lp) == 0 or len(rp) == 0:
            return pd.DataFrame({c.split()[0]: [] for c in schema.split(",")})
        return fn(lp, rp)
    return run


def _cogroup(L: DataFrame, R: DataFrame, keys: list[str], fn, schema: str) -> DataFrame:
    return L.groupBy(*keys).cogroup(R.groupBy(*keys)).applyInPandas(_guard(fn, schema), schema)


def pack(pts: DataFrame, key: str, group: str | None = None, block_rows: int = PACKED_ROWS) -> DataFrame:
    """Points (key, vec and weight, if there is one) packed into blocks of one group each, written to the shared folder.

    Coordinates take four bytes (``width``) if that keeps every digit of all of them, as of embeddings stored as floats; otherwise eight."""
    rows = pts.select(F.col(key).cast("long").alias("id"), (F.col(group) if group else F.lit(0)).alias("grp"), "vec",
                      (F.col("weight").cast("double") if "weight" in pts.columns else F.lit(1.0)).alias("weight"))
    kind = dict(rows.dtypes)["grp"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, weight = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "weight"))
            x = batch.column("vec").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            groups = batch.column("grp").dictionary_encode()
            number = groups.indices.to_numpy(zero_copy_only=False)
            order = np.argsort(number, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(number[order])) + 1):
                for at in range(0, len(part), block_rows):
                    rows = part[at:at + block_rows]
                    yield pa.RecordBatch.from_arrays([pa.array([block]), batch.column("grp").take(pa.array(rows[:1])), *(pa.array([c[rows].tobytes()], pa.binary()) for c in (ids, weight, x)),
                                                      pa.array([x.itemsize], pa.int32())], names=["block", "grp", "ids", "weight", "x", "width"])
                    block += 1

    # every partition meets every other, so a few keep all cores busy
    n, short = rows.agg(F.count("*"), F.bool_and(F.forall("vec", lambda v: v == v.cast("float").cast("double")))).first()
    busy = math.ceil(math.sqrt(8 * rows.sparkSession.sparkContext.defaultParallelism))
    parts = max(1, math.ceil(n / PARTITION_ROWS), min(busy, math.ceil(n / 512)))
    target = run_dir(pts.sparkSession, "blocks")
    rows = rows.where("grp is not null").withColumn("vec", F.col("vec").cast("array<float>" if short else "array<double>"))
    rows.repartition(parts, "id").mapInArrow(packed, f"block long, grp {kind}, ids binary, weight binary, x binary, width int").write.parquet(target)
    return pts.sparkSession.read.parquet(target)


def pair_sums(points: DataFrame, candidates: DataFrame | None, state: State, score: Score, names: list[str]) -> DataFrame:
    """grp, candidate and the sums ``names`` of every candidate over all points of its group, of packed ``points`` and ``candidates``.

    Without ``candidates`` every point is one; each distance is then computed once for both of its ends."""
    both = candidates is None
    left, right = (side.select(*(F.col(c).alias(f"{c}_{end}") for c in ("block", "grp", "ids", "weight", "x", "width")))
                   for side, end in ((points, "a"), (points if both else candidates, "b")))
    met = F.col("grp_a") == F.col("grp_b")
    pairs = left.hint("shuffle_replicate_nl").join(right, met & (F.col("block_a") <= F.col("block_b")) if both else met)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        kind = None

        def read(row: dict, end: str) -> tuple:
            ids, weight, x = (np.frombuffer(row[f"{c}_{end}"], dtype=t) for c, t in (("ids", "i8"), ("weight", "f8"), ("x", f"f{row[f'width_{end}']}")))
            block = row[f"block_{end}"]
            if end == "b" or both:
                found.setdefault(block, [row[f"grp_{end}"], ids.copy(), np.zeros((len(names), len(ids)))])
            return block, weight, x.astype(np.float64, copy=False).reshape(len(ids), -1)

        for batch in batches:
            kind = batch.schema.field("grp_a").type
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                (a, wa, xa), (b, wb, xb) = read(row, "a"), read(row, "b")
                sa, sb = state(xa), state(xb) if both and a != b else ()
                for start in range(0, len(xa), _STEP):
                    some = slice(start, start + _STEP)
                    apart = distances(xa[some], xb)
                    found[b][2] += score(tuple(s[some] for s in sa), wa[some], apart)
                    if both and a != b:
                        found[a][2][:, some] += score(sb, wb, apart.T)
        for group, ids, sums in found.values():
            yield pa.RecordBatch.from_arrays([pa.array([group] * len(ids), kind), pa.array(ids), *map(pa.array, sums)], names=["grp", "candidate", *names])

    schema = f"grp {dict(points.dtypes)['grp']}, candidate long, " + ", ".join(f"{n} double" for n in names)
    return pairs.mapInArrow(compare, schema).groupBy("grp", "candidate").agg(*(F.sum(n).alias(n) for n in names))
