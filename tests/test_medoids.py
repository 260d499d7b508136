import hashlib

import numpy as np
import pytest
from vecflow.operators.blocks import pack
from vecflow.operators.vectors import distances
from vecflow.plans.prep_queries import prep_stars


def frame(spark, x, weights=None):
    rows = [(n, [float(c) for c in v], *([float(weights[n])] if weights is not None else [])) for n, v in enumerate(x)]
    return spark.createDataFrame(rows, "key long, vec array<double>" + (", weight double" if weights is not None else ""))


def eager(x, start, seed=42):
    """FasterPAM one candidate at a time."""
    apart, medoids, swapped = distances(x, x), sorted(start), True
    order = sorted(range(len(x)), key=lambda n: (hashlib.md5(f"{n}:{seed}".encode()).hexdigest(), n))
    while swapped:
        swapped = False
        for one in order:
            if one not in medoids:
                costs = [apart[:, sorted({*medoids, one} - {m})].min(axis=1).sum() for m in medoids]
                if min(costs) < apart[:, medoids].min(axis=1).sum() - 1e-9:
                    medoids = sorted({*medoids, one} - {medoids[int(np.argmin(costs))]})
                    swapped = True
    return medoids


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_distances_of_nearby_points_keep_their_digits():
    x = np.random.default_rng(11).normal(size=(6, 64)) + 1000
    near = x + 1e-6
    assert np.allclose(np.diag(distances(x, near)), np.sqrt(((x - near) ** 2).sum(axis=1)), rtol=1e-12, atol=0)
    assert (np.diag(distances(x, x)) == 0).all()


def test_blocks_keep_every_digit_in_as_few_bytes_as_it_takes(spark):
    x = np.random.default_rng(12).normal(size=(50, 20))
    for values, width in ((x.astype(np.float32).astype(np.float64), 4), (x, 8)):
        blocks = pack(frame(spark, values), "key", block_rows=16).collect()
        assert sum(len(b["x"]) for b in blocks) == values.size * width
        found = {n: v for b in blocks for n, v in zip(np.frombuffer(b["ids"]).view("i8"), np.frombuffer(b["x"], f"f{b['width']}").reshape(-1, 20))}
        assert all((found[n] == values[n]).all() for n in range(50))
