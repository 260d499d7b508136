import math

import numpy as np

from vecflow.llm.nearest_vectors import BITS, LEAST, SHARE, Forest, embedding_neighbours, nearest_vectors


def exact(rows, k):
    out = {}
    for q, a in rows:
        scores = sorted((-math.fsum(x * y for x, y in zip(a, b)) / math.sqrt(math.fsum(x * x for x in a)) / math.sqrt(math.fsum(x * x for x in b)), i)
                        for i, b in rows if i != q)
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def test_recall_over_all_embeddings(spark, mid_dir):
    rows = [(r.vec_id, [float(x) for x in r.embedding]) for r in spark.read.parquet(f"{mid_dir}/embeddings.parquet").collect()]
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = {}
    for r in embedding_neighbours(spark, mid_dir).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    asked = np.flatnonzero(ids % 50 == 0)
    hits = 0
    for q in asked:
        scores = x @ x[q]
        scores[q] = -9
        hits += len(found[ids[q]] & set(ids[np.argsort(-scores)[:5]].tolist()))
    assert set(found) == set(ids[asked].tolist()) and hits >= 0.9 * 5 * len(asked)


def test_ties_and_odd_rows(spark):
    good = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [3.0, 0.1]), (4, [-1.0, 0.0]), (7, [0.0, 5.0]), (9, [4.0, 0.0])]
    odd = [(5, None), (6, [0.0, 0.0]), (8, [float("nan"), 1.0]), (10, [float("inf"), 1.0]), (11, [None, 1.0]), (12, []), (None, [1.0, 0.0]), (13, [1.0, 0.0, 0.0]), (1, [1.0, 0.0])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in good + odd], "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in sorted(nearest_vectors(frame, frame, 9).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    assert set(got) == {i for i, _ in good}
    assert [i for i, _ in got[1]][:2] == [2, 9]
    for q, answers in exact([(i, np.float32(v).astype(float).tolist()) for i, v in good], 9).items():
        near = dict(answers)
        assert all(abs(near[i] - s) < 1e-12 for i, s in got[q])
    assert nearest_vectors(frame.limit(0), frame.limit(0)).collect() == []
    minus = spark.createDataFrame([(1, [-0.0, 0.0]), (2, [float("-inf"), 1.0]), (3, [None, float("nan")]), (4, [-1.0, -2.0]), (5, [-2.0, -1.0])], "vec_id long, embedding array<double>")
    assert {(r.query_id, r.vec_id) for r in nearest_vectors(minus, minus).collect()} == {(4, 5), (5, 4)}


def test_longest_prefix_is_found_in_few_looks(monkeypatch):
    """The vectors to compare are those of a climb bit by bit, without a look at every length."""
    rng = np.random.default_rng(3)
    vectors, queries = np.concatenate([rng.normal(size=(900, 8)), rng.normal(1, 0.01, (300, 8)), np.ones((50, 8))]), rng.normal(0.5, 1, (20, 8))
    forest, wanted = Forest(vectors), []
    for query in zip(*forest.hash(queries)):
        for rest in range(BITS + 1):
            shares = [order[known >> rest == own >> rest] for own, (known, order) in zip(query, forest.trees)]
            if sum(map(len, shares)) >= SHARE * len(vectors) and max(map(len, shares)) >= LEAST:
                break
        wanted.append(np.unique(np.concatenate(shares)).tolist())
    looks, search = [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda *a, **b: looks.append(1) or search(*a, **b))
    assert [near.tolist() for near in forest.candidates(queries)] == wanted
    assert len(looks) <= 8 * len(forest.trees)
