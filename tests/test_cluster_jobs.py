"""Cluster jobs against plain NumPy versions on points that DuckDB prepares from the same tables."""

import os

import numpy as np
import pytest

from compare import duck
from conftest import data_root
from vecflow.plans import cluster_queries as cq
from vecflow.plans import prep_queries as pq
from vecflow.plans import trip_queries as tq


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def rounds(X, centres, n, metric="euclidean", middle=np.mean, weights=None):
    """Labels and distances after n rounds and a final assignment."""
    w = np.ones(len(X)) if weights is None else weights
    for last in [False] * n + [True]:
        gap = X[:, None] - centres[None]
        D = np.abs(gap).sum(axis=2) if metric == "manhattan" else (gap ** 2).sum(axis=2)
        labels = D.argmin(axis=1)
        if last:
            return labels, D.min(axis=1), centres
        centres = np.array([(np.average(X[labels == c], axis=0, weights=w[labels == c]) if middle is np.mean else middle(X[labels == c], axis=0))
                            if (labels == c).any() else old for c, old in enumerate(centres)])


@pytest.fixture
def trips(folder):
    """Prepared trips with the distance, fare and pickup zone of the same trip."""
    db = duck(folder)
    trips = db.sql(pq.PREP_TRIPS_SQL).df()
    raw = db.sql(f"with {pq._KEPT_TRIPS_SQL} select distinct on (trip_id) trip_id, trip_distance, fare_amount, pu_location_id from kept").df()
    return trips.merge(raw, on="trip_id").sort_values("trip_id")


def starts(trips):
    return np.stack(trips.drop_duplicates("trip_id").head(10)["features"])


def test_trip_kmedians(spark, folder, trips):
    labels, distance, _ = rounds(np.stack(trips["features"]), starts(trips), 10, "manhattan", np.median)
    got = {r.cluster: r[1:] for r in tq.trip_kmedians(spark, folder).collect()}
    assert set(got) == set(labels)
    for c, row in got.items():
        mine = trips[labels == c]
        assert np.allclose(row, (len(mine), distance[labels == c].sum(), mine["trip_distance"].median(), mine["fare_amount"].median()))


def test_trip_cluster_profile(spark, folder, trips):
    labels, _, _ = rounds(np.stack(trips["features"]), starts(trips), 10)
    got = {r.cluster: r for r in tq.trip_cluster_profile(spark, folder).collect()}
    assert set(got) == set(labels)
    for c, row in got.items():
        mine = trips[labels == c]
        assert row.n_trips == len(mine)
        assert np.allclose(row.center[8:], mine[["trip_distance", "fare_amount"]].mean())
        assert row.top_pickup_zone == mine["pu_location_id"].mode().min()


def test_trip_coreset(spark, trips, folder):
    X = np.stack(trips["features"])
    got = tq.trip_coreset(spark, folder).toPandas()
    assert len(got) <= 4000 and abs(got["weight"].sum() / len(X) - 1) < 0.1
    cost = lambda rows, w: (w * ((rows[:, None] - starts(trips)[None]) ** 2).sum(axis=2).min(axis=1)).sum()
    assert abs(cost(np.stack(got["features"]), got["weight"]) / cost(X, 1) - 1) < 0.1


def test_image_spherical_kmeans(spark, folder):
    images = duck(folder).sql(f"with {cq._IMAGE_POINTS_SQL} select distinct on (image_key) image_key, vec from ip order by image_key").df()
    X = np.stack(images["vec"])
    images, X = images[(X != 0).any(axis=1)], X[(X != 0).any(axis=1)]
    X /= np.linalg.norm(X, axis=1, keepdims=True)
    centres = X[:8]
    for _ in range(10):
        labels = (X @ centres.T).argmax(axis=1)
        sums = np.array([X[labels == c].sum(axis=0) if (labels == c).any() else old for c, old in enumerate(centres)])
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    got = cq.image_spherical_kmeans(spark, folder).toPandas().sort_values("image_key")
    assert got["image_key"].tolist() == images["image_key"].tolist()
    assert got["cluster"].tolist() == (X @ centres.T).argmax(axis=1).tolist()
    assert np.allclose(got["similarity"], (X @ centres.T).max(axis=1))


def test_news_choose_k(spark, folder):
    news = duck(folder).sql(f"with {cq.NEWS_POINTS_SQL} select * from pts order by article_id").df()
    X = np.stack(news["vec"])
    start, near = [0], ((X - X[0]) ** 2).sum(axis=1)
    while len(start) < min(20, len(X)):
        start.append(int(near.argmax()))
        near = np.minimum(near, ((X - X[start[-1]]) ** 2).sum(axis=1))
    rows = cq.news_choose_k(spark, folder).collect()
    assert [r.k for r in rows] == [k for k in range(2, 21, 2) if k <= len(X)]
    for r in rows:
        labels, d2, _ = rounds(X, X[start[:r.k]], 10)
        used = np.unique(labels)
        centres = np.array([X[labels == c].mean(axis=0) for c in used])
        own = ((X - centres[np.searchsorted(used, labels)]) ** 2).sum(axis=1)
        spread = np.array([np.sqrt(own[labels == c]).mean() for c in used])
        apart = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2))
        np.fill_diagonal(apart, np.inf)
        total = ((X - X.mean(axis=0)) ** 2).sum()
        assert (r.n_clusters, -1 <= r.silhouette <= 1) == (len(used), True)
        assert np.allclose((r.cost, r.davies_bouldin, r.calinski_harabasz),
                           (d2.sum(), ((spread[:, None] + spread) / apart).max(axis=1).mean(), (total - own.sum()) / (len(used) - 1) / (own.sum() / (len(X) - len(used)))))


def test_choice_of_k_scores_one_small_sample(spark, folder, monkeypatch):
    draw, score, sizes = cq.ev.evaluation_sample, cq.ev.silhouette, []
    monkeypatch.setattr(cq.ev, "evaluation_sample", lambda rows, key, *rest: draw(rows, key, 7))
    monkeypatch.setattr(cq.ev, "silhouette", lambda rows, key: sizes.append(rows.count()) or score(rows, key))
    assert cq.news_choose_k(spark, folder, (2, 3)).count() == 2 and sizes == [7, 7]
