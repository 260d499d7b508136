"""Queries over vector point sets: evaluation metrics of given labels,
distances, nearest centres, centroids, k-means and coresets. Each takes
(spark, folder) and returns a DataFrame; ``*_SQL`` constants state the same
results in SQL over views named like the tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.operators import evaluate as ev
from vecflow.operators.coreset import lightweight_coreset
from vecflow.operators.kmeans import bisecting_kmeans_ml, farthest_first, kmeans_ml, lloyd, lloyd_together
from vecflow.operators.blocks import cross_blocks
from vecflow.operators.vectors import (MAX_BLOCK_ROWS, broadcast, collect_block, distances, map_batches, nearest_two,
                                      stack)
from vecflow.plans import prep
from vecflow.plans.datasets import image_points, news_points
from vecflow.session import run_dir
from vecflow.sources.tables import table_path

# SQL: valid news points, once per article.
NEWS_POINTS_SQL = """
pts as (
  select distinct on (article_id) article_id, topic label, embedding::double[] vec from news_embeddings
  where embedding is not null and len(embedding) = 256
    and len(list_filter(embedding, lambda x: x is null or isnan(x) or isinf(x))) = 0
  order by article_id)"""

_SAMPLE_SQL = """
sample as (select * from pts where label is not null order by md5(article_id::varchar || ':{seed}') limit {n})"""

_DIST_SQL = "sqrt(list_sum(list_transform(list_zip({a}, {b}), lambda z: (z[1] - z[2]) * (z[1] - z[2]))))"


def _start(pts: DataFrame, key: str, k: int) -> np.ndarray:
    _, C = collect_block(pts.orderBy(key).limit(k), key, max_rows=k)
    return C


# ---------------------------------------------------------------- given labels

def metric_n_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct topics among valid news points, noise (null topic) excluded."""
    return ev.n_clusters(news_points(spark, folder))


METRIC_N_CLUSTERS_SQL = f"with {NEWS_POINTS_SQL} select count(distinct label) n_clusters from pts"


def metric_cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Points per topic."""
    return ev.cluster_sizes(news_points(spark, folder))


METRIC_CLUSTER_SIZES_SQL = f"with {NEWS_POINTS_SQL} select label, count(*) n from pts where label is not null group by label"


def metric_noise_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Share of valid news points without a topic."""
    return ev.noise_fraction(news_points(spark, folder))


METRIC_NOISE_FRACTION_SQL = f"with {NEWS_POINTS_SQL} select avg(case when label is null then 1.0 else 0.0 end) noise_fraction from pts"


def metric_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean silhouette of the topics on the seeded 10,000-point sample."""
    return ev.silhouette(news_points(spark, folder), "article_id")


def _silhouette_sql(n: int, seed: int) -> str:
    return f"""with {NEWS_POINTS_SQL}, {_SAMPLE_SQL.format(n=n, seed=seed)},
pair as (select a.article_id i, a.label li, b.label lj, {_DIST_SQL.format(a='a.vec', b='b.vec')} d
         from sample a join sample b on a.article_id <> b.article_id),
per as (select i, li, lj, avg(d) md from pair group by i, li, lj),
sizes as (select label, count(*) c from sample group by label),
s as (
  select p.i, p.li,
         max(case when p.lj = p.li then p.md end) a, min(case when p.lj <> p.li then p.md end) b
  from per p group by p.i, p.li),
vals as (
  select sample.article_id, case when z.c <= 1 or greatest(s.a, s.b) = 0 or s.b is null then 0.0
              else (s.b - s.a) / greatest(s.a, s.b) end v
  from sample join sizes z on z.label = sample.label left join s on s.i = sample.article_id)
select case when (select count(*) from sizes) >= 2 then (select avg(v) from vals) end silhouette"""


METRIC_SILHOUETTE_SQL = _silhouette_sql(10000, 42)


def metric_davies_bouldin(spark: SparkSession, folder: str) -> DataFrame:
    """Davies-Bouldin index of the topics."""
    return ev.davies_bouldin(news_points(spark, folder))


_CENTROIDS_SQL = """
lab as (select * from pts where label is not null),
cent as (select label, list(v order by pos) c from (
  select label, pos, avg(vec[pos]) v from lab, range(1, 257) r(pos) group by label, pos) group by label)"""

METRIC_DAVIES_BOULDIN_SQL = f"""with {NEWS_POINTS_SQL}, {_CENTROIDS_SQL},
sk as (select lab.label, avg({_DIST_SQL.format(a='lab.vec', b='cent.c')}) s from lab join cent using (label) group by lab.label),
r as (select a.label, max((sa.s + sb.s) / {_DIST_SQL.format(a='a.c', b='b.c')}) r
      from cent a join cent b on a.label <> b.label join sk sa on sa.label = a.label join sk sb on sb.label = b.label
      group by a.label)
select case when (select count(*) from cent) >= 2 then (select avg(r) from r) end davies_bouldin"""


def metric_calinski_harabasz(spark: SparkSession, folder: str) -> DataFrame:
    """Calinski-Harabasz index of the topics."""
    return ev.calinski_harabasz(news_points(spark, folder))


METRIC_CALINSKI_HARABASZ_SQL = f"""with {NEWS_POINTS_SQL}, {_CENTROIDS_SQL},
allc as (select list(v order by pos) c from (select pos, avg(vec[pos]) v from lab, range(1, 257) r(pos) group by pos)),
sizes as (select label, count(*) n from lab group by label),
b as (select sum(sizes.n * power({_DIST_SQL.format(a='cent.c', b='allc.c')}, 2)) b from cent join sizes using (label), allc),
w as (select sum(power({_DIST_SQL.format(a='lab.vec', b='cent.c')}, 2)) w from lab join cent using (label)),
kn as (select count(*) k, sum(n) n from sizes)
select case when k >= 2 and n > k then (b / (k - 1)) / (w / (n - k)) end calinski_harabasz from b, w, kn"""


def evaluation_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 labelled news points with the smallest md5('<article_id>:42')."""
    return ev.evaluation_sample(news_points(spark, folder), "article_id", 100, 42).select("article_id")


EVALUATION_SAMPLE_SQL = f"with {NEWS_POINTS_SQL}, {_SAMPLE_SQL.format(n=100, seed=42)} select article_id from sample"


def evaluate_all(spark: SparkSession, folder: str) -> DataFrame:
    """The default metrics of the topic labelling as long rows."""
    return ev.evaluate(news_points(spark, folder), "article_id")


def sweep_paired_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation samples of repetitions 0..2 (seeds 42..44, 100 points);
    every algorithm of a repetition is scored on the same points."""
    pts = news_points(spark, folder)
    parts = [ev.evaluation_sample(pts, "article_id", 100, 42 + rep)
             .select(F.lit(rep).alias("rep"), "article_id") for rep in range(3)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


SWEEP_PAIRED_SAMPLES_SQL = f"with {NEWS_POINTS_SQL} " + " union all ".join(
    f"(select {r} rep, article_id from pts where label is not null order by md5(article_id::varchar || ':{42 + r}') limit 100)"
    for r in range(3))


# ---------------------------------------------------------------- distances and centres

def pairwise_distances(pts: DataFrame, key: str, metric: str = "euclidean",
                       max_rows: int = MAX_BLOCK_ROWS) -> DataFrame:
    """(i, j, distance) for every ordered pair of distinct points. The output
    is quadratic by definition. Up to ``max_rows`` points are broadcast as
    one block and each task emits the pairs of its own rows; a larger set is
    met block by block (both sides hashed into bounded blocks), so no task or
    broadcast grows with it."""
    schema = "i bigint, j bigint, distance double"
    try:
        keys, B = collect_block(pts, key, max_rows=max_rows)
    except ValueError:
        def pair_block(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
            D = distances(stack(lp["vec"]), stack(rp["vec"]), metric)
            ii = np.repeat(lp[key].to_numpy(dtype=np.int64), len(rp))
            jj = np.tile(rp["ckey"].to_numpy(dtype=np.int64), len(lp))
            keep = ii != jj
            return pd.DataFrame({"i": ii[keep], "j": jj[keep], "distance": D.reshape(-1)[keep]})

        right = pts.select(F.col(key).alias("ckey"), "vec")
        return cross_blocks(pts.select(key, "vec"), right, key, "ckey", pair_block, schema)
    bc = broadcast(pts.sparkSession, (np.asarray(keys, dtype=np.int64), B))

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        bk, bB = bc.value
        D = distances(stack(pdf["vec"], bB.shape[1]), bB, metric)
        ii = np.repeat(pdf[key].to_numpy(dtype=np.int64), len(bk))
        jj = np.tile(bk, len(pdf))
        keep = ii != jj
        return pd.DataFrame({"i": ii[keep], "j": jj[keep], "distance": D.reshape(-1)[keep]})

    return map_batches(pts.select(key, "vec"), fn, schema)


def pairwise_distance(spark: SparkSession, folder: str, metric: str = "euclidean") -> DataFrame:
    """Distances between all ordered pairs of 'space' articles."""
    pts = news_points(spark, folder).where(F.col("label") == "space")
    return pairwise_distances(pts, "article_id", metric)


PAIRWISE_DISTANCE_SQL = f"""with {NEWS_POINTS_SQL}, s as (select * from pts where label = 'space')
select a.article_id i, b.article_id j, {_DIST_SQL.format(a='a.vec', b='b.vec')} distance
from s a join s b on a.article_id <> b.article_id"""


def assign_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest and second-nearest of the 10 start centres for every news point."""
    pts = news_points(spark, folder)
    C = _start(pts, "article_id", 10)
    out = nearest_two(pts, "article_id", list(range(len(C))), C)
    return out.select("article_id", F.col("center").cast("int").alias("center"), "d_nearest", "d_second")


ASSIGN_NEAREST_SQL = f"""with {NEWS_POINTS_SQL},
c as (select row_number() over (order by article_id) - 1 center, vec from (select * from pts order by article_id limit 10)),
d as (select p.article_id, c.center, {_DIST_SQL.format(a='p.vec', b='c.vec')} dist from pts p, c),
r as (select *, row_number() over (partition by article_id order by dist, center) rn from d)
select article_id, max(case when rn = 1 then center end)::int center, max(case when rn = 1 then dist end) d_nearest,
       max(case when rn = 2 then dist end) d_second from r group by article_id"""


def weighted_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean image vector per style, one row per style and position."""
    return ev.weighted_centroid_rows(image_points(spark, folder), "weight")


_IMAGE_POINTS_SQL = """
ip as (
  select image_key, style label, embedding::double[] vec,
         coalesce(width::double * height::double / 262144.0, 1.0) w
  from image_embeddings
  where embedding is not null and len(embedding) = 512
    and len(list_filter(embedding, lambda x: x is null or isnan(x) or isinf(x))) = 0)"""

WEIGHTED_CENTROIDS_SQL = f"""with {_IMAGE_POINTS_SQL}
select label, (pos - 1)::int pos, sum(w * vec[pos]) / sum(w) value
from ip, range(1, 513) r(pos) where label is not null group by label, pos"""


def weighted_cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Points and total pixel weight per image style."""
    return ev.weighted_sizes(image_points(spark, folder), "weight")


WEIGHTED_CLUSTER_SIZES_SQL = f"""with {_IMAGE_POINTS_SQL}
select label, count(*) n, sum(w) weight from ip where label is not null group by label"""


# ---------------------------------------------------------------- k-means

def kmeans_lloyd(spark: SparkSession, folder: str) -> DataFrame:
    """10 Lloyd rounds over news points from the 10 smallest-id start centres."""
    pts = news_points(spark, folder)
    out, _ = lloyd(pts, "article_id", _start(pts, "article_id", 10), 10)
    return out


def news_choose_k(spark: SparkSession, folder: str, numbers: tuple[int, ...] = tuple(range(2, 21, 2)), parallel_runs: int = 4) -> DataFrame:
    """Quality of k-means clusterings of the news for a range of k, to choose the number of clusters.

    All fits run together, from the first k of one list of start centres far from each other."""
    schema = "k int, n_clusters bigint, cost double, silhouette double, davies_bouldin double, calinski_harabasz double"
    pts = news_points(spark, folder).select("article_id", "vec").persist(StorageLevel.MEMORY_AND_DISK)
    start = farthest_first(pts, "article_id", max(numbers))
    numbers = tuple(k for k in numbers if k <= len(start))
    if not numbers:
        return spark.createDataFrame([], schema)
    fits = lloyd_together(pts, [start[:k] for k in numbers], 10)

    def label(rows: pd.DataFrame) -> pd.DataFrame:
        apart = [distances(stack(rows["vec"]), centres, "sqeuclidean") for centres in fits]
        return rows.assign(labels=list(np.stack([d.argmin(axis=1) for d in apart], axis=1)), d2=list(np.stack([d.min(axis=1) for d in apart], axis=1)))

    labelled = map_batches(pts, label, "article_id bigint, vec array<double>, labels array<bigint>, d2 array<double>").persist(StorageLevel.MEMORY_AND_DISK)
    # every point has a label in each fit, so all silhouettes have the same sample
    sample = ev.evaluation_sample(labelled.withColumn("label", F.lit("")), "article_id").persist(StorageLevel.MEMORY_AND_DISK)

    def score(at: int) -> tuple:
        own, few = (rows.select("article_id", "vec", F.col("labels")[at].cast("string").alias("label"), F.col("d2")[at].alias("d2")) for rows in (labelled, sample))
        n, cost = own.agg(F.count_distinct("label"), F.sum("d2")).first()
        return numbers[at], n, cost, ev.silhouette(few, "article_id").first()[0], ev.davies_bouldin_value(own), ev.calinski_harabasz_value(own)

    try:
        with ThreadPoolExecutor(parallel_runs) as pool:
            return spark.createDataFrame(list(pool.map(score, range(len(numbers)))), schema)
    finally:
        for rows in (sample, labelled, pts):
            rows.unpersist()


def image_spherical_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Images grouped by the direction of their vectors (k 8, 10 rounds), each with the cosine similarity to its centre."""
    pts = image_points(spark, folder, once_per_key=True).where(F.exists("vec", lambda x: x != 0))
    out, _ = lloyd(pts, "image_key", _start(pts, "image_key", 8), 10, metric="cosine")
    return out.select("image_key", "cluster", (1 - F.col("d2") / 2).alias("similarity"))


def weighted_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Pixel-weighted Lloyd k-means (k 8, 5 rounds) over image rows, one row
    per distinct image_key."""
    out = _weighted_image_clusters(spark, folder)
    return out.dropDuplicates(["image_key"]).select("image_key", "cluster")


def _weighted_image_clusters(spark: SparkSession, folder: str) -> DataFrame:
    pts = image_points(spark, folder)
    starts = pts.dropDuplicates(["image_key"])
    C = _start(starts, "image_key", 8)
    out, _ = lloyd(pts, "image_key", C, 5, weight="weight")
    return out


def image_kmeans_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Davies-Bouldin and Calinski-Harabasz of the weighted image clustering,
    over one point per image_key, with the count of non-empty clusters."""
    clusters = weighted_kmeans(spark, folder)
    pts = image_points(spark, folder, once_per_key=True).select("image_key", "vec") \
        .join(clusters.select("image_key", F.col("cluster").cast("string").alias("label")), "image_key")
    db = ev.davies_bouldin_value(pts)
    ch = ev.calinski_harabasz_value(pts)
    k = ev.n_clusters(pts).first()["n_clusters"]
    return spark.createDataFrame([(db, ch, int(k))], "davies_bouldin double, calinski_harabasz double, n_clusters bigint")


def kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Spark ML k-means (k-means|| start) of news vectors, k 10, 20 rounds at most: each
    article's cluster and that cluster's centre."""
    out, centres = kmeans_ml(news_points(spark, folder), "article_id", k=10, max_iter=20, seed=42)
    table = spark.createDataFrame([(n, c.tolist()) for n, c in enumerate(centres)], "cluster int, centre array<double>")
    return out.join(F.broadcast(table), "cluster").select("article_id", "cluster", "centre")


def bisecting_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Bisecting k-means of news vectors into 10 clusters."""
    out, _ = bisecting_kmeans_ml(news_points(spark, folder), "article_id", k=10, max_iter=20, seed=42)
    return out


def coreset_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Lightweight coreset of the news points (m 100, seed 42): kept rows,
    their importance q and weight 1/pi."""
    return lightweight_coreset(news_points(spark, folder), "article_id", m=100, seed=42)


CORESET_SAMPLE_SQL = f"""with {NEWS_POINTS_SQL},
mu as (select list(v order by pos) c from (select pos, avg(vec[pos]) v from pts, range(1, 257) r(pos) group by pos)),
d as (select article_id, power({_DIST_SQL.format(a='vec', b='mu.c')}, 2) d2 from pts, mu),
tot as (select count(*) n, sum(d2) s from d),
q as (select article_id, 1.0 / (2 * n) + d2 / (2 * s) q from d, tot)
select article_id, q, 1.0 / least(1.0, 100 * q) weight from q
where ('0x' || substr(md5(article_id::varchar || ':42'), 1, 8))::ubigint::double / 4294967296.0 < least(1.0, 100 * q)"""


def coreset_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted Lloyd k-means (k 5, 10 rounds) on the news coreset, then every
    point of the full table assigned to the nearest fitted centre."""
    from vecflow.operators.coreset import coreset_fit
    pts = news_points(spark, folder)
    return coreset_fit(pts, "article_id", k=5, m=100, seed=42, rounds=10)


def star_coreset_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared star features, a lightweight coreset (m 1000) and weighted
    k-means (k 8) on it; every star labelled with its nearest centre."""
    from vecflow.operators.coreset import coreset_fit
    res = prep.prep_stars(spark, table_path(folder, "star_sources"), run_dir(spark, "prep_stars"))
    pts = res.features.select("source_id", F.col("features").alias("vec"))
    return coreset_fit(pts, "source_id", k=8, m=1000, seed=42, rounds=10)


def cluster_trip_features(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared trip features clustered by 10 Lloyd rounds from the features
    of the 10 smallest trip ids, scored with the default metrics on the
    10,000 distinct trips of smallest md5('<trip_id>:42')."""
    res = prep.prep_trips(spark, [table_path(folder, "trip_records"), table_path(folder, "trip_records_legacy")],
                          table_path(folder, "taxi_zones"), run_dir(spark, "prep_trips"))
    feats = res.features.select("trip_id", F.col("features").alias("vec"))
    firsts = feats.dropDuplicates(["trip_id"])
    C = _start(firsts, "trip_id", 10)
    labels, _ = lloyd(feats, "trip_id", C, 10)
    lab = labels.select("trip_id", F.col("cluster").cast("string").alias("label"))
    base = ev.evaluate(lab, "trip_id", metrics=("nClusters", "clusterSizes", "noiseFraction"))
    sample_pts = firsts.join(lab.dropDuplicates(["trip_id"]), "trip_id")
    sil = ev.silhouette(sample_pts, "trip_id", 10_000, 42).select(
        F.lit("silhouette").alias("metric"), F.lit(None).cast("string").alias("label"), F.col("silhouette").alias("value"))
    return base.unionByName(sil)


def trip_zone_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Ten Lloyd rounds over all prepared trips, scored over every trip: davies_bouldin,
    calinski_harabasz and n_clusters. Copies of a trip count each."""
    res = prep.prep_trips(spark, [table_path(folder, "trip_records"), table_path(folder, "trip_records_legacy")],
                          table_path(folder, "taxi_zones"), run_dir(spark, "prep_trips"))
    feats = res.features.select("trip_id", F.col("features").alias("vec"))
    labels, _ = lloyd(feats, "trip_id", _start(feats.dropDuplicates(["trip_id"]), "trip_id", 10), 10)
    points = feats.join(labels.select("trip_id", F.col("cluster").cast("string").alias("label")).dropDuplicates(["trip_id"]), "trip_id")
    scores = (ev.davies_bouldin_value(points), ev.calinski_harabasz_value(points), ev.n_clusters(points).first()["n_clusters"])
    return spark.createDataFrame([scores], "davies_bouldin double, calinski_harabasz double, n_clusters bigint")


# ---------------------------------------------------------------- sampling and partitions

def sample_fraction(spark: SparkSession, folder: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """News rows kept by a seeded hash test (md5 of '<article_id>:<seed>'),
    the same subset for any partitioning; repeated rows go together."""
    from vecflow.sources.vectors import hash_sample
    raw = spark.read.parquet(table_path(folder, "news_embeddings"))
    return hash_sample(raw, "article_id", fraction, seed).select("article_id")


SAMPLE_FRACTION_SQL = """select article_id from news_embeddings
where ('0x' || substr(md5(article_id::varchar || ':42'), 1, 8))::ubigint::double < 0.2 * 4294967296.0"""


def repartition_after_read(spark: SparkSession, folder: str, num_partitions: int | None = None) -> DataFrame:
    """trip_records with exactly ``num_partitions`` partitions (default: the
    total core count): merged when fewer, shuffled when more."""
    from vecflow.sources.vectors import set_partitions
    raw = spark.read.parquet(table_path(folder, "trip_records")).select("trip_id", F.col("pulocationid").cast("bigint"))
    return set_partitions(raw, num_partitions)


REPARTITION_AFTER_READ_SQL = "select trip_id, pulocationid::bigint pulocationid from trip_records"
