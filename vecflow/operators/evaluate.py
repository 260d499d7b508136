"""Quality metrics of one labelling.

Input: a points DataFrame (key, vec array<double>, label) where a null
label means noise. Counts and shares are plain aggregates. Silhouette is
exact on a seeded sample whose members depend only on the key and the seed
(md5 order), so it is the same for any partitioning. Davies-Bouldin and
Calinski-Harabasz work on one row per label, for any number of labels.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecflow.functions.columns import hash_hex
from vecflow.operators.blocks import cross_blocks
from vecflow.operators.vectors import broadcast, distances, map_batches, stack, weighted_sums
from vecflow.session import shared_dir

DEFAULT_METRICS = ("silhouette", "nClusters", "clusterSizes", "noiseFraction")
ALL_METRICS = DEFAULT_METRICS + ("daviesBouldin", "calinskiHarabasz")
DEFAULT_SAMPLE_SIZE = 10_000
UNSAMPLED_LIMIT = 50_000
DEFAULT_SEED = 42
# Labels of one block when every label is compared with every other.
LABEL_BLOCK = 2048


def labelled(pts: DataFrame) -> DataFrame:
    return pts.where(F.col("label").isNotNull())


def n_clusters(pts: DataFrame) -> DataFrame:
    return labelled(pts).agg(F.count_distinct("label").alias("n_clusters"))


def cluster_sizes(pts: DataFrame, weight: str | None = None) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n")]
    if weight:
        aggs.append(F.sum(F.coalesce(F.col(weight).cast("double"), F.lit(1.0))).alias("weight"))
    return labelled(pts).groupBy("label").agg(*aggs)


def noise_fraction(pts: DataFrame) -> DataFrame:
    return pts.agg(F.avg(F.when(F.col("label").isNull(), 1.0).otherwise(0.0)).alias("noise_fraction"))


def _near_the_start(rows: DataFrame, h: Column, size: int) -> DataFrame:
    """The rows with the ``size`` smallest hashes ``h`` (hex digits), and at most as many more.

    Counting rows by the first digits tells where to cut; only counts leave the executors."""
    below, prefix = 0, ""
    while len(prefix) < 32:
        head = F.substring(h, 1, len(prefix) + 4)
        upto = below
        for row in sorted(rows.where(h.startswith(prefix)).groupBy(head.alias("head")).count().collect()):
            below, upto, prefix = upto, upto + row["count"], row["head"]
            if upto >= size:
                break
        if upto < size:
            return rows
        rows = rows.where(head <= prefix)
        if upto <= 2 * size:
            break
    return rows


def evaluation_sample(pts: DataFrame, key: str, size: int | None = DEFAULT_SAMPLE_SIZE,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """The min(n, size) labelled points with the smallest md5('<key>:<seed>').

    The sample is exact-size and independent of the partitioning, and no task
    receives more than twice as many rows. ``size=None`` means every labelled point, refused above
    50,000 because the silhouette is quadratic in the sample."""
    lab = labelled(pts)
    if size is None:
        n = lab.limit(UNSAMPLED_LIMIT + 1).count()
        if n > UNSAMPLED_LIMIT:
            raise ValueError(f"unsampled silhouette refused above {UNSAMPLED_LIMIT} labelled points")
        return lab
    near = _near_the_start(lab, hash_hex(F.col(key), seed), size)
    return near.withColumn("_h", hash_hex(F.col(key), seed)).orderBy("_h", key).limit(size).drop("_h")


def silhouette_values(sample: DataFrame, key: str, max_rows: int = UNSAMPLED_LIMIT) -> DataFrame:
    """Per sampled point: key, label, s = (b - a) / max(a, b).

    a = mean distance to the other sampled points of its label, b = smallest
    mean distance to the sampled points of another label; s = 0 for a point
    alone in its label or when max(a, b) = 0. The sample (bounded) is
    broadcast once; its rows are spread over tasks by key."""
    spark = sample.sparkSession
    rows = sample.select(key, "label", "vec").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"silhouette sample above {max_rows} points refused")
    pos = {label: i for i, label in enumerate(sorted({r["label"] for r in rows}, key=str))}
    rows.sort(key=lambda r: pos[r["label"]])
    keys = np.array([r[0] for r in rows], dtype=object)
    sizes = np.bincount([pos[r["label"]] for r in rows], minlength=len(pos))
    X = np.array([np.asarray(r[2], dtype=np.float64) for r in rows]) if rows else np.empty((0, 0))
    bc = broadcast(spark, (keys, sizes, X, pos))
    key_type = dict(sample.dtypes)[key]
    label_type = dict(sample.dtypes)["label"]
    n_parts = max(1, min(len(rows) // 500 + 1, spark.sparkContext.defaultParallelism))

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        bkeys, cnt, bX, pos = bc.value
        L = len(pos)
        D = distances(stack(pdf["vec"], bX.shape[1]), bX)
        # numbers of keys compare much faster than the keys themselves
        number = pd.factorize(np.concatenate([bkeys, pdf[key].to_numpy(dtype=object)]))[0]
        self_mask = number[len(bkeys):, None] == number[None, :len(bkeys)]
        sums = np.add.reduceat(np.where(self_mask, 0.0, D), np.cumsum(cnt) - cnt, axis=1)
        own = np.array([pos[x] for x in pdf["label"].tolist()], dtype=np.int64)
        rows_i = np.arange(len(pdf))
        s = np.zeros(len(pdf))
        if L >= 2:
            with np.errstate(divide="ignore", invalid="ignore"):
                means = sums / cnt[None, :]
                a = sums[rows_i, own] / (cnt[own] - 1)
            means[rows_i, own] = np.inf
            b = means.min(axis=1)
            mx = np.maximum(a, b)
            ok = (cnt[own] > 1) & (mx > 0)
            s[ok] = (b[ok] - a[ok]) / mx[ok]
        return pd.DataFrame({key: pdf[key], "label": pdf["label"], "s": s})

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        # distances of 256 points to the whole sample at a time: 100 MB for 50,000 points
        return pd.concat([score(pdf.iloc[at:at + 256]) for at in range(0, max(1, len(pdf)), 256)])

    spread = sample.select(key, "label", "vec").repartition(n_parts, key)
    return map_batches(spread, fn, f"{key} {key_type}, label {label_type}, s double")


def silhouette(pts: DataFrame, key: str, sample_size: int | None = DEFAULT_SAMPLE_SIZE,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """Mean silhouette of the seeded sample; null with fewer than two labels."""
    sample = evaluation_sample(pts, key, sample_size, seed)
    vals = silhouette_values(sample, key)
    return vals.agg(F.when(F.count_distinct("label") >= 2, F.avg("s")).alias("silhouette"))


def label_moments(pts: DataFrame) -> DataFrame:
    """One row per label: label, n, centre (the mean vector) and scatter (the sum of squared
    distances to it), in one aggregate pass over the labelled points."""
    measured = labelled(pts).groupBy("label").agg(
        Summarizer.metrics("count", "mean", "variance").summary(array_to_vector("vec")).alias("m"))
    return measured.select("label", F.col("m.count").alias("n"), vector_to_array("m.mean").alias("centre"),
                           ((F.col("m.count") - 1) * _total(vector_to_array("m.variance"))).alias("scatter"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def davies_bouldin_value(pts: DataFrame) -> float | None:
    """Mean over the labels of the worst (S_i + S_j) / M_ij, S being a label's mean distance to
    its centre and M the distance of two centres; infinite where two centres are equal.

    Labels meet block by block, so their number is not limited."""
    shared_dir(pts.sparkSession)
    centres = label_moments(pts).select("label", "centre").checkpoint()
    gap = F.zip_with("vec", "centre", lambda x, c: (x - c) * (x - c))
    spread = labelled(pts).select("label", "vec").join(centres, "label").groupBy("label").agg(F.avg(F.sqrt(_total(gap))).alias("spread"))
    labels = centres.join(spread, "label").checkpoint()

    def worst(one: pd.DataFrame, two: pd.DataFrame) -> pd.DataFrame:
        apart = distances(stack(one["centre"]), stack(two["centre"]))
        both = one["spread"].to_numpy()[:, None] + two["spread"].to_numpy()[None, :]
        ratio = np.divide(both, apart, out=np.full_like(both, np.inf), where=apart > 0)
        ratio[one["label"].to_numpy(dtype=object)[:, None] == two["label"].to_numpy(dtype=object)[None, :]] = -np.inf
        return pd.DataFrame({"label": one["label"], "worst": ratio.max(axis=1)})

    met = cross_blocks(labels, labels, "label", "label", worst, f"label {dict(pts.dtypes)['label']}, worst double", LABEL_BLOCK)
    row = met.groupBy("label").agg(F.max("worst").alias("worst")).agg(F.count("*").alias("k"), F.avg("worst").alias("value")).first()
    return row["value"] if row["k"] > 1 else None


def calinski_harabasz_value(pts: DataFrame) -> float | None:
    """Spread of the label centres over the spread within the labels, each by its degrees of freedom."""
    shared_dir(pts.sparkSession)
    labels = label_moments(pts).checkpoint()
    if labels.limit(2).count() < 2:
        return None
    n = F.col("n").cast("double")
    row = labels.agg(
        F.count("*").alias("k"), F.sum(n).alias("n"), F.sum(n * n).alias("squares"), F.sum("scatter").alias("within"),
        Summarizer.metrics("variance").summary(array_to_vector("centre"), n).alias("m")).first()
    k, total = row["k"], row["n"]
    if total == k:
        return None
    # the summary divides the weighted squares by this to get an unbiased variance
    between = float(row["m"]["variance"].toArray().sum()) * (total - row["squares"] / total)
    return float(np.divide(between / (k - 1), row["within"] / (total - k))) if row["within"] else float("inf")


def _one(spark, name: str, value) -> DataFrame:
    return spark.createDataFrame([(None if value is None else float(value),)], f"{name} double")


def davies_bouldin(pts: DataFrame) -> DataFrame:
    return _one(pts.sparkSession, "davies_bouldin", davies_bouldin_value(pts))


def calinski_harabasz(pts: DataFrame) -> DataFrame:
    return _one(pts.sparkSession, "calinski_harabasz", calinski_harabasz_value(pts))


def resolve_metrics(metrics: Sequence[str] | None) -> tuple[str, ...]:
    """Absent list: the four default metrics; an empty list: no evaluation."""
    if metrics is None:
        return DEFAULT_METRICS
    unknown = [m for m in metrics if m not in ALL_METRICS]
    if unknown:
        raise ValueError(f"unknown metrics: {unknown}")
    return tuple(metrics)


def evaluate(pts: DataFrame, key: str, metrics: Sequence[str] | None = None,
             sample_size: int | None = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Selected metrics as long rows (metric, label, value); clusterSizes has
    one row per label, every other metric one row with a null label."""
    spark = pts.sparkSession
    schema = "metric string, label string, value double"
    parts: list[DataFrame] = []
    for m in resolve_metrics(metrics):
        if m == "nClusters":
            df = n_clusters(pts).select(F.col("n_clusters").cast("double").alias("value"))
        elif m == "noiseFraction":
            df = noise_fraction(pts).select(F.col("noise_fraction").alias("value"))
        elif m == "silhouette":
            df = silhouette(pts, key, sample_size, seed).select(F.col("silhouette").alias("value"))
        elif m == "daviesBouldin":
            df = davies_bouldin(pts).select(F.col("davies_bouldin").alias("value"))
        elif m == "calinskiHarabasz":
            df = calinski_harabasz(pts).select(F.col("calinski_harabasz").alias("value"))
        else:
            parts.append(cluster_sizes(pts).select(F.lit(m).alias("metric"), F.col("label").cast("string"),
                                                   F.col("n").cast("double").alias("value")))
            continue
        parts.append(df.select(F.lit(m).alias("metric"), F.lit(None).cast("string").alias("label"), "value"))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weighted_sizes(pts: DataFrame, weight: str) -> DataFrame:
    """Points and total weight per label (null weight counts 1.0)."""
    return cluster_sizes(pts, weight)


def weighted_centroid_rows(pts: DataFrame, weight: str) -> DataFrame:
    """Weighted mean vector per label, one row per label and position."""
    w = pts.withColumn("_w", F.coalesce(F.col(weight).cast("double"), F.lit(1.0)))
    s = weighted_sums(labelled(w).select("label", "vec", "_w"), "label", "_w")
    return s.select("label", "pos", (F.col("wsum") / F.col("w")).alias("value"))
