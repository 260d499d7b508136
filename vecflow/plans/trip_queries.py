"""Queries that describe the prepared trips: typical trips, cluster profiles and a small set that stands for all."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.operators.coreset_tree import merged_coreset
from vecflow.operators.features import Scaling, moments, pack
from vecflow.operators.kmeans import first_vectors, lloyd
from vecflow.operators.medians import group_medians, kmedians, nearest_centre, packed, value_bounds
from vecflow.operators.vectors import nearest_two
from vecflow.plans import prep
from vecflow.plans.prep_queries import prep_trips
from vecflow.session import run_dir
from vecflow.sources.tables import read_written, table_path, write_parquet


def trip_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every prepared trip: trip_id, pu_location_id, raw (its ten features in their own units) and vec (the same standardized)."""
    trips = prep.read_all_trips(spark, [table_path(folder, "trip_records"), table_path(folder, "trip_records_legacy")])
    kept = prep.trip_feature_rows(trips, *prep.zone_points(spark, table_path(folder, "taxi_zones")), keep=("trip_id", "pu_location_id"))
    scaling = Scaling(tuple(kept.agg(moments(prep.TRIP_FEATURES)).first()[0]))
    both = kept.withColumn("vec", scaling.vector())
    out = run_dir(spark, "trip_points")
    write_parquet(pack(both, prep.TRIP_FEATURES, "raw", keep=("trip_id", "pu_location_id", "vec")), out)
    return read_written(spark, out)


def trip_kmedians(spark: SparkSession, folder: str) -> DataFrame:
    """Typical trips by medians, which outliers hardly move: ten groups by Manhattan distance, each with
    its trips, its cost and the median distance and fare of its trips."""
    points = trip_points(spark, folder)
    labels, centres = kmedians(points, "trip_id", first_vectors(points, "trip_id", 10), 10)
    found = labels.groupBy("cluster").agg(F.count("*").alias("n_trips"), F.sum("distance").alias("cost"))
    schema = "cluster int, median_distance double, median_fare double"
    if not len(centres):
        return found.join(spark.createDataFrame([], schema), "cluster")
    both = packed(points, "raw", "vec").persist(StorageLevel.MEMORY_AND_DISK)
    raw, _ = group_medians(both, "raw", nearest_centre(centres), len(centres), value_bounds(both, "raw", len(prep.TRIP_FEATURES)))
    both.unpersist()
    distance, fare = (prep.TRIP_FEATURES.index(name) for name in ("trip_distance", "fare_amount"))
    middle = spark.createDataFrame([(c, float(row[distance]), float(row[fare])) for c, row in enumerate(raw)], schema)
    return found.join(F.broadcast(middle), "cluster").select("cluster", "n_trips", "cost", "median_distance", "median_fare")


def trip_cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each k-means cluster of trips with its size, its centre in the units of the features and its busiest pickup zone."""
    points = trip_points(spark, folder)
    _, centres = lloyd(points, "trip_id", first_vectors(points, "trip_id", 10), 10)
    labels = nearest_two(points, "trip_id", range(len(centres)), centres, "sqeuclidean", keep=("pu_location_id", "raw"))
    zones = labels.groupBy("center", F.col("pu_location_id").cast("bigint").alias("zone")) \
        .agg(F.count("*").alias("n"), Summarizer.mean(array_to_vector("raw")).alias("mean"))
    return zones.groupBy(F.col("center").cast("int").alias("cluster")).agg(
        F.sum("n").alias("n_trips"), vector_to_array(Summarizer.mean(F.col("mean"), F.col("n").cast("double"))).alias("center"),
        F.max_by("zone", F.struct("n", -F.col("zone"))).alias("top_pickup_zone"))


def trip_coreset(spark: SparkSession, folder: str) -> DataFrame:
    """At most 4,000 weighted trips that can replace all prepared trips in k-means."""
    points = prep_trips(spark, folder).withColumnRenamed("features", "vec")
    return merged_coreset(points, "trip_id", 4000).select("trip_id", F.col("vec").alias("features"), "weight")
