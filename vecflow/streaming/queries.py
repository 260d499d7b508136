"""Streaming queries over a data folder; each drains its stream, stops, and
returns the output table. Restarting one with the same checkpoint adds
nothing that was already written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.operators.kmeans import lloyd
from vecflow.operators.vectors import collect_block
from vecflow.plans import prep
from vecflow.session import run_dir
from vecflow.sources.tables import table_path
from vecflow.streaming import jobs


def stream_clean_news_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Kept 256-d news vectors, appended as the table streams in."""
    base = run_dir(spark, "stream_news")
    return jobs.clean_news_stream(spark, table_path(folder, "news_embeddings"), f"{base}/out", f"{base}/checkpoint")


def stream_trip_features(spark: SparkSession, folder: str) -> DataFrame:
    """Raw 10-feature rows of trip_records as they stream in."""
    base = run_dir(spark, "stream_trips")
    return jobs.trip_features_stream(spark, table_path(folder, "trip_records"), table_path(folder, "taxi_zones"),
                                     f"{base}/out", f"{base}/checkpoint")


def stream_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The latest report per run, upserted as reports stream in, as long rows."""
    base = run_dir(spark, "stream_reports")
    return jobs.reports_stream(spark, table_path(folder, "run_reports"), f"{base}/out", f"{base}/checkpoint")


def stream_assign_trips(spark: SparkSession, folder: str, k: int = 10, rounds: int = 10) -> DataFrame:
    """k-means (k 10, 10 Lloyd rounds from the 10 smallest trip ids) fitted on
    prepared trips; arriving trip_records rows are scaled the same way and
    assigned to the nearest fitted centre."""
    base = run_dir(spark, "stream_assign")
    trips = [table_path(folder, "trip_records"), table_path(folder, "trip_records_legacy")]
    zones = table_path(folder, "taxi_zones")
    res = prep.prep_trips(spark, trips, zones, f"{base}/prepared")
    feats = res.features.select("trip_id", F.col("features").alias("vec"))
    _, C0 = collect_block(feats.dropDuplicates(["trip_id"]).orderBy("trip_id").limit(k), "trip_id", max_rows=k)
    _, C = lloyd(feats, "trip_id", C0, rounds)
    return jobs.assign_trips_stream(spark, table_path(folder, "trip_records"), zones, C, res.scaling,
                                    f"{base}/out", f"{base}/checkpoint")
