"""Structured Streaming versions of the preparation and report jobs.

Each job reads its table as a file stream, writes through a sink with a
checkpoint, and runs with an ``availableNow`` trigger: it processes what has
arrived and stops. Run again with the same checkpoint, it picks up only new
files, so a restart neither loses nor repeats a row. The file sink commits
files through its metadata log, so readers never see a half-written batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.operators.clean import vector_ok
from vecflow.operators.features import Scaling, pack
from vecflow.operators.vectors import broadcast, distances, stack
from vecflow.plans import experiments as ex
from vecflow.plans import prep
from vecflow.sources.tables import TRIP_SCHEMA, is_complete, write_parquet


def file_stream(spark: SparkSession, path: str, max_files: int = 1000) -> DataFrame:
    """A Parquet table, one file or a folder of part files, read as a stream (schema from the files)."""
    schema = spark.read.parquet(path).schema
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isFile():
        folder, name = path.rstrip("/").rsplit("/", 1)
        return spark.readStream.schema(schema).option("pathGlobFilter", name) \
            .option("maxFilesPerTrigger", max_files).parquet(folder)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def run_append(df: DataFrame, out: str, checkpoint: str) -> None:
    """Append a streaming frame to a Parquet table until the input is drained."""
    q = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint) \
        .outputMode("append").trigger(availableNow=True).start()
    q.awaitTermination()


def clean_news_stream(spark: SparkSession, news_path: str, out: str, checkpoint: str, dim: int = 256) -> DataFrame:
    """Kept news vectors appended as they arrive; returns the output table."""
    src = file_stream(spark, news_path)
    kept = src.where(vector_ok(F.col("embedding"), dim)).select(
        "article_id", F.col("embedding").cast("array<float>").alias("emb"))
    run_append(kept, out, checkpoint)
    return spark.read.parquet(out)


def _canonical_stream(src: DataFrame) -> DataFrame:
    return src.select(*[F.col(s).cast(t).alias(o) for o, s, t in TRIP_SCHEMA])


def trip_features_stream(spark: SparkSession, trips_path: str, zones_path: str, out: str,
                         checkpoint: str) -> DataFrame:
    """Raw (unscaled) 10-feature rows of arriving trips; the zone lookup is a
    static, size-checked broadcast side."""
    trips = _canonical_stream(file_stream(spark, trips_path))
    zones, n = prep.zone_points(spark, zones_path)
    feats = prep.trip_feature_rows(trips, zones, n, keep=("trip_id",), how="inner")
    run_append(pack(feats, prep.TRIP_FEATURES, keep=("trip_id",)), out, checkpoint)
    return spark.read.parquet(out)


def assign_trips_stream(spark: SparkSession, trips_path: str, zones_path: str, centres: np.ndarray,
                        scaling: Scaling, out: str, checkpoint: str) -> DataFrame:
    """Arriving trips scaled with the statistics of the fitted data and
    assigned to the nearest of the given centres: (trip_id, cluster, distance)."""
    trips = _canonical_stream(file_stream(spark, trips_path))
    zones, n = prep.zone_points(spark, zones_path)
    feats = prep.trip_feature_rows(trips, zones, n, keep=("trip_id",), how="inner")
    scaled = feats.select("trip_id", scaling.vector().alias("vec"))
    bc = broadcast(spark, centres)

    def assign(it):
        for pdf in it:
            C = bc.value
            D = distances(stack(pdf["vec"], C.shape[1]), C)
            near = np.argmin(D, axis=1) if len(pdf) else np.empty(0, dtype=np.int64)
            yield pd.DataFrame({"trip_id": pdf["trip_id"], "cluster": near.astype(np.int32),
                                "distance": D[np.arange(len(pdf)), near] if len(pdf) else []})

    labelled = scaled.mapInPandas(assign, "trip_id bigint, cluster int, distance double")
    run_append(labelled, out, checkpoint)
    return spark.read.parquet(out)


def _latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete ``v=<batch>`` folder below ``folder``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return None
    best = None
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            b = int(name[2:])
            best = b if best is None or b > best else best
    return None if best is None else f"{folder}/v={best:012d}"


def reports_stream(spark: SparkSession, reports_path: str, out: str, checkpoint: str) -> DataFrame:
    """Upsert the latest parsable report per run as reports stream in.

    Each micro-batch merges its reports with the current winners (latest
    received_at, then larger report_id, whatever the arrival order) and
    writes a new version of the winners and of the long results table under
    the batch id; a replayed batch rewrites the same version, so a restart
    gives the same final table. Unparsable reports go to a quarantine
    folder per batch."""
    winners_dir, results_dir, bad_dir = f"{out}/winners", f"{out}/results", f"{out}/quarantine"

    def merge(batch: DataFrame, batch_id: int) -> None:
        res_v = f"{results_dir}/v={batch_id:012d}"
        win_v = f"{winners_dir}/v={batch_id:012d}"
        if is_complete(spark, res_v):
            return
        if not is_complete(spark, win_v):
            parsed = ex.parse_reports(batch)
            write_parquet(ex.quarantined(parsed), f"{bad_dir}/batch={batch_id:012d}")
            fresh = parsed.where("_ok").select(F.col("j.runId").alias("run_id"), "j", "received_at", "report_id")
            prev_path = _latest_version(spark, winners_dir)
            pool = fresh if prev_path is None else spark.read.parquet(prev_path).unionByName(fresh)
            merged = pool.groupBy("run_id").agg(
                F.max_by(F.struct("j", "received_at", "report_id"), F.struct("received_at", "report_id")).alias("w")) \
                .select("run_id", F.col("w.j").alias("j"), F.col("w.received_at").alias("received_at"),
                        F.col("w.report_id").alias("report_id"))
            write_parquet(merged, win_v)
        write_parquet(ex.flatten_metrics(spark.read.parquet(win_v)), res_v)

    src = file_stream(spark, reports_path)
    q = src.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    latest = _latest_version(spark, results_dir)
    if latest is None:
        return spark.createDataFrame([], "run_id string, experiment_name string, algorithm string, rep int, "
                                         "metric string, label string, value double")
    return spark.read.parquet(latest)
