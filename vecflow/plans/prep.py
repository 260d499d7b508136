"""Preparation jobs: raw star, trip and embedding tables to clean feature vectors.

Each job is two scans of the column-pruned input and no shuffle of the facts:
one aggregate pass yields the audit counts and the feature statistics (one
row, brought to the driver), and one map-only pass scales, packs and writes.
The zone lookup is broadcast after its size is checked, so the trip facts
are never shuffled, whatever the skew of the pickup zones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.functions.columns import cartesian, cyclic, hour_of_day, is_number, weekday_from_sunday
from vecflow.operators.clean import all_numbers, open_interval, vector_ok
from vecflow.operators.features import Scaling, moments, pack
from vecflow.operators.geo import BROADCAST_MAX_ROWS, role
from vecflow.sources.tables import STAR_COLUMNS, new_version, read_stars, read_trips, read_written, read_zones, \
    usable_zones, write_parquet

STAR_FEATURES = ("X", "Y", "Z", "pmra", "pmdec", "teff_gspphot", "logg_gspphot", "mh_gspphot")
TRIP_FEATURES = ("hour_sin", "hour_cos", "dow_sin", "dow_cos", "pickup_latitude", "pickup_longitude",
                 "dropoff_latitude", "dropoff_longitude", "trip_distance", "fare_amount")
TRIP_VALUE_COLUMNS = ("pickup_ts", "pu_location_id", "do_location_id", "trip_distance", "fare_amount",
                      "passenger_count")
MAX_TRIP_DISTANCE = 100.0
MAX_FARE = 500.0


@dataclass
class PrepResult:
    """Written features and their audit row, both read back from the files. ``path`` is the
    folder of the features."""
    features: DataFrame
    audit: DataFrame
    path: str
    scaling: Scaling | None = None


def write_prepared(rows: DataFrame, dataset: str, n_input: int, out_path: str, scaling: Scaling | None = None,
                   **facts: int) -> PrepResult:
    """Write prepared rows and their audit row as the new content of ``out_path``.

    The audit row has the dataset, its input rows, the kept rows as counted in the written
    files, the dropped rows, and ``facts``. ``read_published`` reads either table later."""
    spark = rows.sparkSession
    with new_version(spark, out_path) as version:
        write_parquet(rows, f"{version}/features")
        features = read_written(spark, f"{version}/features")
        counts = features.agg(F.count("*").alias("kept_rows")).select(
            F.lit(dataset).alias("dataset"), F.lit(n_input).cast("bigint").alias("input_rows"), "kept_rows",
            (F.lit(n_input) - F.col("kept_rows")).cast("bigint").alias("dropped_rows"),
            *[F.lit(value).alias(name) for name, value in facts.items()])
        write_parquet(counts, f"{version}/audit")
    return PrepResult(features, spark.read.parquet(f"{version}/audit"), f"{version}/features", scaling)


# ---------------------------------------------------------------- stars

def star_kept(df: DataFrame) -> Column:
    """Kept star: none of the eight used columns null or NaN, parallax > 0."""
    return all_numbers(STAR_COLUMNS) & (F.col("parallax") > 0)


def with_cartesian(df: DataFrame) -> DataFrame:
    x, y, z = cartesian(F.col("ra"), F.col("dec"), F.col("parallax"))
    return df.withColumn("X", x).withColumn("Y", y).withColumn("Z", z)


def star_positions(stars: DataFrame) -> DataFrame:
    """(source_id, x, y, z) of stars with a usable position and parallax > 0."""
    ok = is_number(F.col("ra")) & is_number(F.col("dec")) & is_number(F.col("parallax")) & (F.col("parallax") > 0)
    x, y, z = cartesian(F.col("ra"), F.col("dec"), F.col("parallax"))
    return stars.where(ok).select("source_id", x.alias("x"), y.alias("y"), z.alias("z"))


def star_feature_rows(stars: DataFrame) -> DataFrame:
    """Kept stars with the eight unscaled features (source_id first)."""
    return with_cartesian(stars.where(star_kept(stars))).select("source_id", *STAR_FEATURES)


def prep_stars(spark: SparkSession, stars_path: str, out_path: str) -> PrepResult:
    """Star catalogue to standardized 8-feature vectors, written as Parquet."""
    stars = read_stars(spark, stars_path)
    feats = with_cartesian(stars)
    kept = star_kept(stars)
    n_input, measured = feats.agg(F.count("*"), moments(STAR_FEATURES, among=kept)).first()
    scaling = Scaling(tuple(measured))
    rows = feats.where(kept).select("source_id", scaling.vector().alias("features"))
    return write_prepared(rows, "stars", n_input, out_path, scaling)


# ---------------------------------------------------------------- trips

def trip_valid(df: DataFrame) -> Column:
    """Six values present, distance and fare inside their strict bounds, passengers > 0."""
    return (all_numbers(TRIP_VALUE_COLUMNS[1:]) & F.col("pickup_ts").isNotNull()
            & open_interval(F.col("trip_distance"), 0.0, MAX_TRIP_DISTANCE)
            & open_interval(F.col("fare_amount"), 0.0, MAX_FARE)
            & (F.col("passenger_count") > 0))


def with_cyclic_time(df: DataFrame, ts: str = "pickup_ts") -> DataFrame:
    hs, hc = cyclic(hour_of_day(F.col(ts)), 24)
    ds, dc = cyclic(weekday_from_sunday(F.col(ts)), 7)
    return df.withColumn("hour_sin", hs).withColumn("hour_cos", hc).withColumn("dow_sin", ds).withColumn("dow_cos", dc)


def read_all_trips(spark: SparkSession, trip_paths: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    return read_trips(spark, list(trip_paths), extra)


def zone_points(spark: SparkSession, zones_path: str) -> tuple[DataFrame, int]:
    """Usable zones and their row count (the count bounds the broadcast)."""
    z = usable_zones(read_zones(spark, zones_path))
    return z, z.count()


def _zone_side(zones: DataFrame, n: int, prefix: str) -> DataFrame:
    dim = role(zones, prefix)
    return F.broadcast(dim) if n <= BROADCAST_MAX_ROWS else dim


def geocoded_trips(trips: DataFrame, zones: DataFrame, n_zones: int, how: str = "inner") -> DataFrame:
    """Both trip ends joined to the zone lookup (used twice under two names)."""
    pu = _zone_side(zones, n_zones, "pu_")
    do = _zone_side(zones, n_zones, "do_")
    out = trips.join(pu, F.col("pu_location_id") == F.col("pu_zone_id"), how) \
        .join(do, F.col("do_location_id") == F.col("do_zone_id"), how)
    return out.select(*trips.columns,
                      F.col("pu_zone_lat").alias("pickup_latitude"), F.col("pu_zone_lon").alias("pickup_longitude"),
                      F.col("do_zone_lat").alias("dropoff_latitude"), F.col("do_zone_lon").alias("dropoff_longitude"),
                      F.col("pu_zone_id").isNotNull().alias("_pu_ok"), F.col("do_zone_id").isNotNull().alias("_do_ok"))


def trip_feature_rows(trips: DataFrame, zones: DataFrame, n_zones: int, keep: Sequence[str] = ("trip_id",),
                      how: str = "inner") -> DataFrame:
    """Valid trips with both ends geocoded and the ten unscaled features.

    With ``how='left'`` every input row stays, and ``_kept`` tells whether the
    job keeps it (valid values and both zones usable)."""
    valid = trips.withColumn("_valid", trip_valid(trips))
    if how == "inner":
        valid = valid.where(F.col("_valid"))
    geo = with_cyclic_time(geocoded_trips(valid, zones, n_zones, how))
    kept = F.col("_valid") & F.col("_pu_ok") & F.col("_do_ok")
    return geo.select(*keep, *TRIP_FEATURES, kept.alias("_kept"))


def prep_trips(spark: SparkSession, trip_paths: Sequence[str], zones_path: str, out_path: str) -> PrepResult:
    """Trip records of drifting types to standardized 10-feature vectors."""
    trips = read_all_trips(spark, trip_paths)
    zones, n_zones = zone_points(spark, zones_path)
    every = trip_feature_rows(trips, zones, n_zones, how="left")
    n_input, measured = every.agg(F.count("*"), moments(TRIP_FEATURES, among=F.col("_kept"))).first()
    scaling = Scaling(tuple(measured))
    kept = trip_feature_rows(trips, zones, n_zones, how="inner")
    return write_prepared(kept.select("trip_id", scaling.vector().alias("features")), "trips", n_input, out_path, scaling)


# ---------------------------------------------------------------- embeddings

def clean_embeddings(spark: SparkSession, path: str, column: str, dim: int, out_path: str,
                     keep: Sequence[str], dataset: str, reject_infinite: bool = False) -> PrepResult:
    """Keep vectors of exactly ``dim`` elements with no null or NaN element,
    written as array<float> ``emb``. The plan is map-only (no exchange); the
    kept count is taken from the written files."""
    from vecflow.functions.columns import col
    raw = spark.read.parquet(path)
    v = col(column)
    out = raw.where(vector_ok(v, dim, reject_infinite)).select(*[col(k) for k in keep],
                                                                v.cast("array<float>").alias("emb"))
    return write_prepared(out, dataset, raw.count(), out_path, dim=dim)


# ---------------------------------------------------------------- monthly, resumable

def _done_months(spark: SparkSession, out_root: str) -> list[str]:
    """Months whose folder already exists below ``out_root`` (a partition
    folder appears only when its write commits)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(out_root)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    done = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("source_file="):
            done.append(unquote(name[len("source_file="):]))
    return done


def monthly_trip_prep(spark: SparkSession, trip_paths: Sequence[str], zones_path: str, out_root: str,
                      standardize: bool = True) -> DataFrame:
    """Prepare trips into one folder per source file, redoing only months
    whose folder is missing, so a stopped run can resume.

    The statistics come from all months together (one aggregate pass), so
    resumed and single runs write equal features. Months are written with
    dynamic partition overwrite: each month's folder is replaced whole at
    commit, and a rerun skips months already present. Returns one row per
    source_file: source_file, input_rows, kept_rows (kept counted on the
    written folders)."""
    trips = read_all_trips(spark, trip_paths, extra=("source_file",))
    zones, n_zones = zone_points(spark, zones_path)
    every = trip_feature_rows(trips, zones, n_zones, keep=("trip_id", "source_file"), how="left")
    counts = every.groupBy("source_file").agg(F.count(F.lit(1)).alias("input_rows"))
    done = _done_months(spark, out_root)
    todo = trips.where(~F.col("source_file").isin(done)) if done else trips
    kept = trip_feature_rows(todo, zones, n_zones, keep=("trip_id", "source_file"), how="inner")
    if standardize:
        scaling = Scaling(tuple(every.agg(moments(TRIP_FEATURES, among=F.col("_kept"))).first()[0]))
        packed = kept.select("trip_id", "source_file", scaling.vector().alias("features"))
    else:
        packed = pack(kept, TRIP_FEATURES, keep=("trip_id", "source_file"))
    packed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "snappy") \
        .partitionBy("source_file").parquet(out_root)
    written = spark.read.option("basePath", out_root).schema("trip_id bigint, features array<double>, source_file string") \
        .parquet(out_root)
    kept_counts = written.groupBy("source_file").agg(F.count(F.lit(1)).alias("kept_rows"))
    return counts.join(kept_counts, "source_file", "left").select(
        "source_file", "input_rows", F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows"))
