"""Scans and sinks of the raw and prepared tables.

Each reader selects only the columns a job uses and casts them to one
canonical type straight after the scan, so Catalyst prunes the Parquet read to
those columns and pushes the filters of the job down to the scan.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vecflow.functions.columns import col, parse_number

STAR_COLUMNS = ("ra", "dec", "parallax", "pmra", "pmdec", "teff_gspphot", "logg_gspphot", "mh_gspphot")

# Canonical trip schema: (output name, input name, type)
TRIP_SCHEMA = (
    ("trip_id", "trip_id", "bigint"),
    ("pickup_ts", "tpep_pickup_datetime", "timestamp"),
    ("pu_location_id", "pulocationid", "bigint"),
    ("do_location_id", "dolocationid", "bigint"),
    ("trip_distance", "trip_distance", "double"),
    ("fare_amount", "fare_amount", "double"),
    ("passenger_count", "passenger_count", "double"),
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_parquet_cast(spark: SparkSession, path: str | Sequence[str], columns: Iterable[str],
                      to: str = "double", keep: Sequence[str] = ()) -> DataFrame:
    """Read only ``keep`` and ``columns``, casting every column of ``columns`` to ``to``."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    return df.select(*[col(k) for k in keep], *[col(c).cast(to).alias(c) for c in columns])


def read_stars(spark: SparkSession, path: str) -> DataFrame:
    """source_id and the eight used star columns as double."""
    return read_parquet_cast(spark, path, STAR_COLUMNS, keep=("source_id",))


def _canonical(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The used columns that ``df`` has, in their canonical types."""
    there = {c.lower() for c in df.columns}
    return df.select(*[col(src).cast(t).alias(out) for out, src, t in TRIP_SCHEMA if src in there],
                     *[col(c) for c in extra if c.lower() in there])


def _schema_groups(spark: SparkSession, files: list[str]) -> list[tuple[str, list[str]]]:
    """Files whose columns have the same types, with their common schema.

    Spark reads the footers of a whole list in one job and refuses a list whose types
    conflict; such a list is halved. Types drift at a few points of a sorted list of monthly
    files, so the number of jobs grows with those points, not with the files."""
    try:
        return [(spark.read.option("mergeSchema", "true").parquet(*files).schema.json(), files)]
    except (Py4JJavaError, PySparkException) as error:
        if len(files) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    half = len(files) // 2
    return _schema_groups(spark, files[:half]) + _schema_groups(spark, files[half:])


def read_trips(spark: SparkSession, paths: str | Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Trip files whose physical types drift, in one canonical schema.

    Files of the same types are read by one scan and cast, and the scans are stacked by
    column name. A data set of hundreds of monthly files thus becomes a handful of scans.
    A file without one of the columns has nulls there. Reading fails when no file matches,
    or when no file has a column.
    """
    plist = [paths] if isinstance(paths, str) else list(paths)
    files = _list_files(spark, plist)
    if not files:
        raise FileNotFoundError(f"no trip files match {plist}")
    groups: dict[str, list[str]] = {}
    for schema, members in _schema_groups(spark, files):
        groups.setdefault(schema, []).extend(members)
    parts = [_canonical(spark.read.schema(T.StructType.fromJson(json.loads(s))).parquet(*fs), extra)
             for s, fs in sorted(groups.items())]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.select(*[out for out, _, _ in TRIP_SCHEMA], *[col(c) for c in extra])


def _list_files(spark: SparkSession, patterns: Sequence[str]) -> list[str]:
    """Data files below the given paths or globs, sorted, via the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out: list[str] = []
    for p in patterns:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        stats = fs.globStatus(hp) or []
        for st in stats:
            if st.isDirectory():
                it = fs.listFiles(st.getPath(), True)
                while it.hasNext():
                    f = it.next().getPath()
                    name = f.getName()
                    if not name.startswith(("_", ".")):
                        out.append(f.toString())
            else:
                out.append(st.getPath().toString())
    return sorted(set(out))


def union_trip_tables(recent: DataFrame, legacy: DataFrame) -> DataFrame:
    """The two trip tables stacked by column name with a source tag."""
    cols = ["trip_id", "source_file", "pulocationid", "dolocationid"]
    a = recent.select(F.lit("recent").alias("source"), *[F.col(c) for c in cols])
    b = legacy.select(*[F.col(c) for c in reversed(cols)], F.lit("legacy").alias("source"))
    out = a.unionByName(b)
    return out.select("source", F.col("trip_id").cast("bigint").alias("trip_id"), "source_file",
                      F.col("pulocationid").cast("bigint").alias("pulocationid"),
                      F.col("dolocationid").cast("bigint").alias("dolocationid"))


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The text zone lookup with numeric id and coordinates (null where unusable): Parquet, or
    CSV with a header where the path ends in ``.csv``."""
    z = spark.read.option("header", "true").csv(path) if path.endswith(".csv") else spark.read.parquet(path)
    return z.select(F.col("locationid").try_cast("bigint").alias("zone_id"), "borough", "zone",
                    parse_number(F.col("lat")).alias("lat"), parse_number(F.col("lon")).alias("lon"))


def usable_zones(zones: DataFrame) -> DataFrame:
    """Zones whose centroid is known: (zone_id, zone_lat, zone_lon)."""
    return (zones.where(F.col("zone_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("zone_id", F.col("lat").alias("zone_lat"), F.col("lon").alias("zone_lon")))


def read_csv_cast(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Headed CSV read as text and cast column by column; bad text becomes null."""
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    out = []
    for name, typ in columns.items():
        c = col(name)
        if typ == "double":
            out.append(parse_number(c).alias(name))
        else:
            out.append(F.trim(c).try_cast(typ).alias(name))
    return raw.select(*out)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Snappy Parquet, replacing earlier output. Files appear only at job
    commit; a folder without ``_SUCCESS`` is an incomplete run."""
    w = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds the success marker of a finished write."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hp = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    return bool(hp.getFileSystem(conf).exists(hp))


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_parquet`, refusing unfinished output."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no finished output")
    return spark.read.parquet(path)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path``, and the path for it."""
    hp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hp


def _versions(spark: SparkSession, folder: str) -> list[str]:
    fs, root = _file_system(spark, folder)
    names = [st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()] if fs.exists(root) else []
    return sorted(n for n in names if n.startswith("version-"))


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """A path for tables that belong together and replace what ``folder`` held before.

    The tables written below it become the content of ``folder`` when the block ends without
    an error: one empty file marks the version as finished. Readers take the newest finished
    version, so they see the old tables or the new ones, never a mixture, and a stopped run
    leaves the old ones whole. Older versions stay until someone deletes them."""
    earlier = _versions(spark, folder)
    number = int(earlier[-1].split("-")[1]) + 1 if earlier else 1
    version = f"{folder.rstrip('/')}/version-{number:08d}-{uuid.uuid4().hex[:8]}"
    yield version
    fs, marker = _file_system(spark, f"{version}/_SUCCESS")
    fs.createNewFile(marker)


def published(spark: SparkSession, folder: str) -> str | None:
    """The newest finished version below ``folder``; None if there is none."""
    finished = (f"{folder.rstrip('/')}/{name}" for name in reversed(_versions(spark, folder)))
    return next((path for path in finished if is_complete(spark, path)), None)


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the newest finished version, refusing a folder without any."""
    version = published(spark, folder)
    if version is None:
        raise FileNotFoundError(f"{folder} holds no finished output")
    return spark.read.parquet(f"{version}/{name}")
