"""Spark session settings and the shared working folder.

Every job of the library runs on a plain ``SparkSession``. Two settings matter
for correctness and are pinned here: the session time zone is UTC, so the hour
of a stored wall-clock timestamp is read back unchanged, and the read split
size is fixed, which with a map-only plan also fixes the output file size.

Jobs that write intermediate tables or cut lineage need a folder that every
executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``. Only when the session has none (a local session, as
in tests) does the library create one of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_MAX_PARTITION_BYTES = 256 * 1024 * 1024

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "vecflow",
    max_partition_bytes: int = DEFAULT_MAX_PARTITION_BYTES,
    master: str | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    AQE stays on: it coalesces small shuffle partitions and splits skewed join
    partitions (a pickup zone or a dense star group can hold a large share of
    all rows). ANSI mode stays on; text is parsed with ``try_cast``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.files.maxPartitionBytes", str(max_partition_bytes))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``; on a local session without that
    setting a fresh folder is created and registered as the checkpoint dir.
    A cluster session without it is refused, since a machine-local folder
    would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="vecflow-")
    sc.setCheckpointDir(local)
    spark.conf.set(_CHECKPOINT_KEY, local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """The path of a new folder below the shared folder for one run of one job. The first write
    creates it, in whatever store the shared folder is."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
