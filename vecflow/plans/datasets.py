"""The point sets the clustering and evaluation queries work on, derived from
the raw tables: news vectors, image vectors and 3-D star positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.functions.columns import to_double_array, vector_ok
from vecflow.plans.prep import star_positions
from vecflow.sources.tables import read_stars, table_path

NEWS_DIM = 256
IMAGE_DIM = 512
# Image weight: pixel count relative to a 512 x 512 image.
IMAGE_WEIGHT_PIXELS = 262144.0


def news_points(spark: SparkSession, folder: str, once_per_key: bool = True) -> DataFrame:
    """One point per article with a valid 256-d vector (no null, NaN or
    infinite element): article_id, vec array<double>, label = topic. Repeated rows are
    dropped unless ``once_per_key`` is off."""
    raw = spark.read.parquet(table_path(folder, "news_embeddings"))
    ok = raw.where(vector_ok(F.col("embedding"), NEWS_DIM, reject_infinite=True))
    # vectors travel as they are stored, in half the bytes of doubles
    rows = ok.select("article_id", "embedding", F.col("topic").alias("label"))
    rows = rows.dropDuplicates(["article_id"]) if once_per_key else rows
    return rows.select("article_id", to_double_array(F.col("embedding")).alias("vec"), "label")


def image_points(spark: SparkSession, folder: str, once_per_key: bool = False) -> DataFrame:
    """Image rows with a valid 512-d vector: image_key, vec, label = style and
    weight = width*height/262144 (1.0 when unknown). Repeated rows are kept
    unless ``once_per_key``."""
    raw = spark.read.parquet(table_path(folder, "image_embeddings"))
    ok = raw.where(vector_ok(F.col("embedding"), IMAGE_DIM, reject_infinite=True))
    w = F.coalesce(F.col("width").cast("double") * F.col("height").cast("double") / F.lit(IMAGE_WEIGHT_PIXELS),
                   F.lit(1.0))
    out = ok.select("image_key", to_double_array(F.col("embedding")).alias("vec"),
                    F.col("style").alias("label"), w.alias("weight"))
    return out.dropDuplicates(["image_key"]) if once_per_key else out


def star_xyz(spark: SparkSession, folder: str) -> DataFrame:
    """One 3-D position per star: source_id, x, y, z (parsecs)."""
    stars = read_stars(spark, table_path(folder, "star_sources"))
    return star_positions(stars).dropDuplicates(["source_id"])


def star_xyz_points(spark: SparkSession, folder: str) -> DataFrame:
    xyz = star_xyz(spark, folder)
    return xyz.select("source_id", F.array("x", "y", "z").alias("vec"), "x", "y", "z")
