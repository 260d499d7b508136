"""Geocoding through a zone lookup and polygon centroids of zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A dimension is broadcast only when it is proven to have at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``dim`` only after counting it; a larger dimension
    is left to the planner (shuffle join, with AQE splitting skewed keys)."""
    n = dim.count()
    return F.broadcast(dim) if n <= max_rows else dim


def role(dim: DataFrame, prefix: str) -> DataFrame:
    """The same lookup under prefixed column names, so it can be joined twice."""
    return dim.select(*[F.col(c).alias(f"{prefix}{c}") for c in dim.columns])


def geocode(trips: DataFrame, zones: DataFrame, ends: dict[str, str], how: str = "inner",
            max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach zone coordinates for each end (``{fact_column: prefix}``).

    ``zones`` holds (zone_id, zone_lat, zone_lon) of usable zones. Each end
    joins a renamed copy of it; with ``how='inner'`` trips without a match are
    dropped, with ``how='left'`` they keep null coordinates.
    """
    n = zones.count()
    out = trips
    for fact_col, prefix in ends.items():
        dim = role(zones, prefix)
        dim = F.broadcast(dim) if n <= max_rows else dim
        out = (out.join(dim, F.col(fact_col) == F.col(f"{prefix}zone_id"), how)
               .drop(f"{prefix}zone_id")
               .withColumnRenamed(f"{prefix}zone_lat", f"{prefix}latitude")
               .withColumnRenamed(f"{prefix}zone_lon", f"{prefix}longitude"))
    return out


def polygon_centroids(vertices: DataFrame) -> DataFrame:
    """Area and area-weighted centroid per zone from a vertex table
    (zone_id, ring_id, seq, x, y).

    Vertices follow one another by ``seq``, whatever numbers it skips, and the last
    one of a ring is joined to the first. With w = x*y' - x'*y: area = sum(w)/2,
    cx = sum((x + x')*w) / (3*sum(w)), cy likewise. Counter-clockwise outer rings and
    clockwise holes make holes subtract and islands add. A zone without area has no
    centroid (null).
    """
    v = vertices.select("zone_id", "ring_id", "seq", F.col("x").cast("double").alias("x"),
                        F.col("y").cast("double").alias("y")).dropDuplicates(["zone_id", "ring_id", "seq"])
    ring = Window.partitionBy("zone_id", "ring_id").orderBy("seq")
    edges = v.select("zone_id", "x", "y", *[F.coalesce(F.lead(c).over(ring), F.first(c).over(ring)).alias(f"{c}2") for c in ("x", "y")])
    w = F.col("x") * F.col("y2") - F.col("x2") * F.col("y")
    agg = edges.groupBy("zone_id").agg(
        F.sum(w).alias("sw"),
        F.sum((F.col("x") + F.col("x2")) * w).alias("swx"),
        F.sum((F.col("y") + F.col("y2")) * w).alias("swy"))
    return agg.select("zone_id", (F.col("sw") / 2).alias("area"),
                      F.try_divide("swx", 3 * F.col("sw")).alias("cx"),
                      F.try_divide("swy", 3 * F.col("sw")).alias("cy"))
