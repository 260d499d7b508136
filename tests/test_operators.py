"""Operators on hand-made frames with odd rows: nulls, NaN, Infinity, wrong
lengths, constant and one-row columns, polygons with holes and islands."""

import hashlib
import json
import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from vecflow.functions.columns import hash_uniform, parse_number, vector_ok
from vecflow.operators.evaluate import silhouette
from vecflow.operators.features import standardize
from vecflow.operators.geo import polygon_centroids
from vecflow.plans import prep
from vecflow.plans.prep import prep_stars
from vecflow.streaming.jobs import file_stream, run_append
from vecflow.sources.tables import read_trips


def test_parse_number(spark):
    df = spark.createDataFrame([(" 52.3 ",), ("4,96",), ("",), ("N/A",), ("1e3",), (None,), ("-.5",), ("NaN",)], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    assert got == [52.3, None, None, None, 1000.0, None, -0.5, None]


def test_vector_ok(spark):
    inf, nan = float("inf"), float("nan")
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, None), (3, [1.0]), (4, [nan, 1.0]), (5, [inf, 1.0]),
                                (6, [None, 1.0]), (7, [1.0, 2.0, 3.0])], "id int, v array<double>")
    keep = [r[0] for r in df.where(vector_ok(F.col("v"), 2)).orderBy("id").collect()]
    strict = [r[0] for r in df.where(vector_ok(F.col("v"), 2, reject_infinite=True)).orderBy("id").collect()]
    assert keep == [1, 5]
    assert strict == [1]


def test_standardize_guards(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0, 1.0), (2, 5.0, 3.0, float("inf"))], "id int, c double, x double, i double")
    rows = {r["id"]: r for r in standardize(df, ["c", "x", "i"], keep=["id"]).collect()}
    assert rows[1]["c"] == 0.0 and rows[2]["c"] == 0.0
    assert rows[1]["x"] == pytest.approx(-1 / math.sqrt(2))
    one = spark.createDataFrame([(1, 7.0)], "id int, c double")
    assert standardize(one, ["c"], keep=["id"]).first()["c"] == 0.0
    empty = spark.createDataFrame([], "id int, c double")
    assert standardize(empty, ["c"], keep=["id"]).count() == 0


def _square(zone, ring, x0, y0, s, hole=False):
    pts = [(x0, y0), (x0 + s, y0), (x0 + s, y0 + s), (x0, y0 + s), (x0, y0)]
    if hole:
        pts = pts[::-1]
    return [(zone, ring, hole, i, float(x), float(y)) for i, (x, y) in enumerate(pts)]


def test_polygon_centroids_holes_and_islands(spark):
    rows = (_square(1, 0, 0, 0, 4) + _square(1, 1, 1, 1, 1, hole=True)
            + _square(2, 0, 0, 0, 2) + _square(2, 1, 10, 0, 2))
    df = spark.createDataFrame(rows, "zone_id bigint, ring_id int, is_hole boolean, seq int, x double, y double")
    got = {r["zone_id"]: r for r in polygon_centroids(df).collect()}
    assert got[1]["area"] == pytest.approx(15.0)
    assert got[1]["cx"] == pytest.approx((16 * 2 - 1 * 1.5) / 15)
    assert got[2]["area"] == pytest.approx(8.0)
    assert got[2]["cx"] == pytest.approx(6.0) and got[2]["cy"] == pytest.approx(1.0)


def test_hash_uniform_matches_md5(spark):
    r = spark.range(1).select(hash_uniform(F.lit(12345), 42).alias("u")).first()["u"]
    assert r == int(hashlib.md5(b"12345:42").hexdigest()[:8], 16) / 2 ** 32


def test_read_trips_needs_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_trips(spark, str(tmp_path / "none-*.parquet"))


def test_read_trips_of_drifting_types(spark, tmp_path):
    columns = "trip_id, timestamp'2024-01-02 03:04:05' tpep_pickup_datetime, 7 dolocationid, 1.5D trip_distance, 9.0D fare_amount"
    months = ["1 passenger_count, 4 PULocationID", "1 passenger_count, 5 PULocationID", "1.0D passenger_count, 6L PULocationID", "7L PULocationID", "1.0D passenger_count, 8L PULocationID"]
    for n, more in enumerate(months):
        spark.range(n, n + 1).toDF("trip_id").selectExpr(*columns.split(", "), *more.split(", ")).write.parquet(str(tmp_path / f"month={n}"))
    trips = read_trips(spark, str(tmp_path / "month=*"))
    assert sorted((r.trip_id, r.pu_location_id, r.passenger_count) for r in trips.collect()) == [(0, 4, 1.0), (1, 5, 1.0), (2, 6, 1.0), (3, 7, None), (4, 8, 1.0)]
    assert len(trips._jdf.queryExecution().analyzed().collectLeaves().toString().split("Relation")) - 1 == 2
    with pytest.raises(AnalysisException):
        read_trips(spark, str(tmp_path / "month=3"))


def test_parallax_zero_is_dropped(spark, tmp_path):
    star = dict(ra=10.0, dec=20.0, pmra=1.0, pmdec=2.0, teff_gspphot=5000.0, logg_gspphot=4.0, mh_gspphot=0.1)
    rows = [{"source_id": n, "parallax": p, **star, "pmra": float(n)} for n, p in enumerate([10.0, 0.0, -1.0, None, float("nan"), 20.0])]
    schema = "source_id long, parallax double, " + ", ".join(f"{c} double" for c in star)
    spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema).write.parquet(str(tmp_path / "stars"))
    done = prep_stars(spark, str(tmp_path / "stars"), str(tmp_path / "out"))
    assert sorted(r.source_id for r in done.features.collect()) == [0, 5]
    assert {6, 2, 4} <= set(done.audit.first().asDict().values())


def test_polygon_with_gaps_in_its_numbering(spark):
    square = [(1, 0, 0, 0.0, 0.0), (1, 0, 1, 2.0, 0.0), (1, 0, 5, 2.0, 2.0), (1, 0, 9, 0.0, 2.0)]
    flat = [(2, 0, n, float(n), 0.0) for n in range(3)]
    got = {r.zone_id: (r.area, r.cx, r.cy) for r in polygon_centroids(spark.createDataFrame(square + flat, "zone_id long, ring_id int, seq int, x double, y double")).collect()}
    assert got == {1: (4.0, 1.0, 1.0), 2: (0.0, None, None)}


def test_numbers_padded_with_any_white_space(spark):
    rows = spark.createDataFrame([("\t4.5 \n",), (" 7",), ("4,5",), ("",)], "t string").select(parse_number(F.col("t")).alias("v")).collect()
    assert [r.v for r in rows] == [4.5, 7.0, None, None]


def test_stream_of_a_folder_table(spark, tmp_path):
    spark.range(10).repartition(3).write.parquet(str(tmp_path / "t.parquet"))
    run_append(file_stream(spark, str(tmp_path / "t.parquet")), str(tmp_path / "out"), str(tmp_path / "state"))
    spark.range(10, 14).write.mode("append").parquet(str(tmp_path / "t.parquet"))
    run_append(file_stream(spark, str(tmp_path / "t.parquet")), str(tmp_path / "out"), str(tmp_path / "state"))
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == list(range(14))


def test_embedding_cleaning_is_map_only(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/news_embeddings.parquet")
    plan = raw.where(vector_ok(F.col("embedding"), 256)).select("article_id", "embedding")._jdf \
        .queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_trip_zones_are_broadcast(spark, small_dir):
    trips = prep.read_all_trips(spark, [f"{small_dir}/trip_records.parquet", f"{small_dir}/trip_records_legacy.parquet"])
    zones, n = prep.zone_points(spark, f"{small_dir}/taxi_zones.parquet")
    plan = prep.trip_feature_rows(trips, zones, n)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_silhouette_takes_fifty_thousand_points(spark):
    """Two tight pairs of labels on a line; beyond the limit an unsampled request is refused."""
    def line(n):
        return spark.range(n).select("id", (F.col("id") % 2).cast("string").alias("label"), F.array((F.col("id") % 2 * 100).cast("double")).alias("vec"))

    assert silhouette(line(20_001), "id", None).first()[0] == 1.0
    with pytest.raises(ValueError):
        silhouette(line(50_001), "id", None)
