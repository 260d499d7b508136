"""Queries over the raw tables of a data folder: scans, filters, joins,
features and the preparation jobs. Each takes (spark, folder) where the
folder holds one Parquet file per table, and returns a DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over views named
like the tables; the tests compare each query with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecflow.functions.columns import is_number
from vecflow.operators.clean import all_numbers, open_interval, vector_ok
from vecflow.operators.features import moments, pack, standardize, unpack_positions
from vecflow.operators.geo import polygon_centroids
from vecflow.plans import prep
from vecflow.session import run_dir
from vecflow.sources.tables import STAR_COLUMNS, new_version, read_parquet_cast, read_stars, read_written, read_zones, \
    table_path, union_trip_tables, usable_zones, write_parquet


def _trip_paths(folder: str) -> list[str]:
    return [table_path(folder, "trip_records"), table_path(folder, "trip_records_legacy")]


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return prep.read_all_trips(spark, _trip_paths(folder))


# Shared SQL pieces: both trip tables in the canonical schema, and usable zones.
_TRIPS_SQL = """
trips as (
  select trip_id, tpep_pickup_datetime::timestamp pickup_ts, pulocationid::bigint pu_location_id,
         dolocationid::bigint do_location_id, trip_distance::double trip_distance,
         fare_amount::double fare_amount, passenger_count::double passenger_count
  from trip_records
  union all
  select trip_id, tpep_pickup_datetime::timestamp, pulocationid::bigint, dolocationid::bigint,
         trip_distance::double, fare_amount::double, passenger_count::double
  from trip_records_legacy)"""

_NUM = "case when regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') then regexp_replace({c}, '^\\s+|\\s+$', '', 'g')::double end"

_ZONES_SQL = f"""
zones_all as (
  select try_cast(locationid as bigint) zone_id, borough, zone, {_NUM.format(c='lat')} lat, {_NUM.format(c='lon')} lon
  from taxi_zones),
zones as (select zone_id, lat zone_lat, lon zone_lon from zones_all
          where zone_id is not null and lat is not null and lon is not null)"""

_KEPT_TRIPS_SQL = f"""{_TRIPS_SQL},{_ZONES_SQL},
kept as (
  select t.*, p.zone_lat pickup_latitude, p.zone_lon pickup_longitude,
         d.zone_lat dropoff_latitude, d.zone_lon dropoff_longitude
  from trips t join zones p on t.pu_location_id = p.zone_id join zones d on t.do_location_id = d.zone_id
  where t.pickup_ts is not null and t.pu_location_id is not null and t.do_location_id is not null
    and t.trip_distance is not null and not isnan(t.trip_distance)
    and t.fare_amount is not null and not isnan(t.fare_amount)
    and t.passenger_count is not null and not isnan(t.passenger_count)
    and t.trip_distance > 0 and t.trip_distance < 100 and t.fare_amount > 0 and t.fare_amount < 500
    and t.passenger_count > 0)"""

_STAR_OK_SQL = " and ".join(f"{c}::double is not null and not isnan({c}::double)" for c in STAR_COLUMNS)
_POS_OK_SQL = ("ra is not null and not isnan(ra) and dec is not null and not isnan(dec) "
               "and parallax is not null and not isnan(parallax) and parallax > 0")


# ---------------------------------------------------------------- scans

def scan_cast_stars(spark: SparkSession, folder: str) -> DataFrame:
    """All star rows, the eight used columns read alone and cast to double."""
    return read_stars(spark, table_path(folder, "star_sources"))


SCAN_CAST_STARS_SQL = "select source_id, " + ", ".join(f"{c}::double {c}" for c in STAR_COLUMNS) + " from star_sources"


def scan_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Both trip tables, whose physical types differ, in one canonical schema."""
    return _trips(spark, folder)


SCAN_SCHEMA_DRIFT_SQL = f"with {_TRIPS_SQL} select * from trips"


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The two trip tables stacked by column name, tagged recent / legacy."""
    recent = spark.read.parquet(table_path(folder, "trip_records"))
    legacy = spark.read.parquet(table_path(folder, "trip_records_legacy"))
    return union_trip_tables(recent, legacy)


UNION_BY_NAME_SQL = """
select 'recent' source, trip_id, source_file, pulocationid::bigint pulocationid, dolocationid::bigint dolocationid
from trip_records
union all
select 'legacy', trip_id, source_file, pulocationid::bigint, dolocationid::bigint from trip_records_legacy"""


def scan_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Zones whose lat and lon parse as numbers: zone_id, zone_lat, zone_lon."""
    return usable_zones(read_zones(spark, table_path(folder, "taxi_zones")))


SCAN_ZONE_LOOKUP_SQL = f"with {_ZONES_SQL.strip()} select * from zones"


def sink_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Kept trips written as snappy Parquet and read back, with the counts of input and written
    rows beside them. The output replaces what ``out`` held."""
    trips = _trips(spark, folder)
    zones, n = prep.zone_points(spark, table_path(folder, "taxi_zones"))
    kept = _kept_trips(trips, zones, n).select("trip_id", "trip_distance")
    return prep.write_prepared(kept, "trips", trips.count(), out or run_dir(spark, "sink_roundtrip")).features


def _kept_trips(trips: DataFrame, zones: DataFrame, n: int) -> DataFrame:
    valid = trips.where(prep.trip_valid(trips))
    return prep.geocoded_trips(valid, zones, n, "inner")


SINK_ROUNDTRIP_SQL = f"with {_KEPT_TRIPS_SQL} select trip_id, trip_distance from kept"


# ---------------------------------------------------------------- filters

def drop_null_nan(spark: SparkSession, folder: str) -> DataFrame:
    """Stars with none of the eight used columns null or NaN."""
    stars = read_stars(spark, table_path(folder, "star_sources"))
    return stars.where(all_numbers(STAR_COLUMNS)).select("source_id")


DROP_NULL_NAN_SQL = f"select source_id from star_sources where {_STAR_OK_SQL}"


def filter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with 0 < distance < 100, 0 < fare < 500 and passengers > 0."""
    t = _trips(spark, folder)
    ok = (open_interval(F.col("trip_distance"), 0.0, prep.MAX_TRIP_DISTANCE)
          & open_interval(F.col("fare_amount"), 0.0, prep.MAX_FARE) & (F.col("passenger_count") > 0)
          & ~F.isnan("passenger_count") & ~F.isnan("trip_distance") & ~F.isnan("fare_amount"))
    return t.where(ok).select("trip_id", "trip_distance", "fare_amount")


FILTER_OUTLIERS_SQL = f"""with {_TRIPS_SQL}
select trip_id, trip_distance, fare_amount from trips
where trip_distance > 0 and trip_distance < 100 and fare_amount > 0 and fare_amount < 500
  and passenger_count > 0 and not isnan(passenger_count) and not isnan(trip_distance) and not isnan(fare_amount)"""


# ---------------------------------------------------------------- joins

def geocode_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip whose pickup zone has a centroid, with that centroid."""
    t = _trips(spark, folder)
    zones, n = prep.zone_points(spark, table_path(folder, "taxi_zones"))
    side = prep._zone_side(zones, n, "pu_")
    return t.join(side, F.col("pu_location_id") == F.col("pu_zone_id"), "inner") \
        .select("trip_id", F.col("pu_zone_lat").alias("pickup_latitude"), F.col("pu_zone_lon").alias("pickup_longitude"))


GEOCODE_PICKUP_SQL = f"""with {_TRIPS_SQL},{_ZONES_SQL}
select trip_id, zone_lat pickup_latitude, zone_lon pickup_longitude
from trips join zones on pu_location_id = zone_id"""


def geocode_both_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip whose two zones both have centroids, with both centroids."""
    t = _trips(spark, folder)
    zones, n = prep.zone_points(spark, table_path(folder, "taxi_zones"))
    return prep.geocoded_trips(t, zones, n, "inner").select(
        "trip_id", "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")


GEOCODE_BOTH_ENDS_SQL = f"""with {_TRIPS_SQL},{_ZONES_SQL}
select trip_id, p.zone_lat pickup_latitude, p.zone_lon pickup_longitude,
       d.zone_lat dropoff_latitude, d.zone_lon dropoff_longitude
from trips join zones p on pu_location_id = p.zone_id join zones d on do_location_id = d.zone_id"""


def _coverage(zones: DataFrame) -> tuple[int, int]:
    row = zones.agg(F.count(F.lit(1)).alias("n_total"),
                    F.count(F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), 1)).alias("n_geo")).first()
    return int(row["n_total"]), int(row["n_geo"])


def zone_lookup_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every lookup zone with its parsed centroid (null when none) and the
    coverage counts (all zones, zones with a centroid) on every row."""
    z = read_zones(spark, table_path(folder, "taxi_zones"))
    n_total, n_geo = _coverage(z)
    return z.select("zone_id", "zone", "lat", "lon", F.lit(n_total).cast("bigint").alias("n_total"),
                    F.lit(n_geo).cast("bigint").alias("n_geo"))


ZONE_LOOKUP_LEFT_JOIN_SQL = f"""with {_ZONES_SQL.strip()}
select zone_id, zone, lat, lon, count(*) over () n_total,
       count(case when lat is not null and lon is not null then 1 end) over () n_geo
from zones_all"""


def zone_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Area and area-weighted centroid of every zone polygon."""
    return polygon_centroids(spark.read.parquet(table_path(folder, "zone_vertices")))


_RING_EDGES_SQL = """
v as (select distinct zone_id, ring_id, seq, x::double x, y::double y from zone_vertices),
e as (
  select zone_id, x, y,
         coalesce(lead(x) over w, first_value(x) over w) x2,
         coalesce(lead(y) over w, first_value(y) over w) y2
  from v window w as (partition by zone_id, ring_id order by seq
                      rows between unbounded preceding and unbounded following)),
c as (
  select zone_id, sum(x*y2 - x2*y) sw, sum((x + x2)*(x*y2 - x2*y)) swx, sum((y + y2)*(x*y2 - x2*y)) swy
  from e group by zone_id)"""

ZONE_CENTROIDS_SQL = f"""with {_RING_EDGES_SQL}
select zone_id, sw/2 area, swx/nullif(3*sw, 0) cx, swy/nullif(3*sw, 0) cy from c"""


def build_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every lookup zone with the centroid of its polygon (null without
    geometry), written as Parquet with the coverage counts beside it."""
    lookup = spark.read.parquet(table_path(folder, "taxi_zones")).select(
        F.col("locationid").try_cast("bigint").alias("zone_id"), "borough", "zone")
    cents = polygon_centroids(spark.read.parquet(table_path(folder, "zone_vertices"))).select("zone_id", "cx", "cy")
    out = lookup.join(cents, "zone_id", "left").select("zone_id", "borough", "zone", "cx", "cy")
    target = run_dir(spark, "zone_lookup")
    write_parquet(out, f"{target}/zones")
    written = read_written(spark, f"{target}/zones")
    cov = written.agg(F.count(F.lit(1)).alias("total_zones"),
                      F.count(F.when(F.col("cx").isNotNull() & F.col("cy").isNotNull(), 1)).alias("zones_with_centroid"))
    write_parquet(cov, f"{target}/coverage")
    return written


BUILD_ZONE_LOOKUP_SQL = f"""with {_RING_EDGES_SQL}
select try_cast(locationid as bigint) zone_id, borough, zone, swx/nullif(3*sw, 0) cx, swy/nullif(3*sw, 0) cy
from taxi_zones left join c on c.zone_id = try_cast(locationid as bigint)"""


# ---------------------------------------------------------------- features

def cyclic_time(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup hour and weekday of every trip as sine/cosine pairs."""
    t = _trips(spark, folder).where(F.col("pickup_ts").isNotNull())
    return prep.with_cyclic_time(t).select("trip_id", "hour_sin", "hour_cos", "dow_sin", "dow_cos")


CYCLIC_TIME_SQL = f"""with {_TRIPS_SQL}
select trip_id, sin(2*pi()*hour(pickup_ts)/24) hour_sin, cos(2*pi()*hour(pickup_ts)/24) hour_cos,
       sin(2*pi()*dayofweek(pickup_ts)/7) dow_sin, cos(2*pi()*dayofweek(pickup_ts)/7) dow_cos
from trips where pickup_ts is not null"""


def spherical_to_cartesian(spark: SparkSession, folder: str) -> DataFrame:
    """3-D position in parsecs of every star with a usable parallax."""
    stars = read_stars(spark, table_path(folder, "star_sources"))
    return prep.star_positions(stars)


_XYZ_SQL = """1000/parallax*cos(radians(dec))*cos(radians(ra)) x, 1000/parallax*cos(radians(dec))*sin(radians(ra)) y,
       1000/parallax*sin(radians(dec)) z"""

SPHERICAL_TO_CARTESIAN_SQL = f"select source_id, {_XYZ_SQL} from star_sources where {_POS_OK_SQL}"


def feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and sample stddev of each of the eight star features."""
    rows = prep.star_feature_rows(read_stars(spark, table_path(folder, "star_sources")))
    return rows.agg(moments(prep.STAR_FEATURES).alias("m")).select(F.inline("m"))


_KEPT_STARS_SQL = f"""
kept as (
  select source_id, 1000/parallax*cos(radians(dec))*cos(radians(ra)) "X",
         1000/parallax*cos(radians(dec))*sin(radians(ra)) "Y", 1000/parallax*sin(radians(dec)) "Z",
         pmra::double pmra, pmdec::double pmdec, teff_gspphot::double teff_gspphot,
         logg_gspphot::double logg_gspphot, mh_gspphot::double mh_gspphot, ref_epoch::double ref_epoch
  from star_sources where {_STAR_OK_SQL} and parallax > 0)"""

FEATURE_STATS_SQL = f"with {_KEPT_STARS_SQL} " + " union all ".join(
    f"select '{c}' feature, count(*) n, avg(\"{c}\") mean, stddev_samp(\"{c}\") stddev from kept"
    for c in prep.STAR_FEATURES)

STANDARDIZE_COLUMNS = ("pmra", "pmdec", "teff_gspphot", "logg_gspphot", "mh_gspphot", "ref_epoch")


def standardize_stars(spark: SparkSession, folder: str) -> DataFrame:
    """z-scores of five star columns and the constant ref_epoch over kept stars."""
    stars = read_parquet_cast(spark, table_path(folder, "star_sources"), (*STAR_COLUMNS, "ref_epoch"),
                              keep=("source_id",))
    kept = stars.where(prep.star_kept(stars))
    return standardize(kept, STANDARDIZE_COLUMNS, keep=("source_id",))


def _z_sql(cols, table="kept") -> str:
    stats = ", ".join(f"avg({c}) m_{c}, case when stddev_samp({c}) > 0 and not isnan(stddev_samp({c})) "
                      f"then stddev_samp({c}) else 1.0 end s_{c}" for c in cols)
    z = ", ".join(f"({c} - m_{c})/s_{c} {c}" for c in cols)
    return f"select source_id, {z} from {table}, (select {stats} from {table}) st"


STANDARDIZE_SQL = f"with {_KEPT_STARS_SQL} " + _z_sql(STANDARDIZE_COLUMNS)


def pack_features(spark: SparkSession, folder: str) -> DataFrame:
    """distance, fare and passengers packed into one array, then read back by position."""
    t = spark.read.parquet(table_path(folder, "trip_records"))
    packed = pack(t, ("trip_distance", "fare_amount", "passenger_count"), keep=("trip_id",))
    return unpack_positions(packed, keep=("trip_id",))


PACK_FEATURES_SQL = """
select trip_id, 0 pos, trip_distance::double value from trip_records
union all select trip_id, 1, fare_amount::double from trip_records
union all select trip_id, 2, passenger_count::double from trip_records"""


# ---------------------------------------------------------------- jobs

def prep_stars(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Standardized 8-feature star vectors, written and read back. They and their audit row
    replace what ``out`` held; without it they go to a new folder."""
    res = prep.prep_stars(spark, table_path(folder, "star_sources"), out or run_dir(spark, "prep_stars"))
    return res.features


def _z_array_sql(cols, key) -> str:
    stats = ", ".join(f"avg(\"{c}\") \"m_{c}\", case when stddev_samp(\"{c}\") > 0 and not isnan(stddev_samp(\"{c}\")) "
                      f"then stddev_samp(\"{c}\") else 1.0 end \"s_{c}\"" for c in cols)
    arr = ", ".join(f"(\"{c}\" - \"m_{c}\")/\"s_{c}\"" for c in cols)
    return f"select {key}, [{arr}] features from kept, (select {stats} from kept) st"


PREP_STARS_SQL = f"with {_KEPT_STARS_SQL} " + _z_array_sql(prep.STAR_FEATURES, "source_id")


def prep_trips(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Standardized 10-feature trip vectors, written with their audit row and read back."""
    res = prep.prep_trips(spark, _trip_paths(folder), table_path(folder, "taxi_zones"), out or run_dir(spark, "prep_trips"))
    return res.features


_TRIP_FEATURES_SQL = """
feats as (
  select trip_id, sin(2*pi()*hour(pickup_ts)/24) hour_sin, cos(2*pi()*hour(pickup_ts)/24) hour_cos,
         sin(2*pi()*dayofweek(pickup_ts)/7) dow_sin, cos(2*pi()*dayofweek(pickup_ts)/7) dow_cos,
         pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, trip_distance, fare_amount
  from kept)"""

PREP_TRIPS_SQL = f"with {_KEPT_TRIPS_SQL}, {_TRIP_FEATURES_SQL} " + \
    _z_array_sql(prep.TRIP_FEATURES, "trip_id").replace("from kept", "from feats")


def write_zone_lookup(spark: SparkSession, folder: str, out: str) -> str:
    """A zone lookup in CSV with a header, coordinates taken from the zone polygons (empty
    without one), and the number of zones and of zones with coordinates beside it. Returns
    the path of the CSV."""
    zones = spark.read.parquet(table_path(folder, "taxi_zones")).select("locationid", "borough", "zone")
    centroids = polygon_centroids(spark.read.parquet(table_path(folder, "zone_vertices")))
    lookup = zones.join(centroids, F.col("locationid").try_cast("bigint") == F.col("zone_id"), "left") \
        .select(*zones.columns, F.col("cy").alias("lat"), F.col("cx").alias("lon"))
    with new_version(spark, out) as version:
        lookup.write.option("header", "true").csv(f"{version}/zones.csv")
        written = read_zones(spark, f"{version}/zones.csv")
        write_parquet(written.agg(F.count("*").alias("total_zones"), F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                                  .alias("zones_with_centroid")), f"{version}/coverage")
    return f"{version}/zones.csv"


def prep_trips_from_polygons(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Standardized 10-feature trip vectors whose coordinates come from the zone polygons, by
    way of a CSV lookup that other tools can read too. The lookup goes to ``zones`` and the
    vectors with their audit row to ``trips`` below ``out``, replacing earlier ones."""
    out = out or run_dir(spark, "polygon_trips")
    lookup = write_zone_lookup(spark, folder, f"{out}/zones")
    return prep.prep_trips(spark, _trip_paths(folder), lookup, f"{out}/trips").features


_POLYGON_ZONES_SQL = f"""{_RING_EDGES_SQL},
zones as (select try_cast(locationid as bigint) zone_id, swy/nullif(3*sw, 0) zone_lat, swx/nullif(3*sw, 0) zone_lon
          from taxi_zones join c on c.zone_id = try_cast(locationid as bigint) where sw <> 0)"""

PREP_TRIPS_FROM_POLYGONS_SQL = PREP_TRIPS_SQL.replace(_ZONES_SQL, _POLYGON_ZONES_SQL)


def clean_news_embeddings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """256-d news vectors with no null or NaN element, written as array<float> with their audit row."""
    res = prep.clean_embeddings(spark, table_path(folder, "news_embeddings"), "embedding", 256,
                                out or run_dir(spark, "news_emb"), keep=("article_id",), dataset="news")
    return res.features


def _clean_vec_sql(table, key, dim) -> str:
    return (f"select {key}, embedding emb from {table} where embedding is not null and len(embedding) = {dim} "
            f"and len(list_filter(embedding, lambda x: x is null or isnan(x))) = 0")


CLEAN_NEWS_EMBEDDINGS_SQL = _clean_vec_sql("news_embeddings", "article_id", 256)


def clean_image_embeddings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """512-d image vectors with no null or NaN element, written as array<float> with their audit row."""
    res = prep.clean_embeddings(spark, table_path(folder, "image_embeddings"), "embedding", 512,
                                out or run_dir(spark, "image_emb"), keep=("image_key",), dataset="images")
    return res.features


CLEAN_IMAGE_EMBEDDINGS_SQL = _clean_vec_sql("image_embeddings", "image_key", 512)


def audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Input, kept and dropped rows of the four preparation jobs, one pass each."""
    stars = read_stars(spark, table_path(folder, "star_sources"))
    s = stars.agg(F.count(F.lit(1)).alias("i"), F.count(F.when(prep.star_kept(stars), 1)).alias("k"))
    trips = _trips(spark, folder)
    zones, n = prep.zone_points(spark, table_path(folder, "taxi_zones"))
    every = prep.trip_feature_rows(trips, zones, n, keep=("trip_id",), how="left")
    t = every.agg(F.count(F.lit(1)).alias("i"), F.count(F.when(F.col("_kept"), 1)).alias("k"))
    news = spark.read.parquet(table_path(folder, "news_embeddings"))
    ne = news.agg(F.count(F.lit(1)).alias("i"), F.count(F.when(vector_ok(F.col("embedding"), 256), 1)).alias("k"))
    img = spark.read.parquet(table_path(folder, "image_embeddings"))
    im = img.agg(F.count(F.lit(1)).alias("i"), F.count(F.when(vector_ok(F.col("embedding"), 512), 1)).alias("k"))
    parts = [x.select(F.lit(name).alias("dataset"), F.col("i").alias("input_rows"), F.col("k").alias("kept_rows"),
                      (F.col("i") - F.col("k")).alias("dropped_rows"))
             for name, x in (("stars", s), ("trips", t), ("news", ne), ("images", im))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def prep_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that each validity rule of a preparation job removes: dataset, rule, dropped_rows.

    A row counts under the first rule it fails, so the rules of a data set add up to its
    dropped rows in ``audit_counts``. A rule that removes nothing has 0."""
    def counts(rows: DataFrame, dataset: str, rules: dict) -> DataFrame:
        failed = F.coalesce(*[F.when(~F.coalesce(holds, F.lit(False)), F.lit(name)) for name, holds in rules.items()])
        one = rows.select(failed.alias("rule")).agg(F.array(*[
            F.struct(F.lit(dataset).alias("dataset"), F.lit(name).alias("rule"), F.count_if(F.col("rule") == name).alias("dropped_rows")) for name in rules]).alias("r"))
        return one.select(F.inline("r"))

    stars = counts(read_stars(spark, table_path(folder, "star_sources")), "stars",
                   {"missing": prep.all_numbers(STAR_COLUMNS), "parallax": F.col("parallax") > 0})
    trips = _trips(spark, folder)
    values = {"missing": prep.all_numbers(prep.TRIP_VALUE_COLUMNS[1:]) & F.col("pickup_ts").isNotNull(),
              "trip_distance": prep.open_interval(F.col("trip_distance"), 0.0, prep.MAX_TRIP_DISTANCE),
              "fare_amount": prep.open_interval(F.col("fare_amount"), 0.0, prep.MAX_FARE), "passenger_count": F.col("passenger_count") > 0}
    marked = trips.withColumns({f"_{name}": holds for name, holds in values.items()})
    zones, n = prep.zone_points(spark, table_path(folder, "taxi_zones"))
    marked = prep.trip_feature_rows(marked, zones, n, keep=[*[f"_{name}" for name in values], "_pu_ok", "_do_ok"], how="left")
    out = stars.unionByName(counts(marked, "trips", {**{name: F.col(f"_{name}") for name in values}, "pickup_zone": F.col("_pu_ok"), "dropoff_zone": F.col("_do_ok")}))
    for dataset, table, dim in (("news", "news_embeddings", 256), ("images", "image_embeddings", 512)):
        vector = F.col("embedding")
        out = out.unionByName(counts(spark.read.parquet(table_path(folder, table)), dataset, {
            "missing": vector.isNotNull(), "length": F.size(vector) == dim, "element": vector_ok(vector, dim)}))
    return out


def _vec_ok_sql(dim) -> str:
    return (f"embedding is not null and len(embedding) = {dim} "
            f"and len(list_filter(embedding, lambda x: x is null or isnan(x))) = 0")


AUDIT_COUNTS_SQL = f"""with {_KEPT_TRIPS_SQL}, {_KEPT_STARS_SQL.replace('kept as', 'kept_stars as')}
select 'stars' dataset, (select count(*) from star_sources) input_rows, (select count(*) from kept_stars) kept_rows,
       (select count(*) from star_sources) - (select count(*) from kept_stars) dropped_rows
union all
select 'trips', (select count(*) from trips), (select count(*) from kept),
       (select count(*) from trips) - (select count(*) from kept)
union all
select 'news', count(*), count(*) filter (where {_vec_ok_sql(256)}),
       count(*) - count(*) filter (where {_vec_ok_sql(256)}) from news_embeddings
union all
select 'images', count(*), count(*) filter (where {_vec_ok_sql(512)}),
       count(*) - count(*) filter (where {_vec_ok_sql(512)}) from image_embeddings"""


def monthly_trip_prep(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Trips prepared month by month into one folder per source file; input
    and kept rows per month. A rerun with the same ``out`` skips done months."""
    return prep.monthly_trip_prep(spark, _trip_paths(folder), table_path(folder, "taxi_zones"),
                                  out or run_dir(spark, "monthly_trips"))


MONTHLY_TRIP_PREP_SQL = f"""with {_KEPT_TRIPS_SQL.replace('''passenger_count::double passenger_count
  from trip_records''', '''passenger_count::double passenger_count, source_file
  from trip_records''').replace('''trip_distance::double, fare_amount::double, passenger_count::double
  from trip_records_legacy''', '''trip_distance::double, fare_amount::double, passenger_count::double, source_file
  from trip_records_legacy''')}
select t.source_file, count(*) input_rows, (select count(*) from kept k where k.source_file = t.source_file) kept_rows
from trips t group by t.source_file"""
