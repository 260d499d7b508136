"""Jobs that write: complete output markers, month-by-month resume, and
streams restarted from their checkpoint."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from vecflow.plans import prep
from vecflow.plans.prep_queries import build_zone_lookup, write_zone_lookup
from vecflow.sources.tables import is_complete, new_version, published, read_published, read_zones, write_parquet
from vecflow.streaming import jobs


def _trip_paths(folder):
    return [f"{folder}/trip_records.parquet", f"{folder}/trip_records_legacy.parquet"]


def _files(root):
    out = {}
    for d, _, fs in os.walk(root):
        for f in fs:
            p = os.path.join(d, f)
            out[p] = os.path.getmtime(p)
    return out


def test_prep_writes_complete_output(spark, small_dir):
    out = tempfile.mkdtemp(prefix="prep-") + "/stars"
    res = prep.prep_stars(spark, f"{small_dir}/star_sources.parquet", out)
    assert is_complete(spark, published(spark, out))
    audit = res.audit.first()
    assert audit["kept_rows"] == read_published(spark, out, "features").count()
    assert audit["input_rows"] == audit["kept_rows"] + audit["dropped_rows"]
    first = res.features.first()
    assert len(first["features"]) == 8


def test_a_new_run_replaces_the_output_and_a_stopped_one_does_not(spark):
    out = tempfile.mkdtemp(prefix="prep-") + "/rows"
    with pytest.raises(FileNotFoundError):
        read_published(spark, out, "features")
    for n in (5, 3):
        audit = prep.write_prepared(spark.range(n), "rows", 7, out, dim=2).audit.first()
        assert tuple(audit) == ("rows", 7, n, 7 - n, 2)
        assert read_published(spark, out, "features").count() == n
    with pytest.raises(RuntimeError), new_version(spark, out) as version:
        write_parquet(spark.range(9), f"{version}/features")
        raise RuntimeError("stopped")
    assert read_published(spark, out, "features").count() == 3
    assert read_published(spark, out, "audit").first()["kept_rows"] == 3


def test_polygon_lookup_counts_its_zones(spark, small_dir):
    out = tempfile.mkdtemp(prefix="prep-")
    lookup = read_zones(spark, write_zone_lookup(spark, small_dir, out)).collect()
    coverage = read_published(spark, out, "coverage").first()
    assert tuple(coverage) == (len(lookup), sum(z.lat is not None and z.lon is not None for z in lookup))
    centres = {r.zone_id: (r.cy, r.cx) for r in build_zone_lookup(spark, small_dir).collect()}
    assert {z.zone_id: (z.lat, z.lon) for z in lookup} == centres


def test_monthly_prep_resumes(spark, small_dir):
    out = tempfile.mkdtemp(prefix="monthly-") + "/trips"
    first = {r["source_file"]: (r["input_rows"], r["kept_rows"]) for r in
             prep.monthly_trip_prep(spark, _trip_paths(small_dir), f"{small_dir}/taxi_zones.parquet", out).collect()}
    # the state a stopped run leaves: every month folder but one is complete
    month = sorted(first)[0]
    stopped = tempfile.mkdtemp(prefix="monthly-") + "/trips"
    os.makedirs(stopped)
    for name in os.listdir(out):
        if name.startswith("source_file=") and name != f"source_file={month}":
            shutil.copytree(os.path.join(out, name), os.path.join(stopped, name))
    before = _files(stopped)
    again = {r["source_file"]: (r["input_rows"], r["kept_rows"]) for r in
             prep.monthly_trip_prep(spark, _trip_paths(small_dir), f"{small_dir}/taxi_zones.parquet", stopped).collect()}
    assert again == first
    after = _files(stopped)
    assert all(after.get(p) == t for p, t in before.items())
    assert any(f"source_file={month}" in p for p in after)
    single = tempfile.mkdtemp(prefix="monthly-") + "/trips"
    prep.monthly_trip_prep(spark, _trip_paths(small_dir), f"{small_dir}/taxi_zones.parquet", single)
    a = spark.read.parquet(stopped).where(F.col("source_file") == month).select("trip_id", "features")
    b = spark.read.parquet(single).where(F.col("source_file") == month).select("trip_id", "features")
    assert sorted(a.collect()) == sorted(b.collect())


def test_news_stream_restart(spark, small_dir):
    base = tempfile.mkdtemp(prefix="stream-")
    path = f"{small_dir}/news_embeddings.parquet"
    n1 = jobs.clean_news_stream(spark, path, f"{base}/out", f"{base}/ck").count()
    n2 = jobs.clean_news_stream(spark, path, f"{base}/out", f"{base}/ck").count()
    raw = spark.read.parquet(path)
    from vecflow.functions.columns import vector_ok
    assert n1 == n2 == raw.where(vector_ok(F.col("embedding"), 256)).count()


def test_reports_stream_restart(spark, small_dir):
    base = tempfile.mkdtemp(prefix="reports-")
    path = f"{small_dir}/run_reports.parquet"
    a = jobs.reports_stream(spark, path, f"{base}/out", f"{base}/ck")
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    b = jobs.reports_stream(spark, path, f"{base}/out", f"{base}/ck")
    assert sorted(map(tuple, b.collect()), key=repr) == rows_a


def test_drop_reasons_add_up(spark, small_dir):
    from vecflow.plans.prep_queries import audit_counts, prep_drop_reasons
    rows = prep_drop_reasons(spark, small_dir).collect()
    assert len({(r.dataset, r.rule) for r in rows}) == len(rows) == 14
    for r in audit_counts(spark, small_dir).collect():
        assert r.dropped_rows == sum(x.dropped_rows for x in rows if x.dataset == r.dataset)


def test_trip_clusters_are_scored(spark, small_dir):
    from vecflow.plans.cluster_queries import kmeans, trip_zone_kmeans
    row = trip_zone_kmeans(spark, small_dir).first()
    assert row.davies_bouldin > 0 and row.calinski_harabasz > 1 and 2 <= row.n_clusters <= 10
    first = kmeans(spark, small_dir).collect()
    assert len({r.cluster for r in first}) <= 10 and all(len(r.centre) == 256 for r in first)
