"""Jobs without a reference SQL statement, checked against brute force or their laws."""

import csv
import io
import re
from collections import Counter

import duckdb
from eddy.plans import extensions, sensors, traffic
from eddy.sources.tables import read_table


def test_approximate_visitors_within_five_percent(spark, sf001):
    approx = {r["hour_start"]: r["uv_approx"]
              for r in traffic.hourly_unique_visitors_approx(spark, sf001).collect()}
    exact = {r["hour_start"]: r["uv"] for r in traffic.hourly_traffic_report(spark, sf001).collect()}
    assert approx.keys() == exact.keys() and exact
    for hour, n in exact.items():
        assert abs(approx[hour] - n) <= 0.05 * n


def test_bucket_layout_laws(spark, sf001):
    out = traffic.bucket_layout_by_user(spark, sf001)
    rows = out.collect()
    assert all(0 <= r["bucket"] < 16 for r in rows)
    per_user = {}
    for r in rows:
        per_user.setdefault(r["user_id"], set()).add(r["bucket"])
    assert all(len(b) == 1 for b in per_user.values())
    original = Counter(tuple(r) for r in read_table(spark, sf001, "behavior_log").collect())
    assert Counter(tuple(r)[:-1] for r in rows) == original


def test_map_partitions_equals_row_by_row(spark, sf001):
    got = {r["line_id"]: (r["tokens"], r["chars"], r["longest"])
           for r in extensions.map_partitions_job(spark, sf001).collect()}
    pattern = re.compile(r"[^ \t\r\n]+")
    lines = read_table(spark, sf001, "text_lines").collect()
    assert len(got) == len(lines)
    for r in lines:
        toks = pattern.findall(r["line"])
        assert got[r["line_id"]] == (len(toks), len(r["line"]),
                                     max(toks, key=len) if toks else None)


def test_scalar_function_equals_python(spark, sf001):
    got = {r["staff_id"]: r["name_key"] for r in extensions.user_scalar_function(spark, sf001).collect()}
    want = {}
    for r in read_table(spark, sf001, "staff").collect():
        key = re.sub(r"\s+", " ", r["name"].strip()).casefold()
        if key:
            want[r["staff_id"]] = key
    assert got == want


def test_processing_time_is_one_value_per_query(spark, sf001):
    df = sensors.processing_time_stamp(spark, sf001)
    stamps = {r["processed_at"] for r in df.select("processed_at").collect()}
    assert len(stamps) == 1
    con = duckdb.connect()
    assert df.count() == con.execute(
        f"SELECT count(DISTINCT reading_id) FROM read_parquet('{sf001}/sensor_readings.parquet')"
    ).fetchone()[0]
