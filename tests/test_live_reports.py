"""Reports kept by streams equal their reference SQL, however the input is split or delayed."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from eddy.plans import incidents, order_backlog, restated_traffic, visits
from eddy.sources.tables import read_table
from eddy.streaming import history
from test_user_streams import in_turns

JOBS = {
    "visits": (visits.customer_visits, visits.CUSTOMER_VISITS_SQL, {"behavior_log": "seq", "login_log": "log_id", "order_log": "log_id"}),
    "conversion": (visits.daily_visit_conversion, visits.DAILY_VISIT_CONVERSION_SQL,
                   {"behavior_log": "seq", "login_log": "log_id", "order_log": "log_id"}),
    "traffic": (restated_traffic.hourly_traffic_restatement, restated_traffic.HOURLY_TRAFFIC_RESTATEMENT_SQL, {"behavior_log": "seq"}),
    "incidents": (incidents.rack_overheat_incidents, incidents.RACK_OVERHEAT_INCIDENTS_SQL, {"rack_telemetry": "event_id", "alert_rules": "rule_id"}),
    "backlog": (order_backlog.unpaid_order_backlog_changelog, order_backlog.UNPAID_ORDER_BACKLOG_CHANGELOG_SQL, {"order_log": "log_id"}),
}


@pytest.mark.parametrize("job", JOBS)
def test_whole_input_at_once(spark, sf001, odd, job):
    run, sql, _ = JOBS[job]
    assert_same(run(spark, sf001), sf001, sql)
    assert_same(run(spark, odd), odd, sql, allow_empty=True)


@pytest.mark.parametrize("job", [j for j in JOBS if j != "conversion"])
def test_files_in_any_order(spark, sf001, tmp_path, job):
    run, sql, tables = JOBS[job]
    # Rows are dealt by their number, newer ones first for a part of them.
    parts = [in_turns(spark, sf001, name, tmp_path, (2 - F.col(key) % 3).cast("int"), 3) for name, key in tables.items()]
    for _ in zip(*parts, strict=True):
        got = run(spark, str(tmp_path), store=f"{tmp_path}/store", checkpoint=f"{tmp_path}/progress")
    assert_same(got, sf001, sql)


def test_incidents_across_slices(spark, sf001):
    assert_same(incidents.rack_overheat_incidents(spark, sf001, slice_ms=60_000), sf001, incidents.RACK_OVERHEAT_INCIDENTS_SQL)


def test_empty_tables(spark, sf001, tmp_path):
    for name in ("behavior_log", "login_log", "order_log", "rack_telemetry", "alert_rules"):
        read_table(spark, sf001, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for run, _, _ in JOBS.values():
        assert run(spark, str(tmp_path)).count() == 0


def test_kept_rows_take_few_files_and_even_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("eddy.operators.ordered.TASK_ROWS", 100)
    rows = spark.range(2000).selectExpr("id % 1000 AS seq", "id % 10 AS at")
    sizes = history.once_per(rows, "seq", 2000).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r[1] for r in sizes) == 1000 and max(r[1] for r in sizes) <= 150
    history.keep(rows.repartition(8), 0, f"{tmp_path}/kept", F.col("at"), 5)
    assert len(list(tmp_path.glob("kept/slice=*/batch_id=0/*.parquet"))) == 2
