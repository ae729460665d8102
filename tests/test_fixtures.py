"""Small worked cases: recorded outputs, boundaries, ties, nulls and empty input."""

import decimal

import pytest
from pyspark.sql import functions as F

from eddy.functions.text import space_tokens
from eddy.plans import alerts, payments, sensors, staff, traffic
from tables import at, rows_of, ts, write_tables

BASE = 1_577_844_000


def readings(spec):
    """Rows (sensor, ts, vc) in arrival order, one second apart."""
    return [(i + 1, s, BASE + t, v, ts(BASE + 1000 + i)) for i, (s, t, v) in enumerate(spec)]


def test_space_tokens_follow_java_split(spark):
    df = spark.createDataFrame(
        [(" a  b  ",), ("   ",), ("",), ("a\tb\r",), ("x",)], "line string")
    got = [r[0] for r in df.select(space_tokens(F.col("line"))).collect()]
    assert got == [["", "a", "", "b"], [], [], ["a\tb\r"], ["x"]]


def test_late_updates_and_side_output(spark):
    # one key, event times 1, 7, 2, 9, 3 in arrival order
    root = write_tables(spark, {"sensor_readings": readings(
        [("ws_1", 1, 1), ("ws_1", 7, 1), ("ws_1", 2, 1), ("ws_1", 9, 1), ("ws_1", 3, 1)])})
    got = rows_of(sensors.sensor_late_updates(spark, root), "window_start", "emission",
                  "readings", "vc_sum")
    assert got == [(at(BASE), 0, 1, 1), (at(BASE), 1, 2, 2), (at(BASE + 5), 0, 2, 2)]
    side = rows_of(sensors.sensor_late_side_output(spark, root), "ts", "max_earlier_ts")
    assert side == [(BASE + 3, BASE + 9)]


def test_sessions_join_at_exactly_one_gap(spark):
    root = write_tables(spark, {"sensor_readings": readings(
        [("ws_1", 0, 1), ("ws_1", 5, 1), ("ws_1", 11, None)])})
    got = rows_of(sensors.sensor_sessions(spark, root, slice_rows=1), "session_start",
                  "session_end", "readings", "vc_sum")
    assert got == [(at(BASE), at(BASE + 10), 2, 2), (at(BASE + 11), at(BASE + 16), 1, None)]


def test_count_windows(spark):
    root = write_tables(spark, {"sensor_readings": readings([("ws_1", i, 1) for i in range(7)])})
    sliding = rows_of(sensors.sensor_count_window_sliding(spark, root, slice_rows=2),
                      "n", "readings", "vc_sum")
    assert sliding == [(2, 2, 2), (4, 4, 4), (6, 5, 5)]
    tumbling = rows_of(sensors.sensor_count_window_tumbling(spark, root, slice_rows=2),
                       "window_no", "first_reading_id", "last_reading_id", "vc_sum")
    assert tumbling == [(1, 1, 5, 5)]


def test_inactivity_timeout(spark):
    # a's second reading arrives before the watermark reaches its first timer;
    # later, b's event time moves the watermark past a's second timer
    root = write_tables(spark, {"sensor_readings": readings(
        [("a", 0, 1), ("a", 1, 1), ("b", 100, 1), ("a", 200, 1), ("c", 300, 1)])})
    got = rows_of(sensors.sensor_inactivity_timeout(spark, root, slice_rows=1),
                  "sensor_id", "cnt")
    assert got == [("a", 2), ("a", 3), ("b", 1), ("c", 1)]


def test_empty_input_gives_no_rows(spark):
    root = write_tables(spark, {"sensor_readings": []})
    assert sensors.sensor_running_sum(spark, root).count() == 0
    assert sensors.sensor_watermark_audit(spark, root).count() == 0


ORDERS = [
    (1, 1, "create", None, 1, "beer", decimal.Decimal("3.00"), "RMB", BASE + 1),
    (2, 2, "create", None, 1, "diaper", decimal.Decimal("4.00"), "RMB", BASE + 2),
    (3, 3, "create", None, 2, "pen", decimal.Decimal("3.00"), "RMB", BASE + 4),
    (4, 4, "create", None, 2, "rubber", decimal.Decimal("3.00"), "RMB", BASE + 6),
    (5, 5, "create", None, 3, "rubber", decimal.Decimal("2.00"), "RMB", BASE + 5),
    (6, 6, "create", None, 4, "beer", decimal.Decimal("1.00"), "RMB", BASE + 8),
]


def test_order_window_summary(spark):
    root = write_tables(spark, {"order_log": ORDERS})
    got = rows_of(payments.order_window_summary(spark, root), "window_start", "products",
                  "amount", "orders")
    assert got == [(at(BASE), 3, decimal.Decimal("10.00"), 3),
                   (at(BASE + 5), 2, decimal.Decimal("6.00"), 3)]


def _rate(cur, rate, day):
    return (cur, None if rate is None else decimal.Decimal(rate), ts(1420070400 + 86400 * (day - 1)))


def test_asof_conversion_bounds_and_ties(spark):
    rates = [_rate("RMB", "114", 1), _rate("RMB", "115", 3), _rate("RMB", "116", 19),
             _rate("USD", "99", 3), _rate("USD", "100", 3), _rate("USD", None, 4)]
    def day(d):
        return 1420070400 + 86400 * (d - 1)

    pays = [
        (1, 1, "pay", "t1", 1, "x", decimal.Decimal("29.00"), "RMB", day(2)),
        (2, 2, "pay", "t2", 1, "x", decimal.Decimal("19.00"), "RMB", day(3)),
        (3, 3, "pay", "t3", 1, "x", decimal.Decimal("33.00"), "RMB", day(11)),
        (4, 4, "pay", "t4", 1, "x", decimal.Decimal("55.00"), "RMB", day(21)),
        (5, 5, "pay", "t5", 1, "x", None, "RMB", day(1) - 1),
        (6, 6, "pay", "t6", 1, "x", decimal.Decimal("1.00"), "XXQ", day(5)),
        (7, 7, "pay", "t7", 1, "x", decimal.Decimal("1.00"), "USD", day(3)),
    ]
    root = write_tables(spark, {"order_log": pays, "rate_history": rates})
    got = dict(rows_of(payments.order_currency_asof_conversion(spark, root), "log_id",
                       "conversion_rate"))
    d = decimal.Decimal
    assert got == {1: d("114.00"), 2: d("115.00"), 3: d("115.00"), 4: d("116.00"), 5: None,
                   6: None, 7: d("100.00")}


def test_interval_join_includes_both_ends(spark):
    pays = [(1, 1, "pay", "t1", 1, "x", None, "RMB", 100), (2, 2, "pay", "t2", 1, "x", None,
                                                             "RMB", 100)]
    rec = [("t1", "card", 102), ("t1", "card", 102), ("t2", "card", 103)]
    root = write_tables(spark, {"order_log": pays, "receipt_log": rec})
    got = rows_of(payments.order_receipt_interval_join(spark, root), "log_id", "receipt_ts")
    assert got == [(1, 102)]


def test_rack_warnings_and_alerts(spark):
    ev = [(1, 7, "temperature", 100.0, None, 1000), (2, 7, "temperature", 102.0, None, 2000),
          (3, 7, "temperature", 110.0, None, 3000), (4, 7, "power", None, 5.0, 4000),
          (5, 7, "temperature", 120.0, None, 5000)]
    root = write_tables(spark, {"rack_telemetry": ev})
    warn = rows_of(alerts.rack_temperature_warnings(spark, root, slice_rows=1),
                   "first_event_id", "second_event_id", "avg_temperature")
    assert warn == [(1, 2, 101.0), (2, 3, 106.0)]
    alert = rows_of(alerts.rack_temperature_alerts(spark, root, slice_rows=1),
                    "first_warning_id", "second_warning_id")
    assert alert == [(2, 3)]


@pytest.mark.parametrize("within,expected", [(10, 0), (15, 0), (16, 1)])
def test_login_bursts_bound_is_strict(spark, within, expected):
    t0 = 1_609_399_000
    log = [(1, 2, None, "fail", t0 + 410), (2, 2, None, "fail", t0 + 420),
           (3, 2, None, "fail", t0 + 425), (4, 3, None, "fail", t0 + 435),
           (5, 3, None, "success", t0 + 436)]
    root = write_tables(spark, {"login_log": log})
    got = alerts.login_failure_bursts(spark, root, within_s=within, slice_rows=1)
    assert got.count() == expected


def test_dept_totals_and_join(spark):
    st = [(1, "staff_a.csv", "100", "alex", 15000), (2, "staff_a.csv", "100", "jack", 34000),
          (3, "staff_b.csv", "100", "zhang", 1400), (4, "staff_b.csv", " 200", "liu", 6000),
          (5, "staff_b.csv", "200", "cai", None), (6, "staff_a.csv", None, "x", 5)]
    dept = [("100", "技术部"), ("200", "市场部"), ("300", "营销部")]
    root = write_tables(spark, {"staff": st, "departments": dept})
    got = rows_of(staff.dept_salary_totals(spark, root), "dept_id", "total_salary")
    assert got == [("100", 50400), ("200", None)]
    assert staff.staff_department_join(spark, root).count() == 4
    kept = rows_of(staff.staff_name_exclusion(spark, root, excluded=["alex"]), "name")
    assert ("alex",) not in kept and len(kept) == 5
    assert staff.staff_name_exclusion(spark, root, excluded=[]).count() == 6
    routes = dict(rows_of(staff.staff_high_salary_split(spark, root), "staff_id", "route"))
    assert routes == {1: "side", 2: "side", 3: "main", 4: "main", 5: "main", 6: "main"}


def test_unique_visitors_count_first_views_only(spark):
    def ev(seq, user, beh, t):
        return (seq, user, 1, 1, beh, "web", BASE + t, ts(BASE + t))

    log = [ev(1, 10, "pv", 0), ev(2, 11, "pv", 1), ev(2, 11, "pv", 1), ev(3, 10, "pv", 2),
           ev(4, 12, "PV", 3), ev(5, None, "pv", 4), ev(6, 12, "pv", 5)]
    root = write_tables(spark, {"behavior_log": log})
    got = rows_of(traffic.unique_visitor_running_count(spark, root, slice_rows=1),
                  "seq", "uv_count")
    assert got == [(1, 1), (2, 2), (6, 3)]
    pv = rows_of(traffic.page_view_running_count(spark, root, slice_rows=1), "seq", "pv_count")
    assert pv == [(1, 1), (2, 2), (3, 3), (5, 4), (6, 5)]
