"""Worked examples with known results: small inputs and the rows they must give."""

from eddy.plans import sensors, staff, topics, traffic
from tables import at, rows_of, ts, write_tables

STAFF_A = [("100", "alex", 15000), ("100", "jack", 34000), ("200", "tony", 5000),
           ("200", "jone", 6700), ("300", "cherry", 12000), ("100", "lili", 8000),
           ("400", "lucy", 7800)]
STAFF_B = [("100", "zhang", 1400), ("100", "li", 3500), ("200", "liu", 6000), ("200", "cai", 6800),
           ("300", "wang", 13000), ("100", "cao", 8900), ("400", "peng", 7800)]
DEPTS = [("100", "技术部"), ("200", "市场部"), ("300", "营销部"), ("400", "采购部")]


def _staff_rows():
    rows = [(i + 1, "staff_a.csv", d, n, s) for i, (d, n, s) in enumerate(STAFF_A)]
    rows += [(i + 101, "staff_b.csv", d, n, s) for i, (d, n, s) in enumerate(STAFF_B)]
    return rows


def _lines(name, lines):
    return [(i + 1, name, i + 1, line) for i, line in enumerate(lines)]


def test_department_totals_of_both_files(spark):
    root = write_tables(spark, {"staff": _staff_rows(), "departments": DEPTS})
    got = rows_of(staff.dept_salary_totals(spark, root), "dept_id", "total_salary")
    assert got == [("100", 70800), ("200", 24500), ("300", 25000), ("400", 15600)]
    assert staff.staff_department_join(spark, root).count() == 14


def test_salary_side_output(spark):
    people = [("alex", 11000), ("pony", 13000), ("tony", 33000), ("jack", 13450), ("lili", 3200),
              ("lucy", 3400), ("herry", 4500), ("cherry", 9000)]
    root = write_tables(spark, {"staff": [(i, "staff_a.csv", "100", n, s)
                                          for i, (n, s) in enumerate(people)]})
    main, side = staff.staff_salary_outputs(spark, root)
    assert sorted(r["name"] for r in side.collect()) == ["alex", "jack", "pony", "tony"]
    assert sorted(r["name"] for r in main.collect()) == ["cherry", "herry", "lili", "lucy"]


def test_co_map_adds_ten_on_the_left(spark):
    left = spark.createDataFrame([(1, "spark", 1), (2, "java", 3)],
                                 "msg_id long, product_id string, click_count int")
    right = spark.createDataFrame([(3, "hive", 2), (4, "hadoop", 5)],
                                  "msg_id long, product_id string, click_count int")
    got = rows_of(topics.co_map(left, right), "product_id", "click_count")
    assert got == [("hadoop", 5), ("hive", 2), ("java", 13), ("spark", 11)]


def test_rule_in_force_from_the_start(spark):
    readings = [(i + 1, k, 1000 + i, v, ts(2000 + i))
                for i, (k, v) in enumerate([("a", 3), ("a", 5), ("b", 7), ("c", 4), ("c", 2)])]
    rules = [(1, "vc", 3, ts(0)), (2, "temperature", 1, ts(0))]
    root = write_tables(spark, {"sensor_readings": readings, "alert_rules": rules})
    got = rows_of(sensors.sensor_threshold_rules(spark, root), "sensor_id", "vc")
    assert got == [("a", 5), ("b", 7), ("c", 4)]


TWO_STREAM_BASE = 1_575_159_000


def _left_stream():
    times = [("a", 390), ("a", 402), ("b", 427), ("c", 382), ("b", 407), ("a", 302)]
    return [(i + 1, k, TWO_STREAM_BASE + t, 1, ts(TWO_STREAM_BASE + 1000 + i))
            for i, (k, t) in enumerate(times)]


def test_inactivity_timer_counts_per_key(spark):
    root = write_tables(spark, {"sensor_readings": _left_stream()})
    got = rows_of(sensors.sensor_inactivity_timeout(spark, root, slice_rows=2), "sensor_id", "cnt")
    assert got == [("a", 3), ("b", 2), ("c", 1)]


def test_window_cascade_puts_all_in_one_outer_window(spark):
    users = {"a": 1, "b": 2, "c": 3}
    log = [(seq, users[k], 1, 1, "pv", "web", t, ingest)
           for seq, k, t, _, ingest in _left_stream()]
    root = write_tables(spark, {"behavior_log": log})
    rows = traffic.window_cascade_counts(spark, root).collect()
    assert sorted((r["user_id"], r["events"]) for r in rows) == [(1, 3), (2, 2), (3, 1)]
    assert len({(r["outer_start"], r["outer_end"]) for r in rows}) == 1
    assert {r["inner_start"] for r in rows} == {at(TWO_STREAM_BASE)}
