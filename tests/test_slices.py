"""Time slices: even sizes on uneven times, and jobs that need several of them."""

import re
import subprocess
import sys
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eddy.operators import ordered
from eddy.operators.ordered import add_slices, slice_bounds, slice_number
from eddy.plans import payments, sensors, staff, topics, traffic
from compare import assert_same
from tables import at, rows_of, ts, write_tables


def test_a_stray_early_row_does_not_widen_slices(spark):
    busy = spark.range(20_000).select((F.lit(1_600_000_000) + F.col("id") / 10).cast("long").alias("at"))
    rows = busy.union(spark.createDataFrame([(5,)], "at long"))
    sizes = Counter(r[0] for r in add_slices(rows, F.col("at"), 500, "part").select("part").collect())
    assert len(sizes) > 30 and max(sizes.values()) <= 1000


def test_slice_number_counts_bounds_up_to_the_position(spark):
    bounds = [3, 7, 8, 20, 21, 40]
    rows = spark.range(-2, 45).select("id", slice_number(F.col("id"), bounds).alias("part")).collect()
    assert all(r["part"] == sum(b <= r["id"] for b in bounds) for r in rows)


def test_empty_and_small_tables_have_one_slice(spark):
    assert slice_bounds(spark.range(0), F.col("id")) == []
    assert slice_bounds(spark.range(10), F.col("id"), 10) == []


def test_merged_words_are_sliced_without_decoding_clicks(spark, monkeypatch):
    # Made-up messages; the second click is deliberately cut short, the third has no product.
    clicks = ['{"user_id":"u","ts":1,"product_id":"b"}', '{"user_id":"u","ts":', '{"user_id":"u","ts":1}', None]
    lines = ["b, c,,p_00001", "", None, "c,b"]
    rows = [(i, "user_clicks", 0, i, ts(10 * i), None, clicks[i % 4]) for i in range(12)]
    rows += [(100 + i, "raw_lines", 0, i, ts(7 * i), None, lines[i % 4]) for i in range(12)]
    root, cut = write_tables(spark, {"topic_messages": rows}), []

    def noted(df, *args):
        bounds = bounds_of(df, *args)
        cut.append((df._jdf.queryExecution().optimizedPlan().toString(), bounds))
        return bounds

    bounds_of = ordered.slice_bounds
    monkeypatch.setattr(ordered, "slice_bounds", noted)
    got = rows_of(topics.union_streams_running_counts(spark, root, slice_rows=4), "msg_id", "pos", "word", "cnt")
    assert len(cut) == 1 and len(cut[0][1]) > 2 and "parseJson" not in cut[0][0]
    words = {"b, c,,p_00001": [(1, "b"), (2, "c")], "c,b": [(1, "c"), (2, "b")], clicks[0]: [(1, "b")]}
    seen, expected = Counter(), []
    for msg_id, *_, payload in sorted(rows, key=lambda r: (r[4], r[0])):
        for pos, word in words.get(payload, []):
            seen[word] += 1
            expected.append((msg_id, pos, word, seen[word]))
    assert got == sorted(expected)


def test_profile_versions_match_a_walk_over_the_messages(spark, sf001):
    people = topics.decode_people(topics.messages(spark, sf001)).where(F.col(topics.VALID))
    expected, last = {}, defaultdict(lambda: (None, None))
    for r in sorted(people.collect(), key=lambda r: (r["arrival_ts"], r["msg_id"])):
        before, version = last[r["user_id"]]
        if before != (r["user_name"], r["age"]):
            if version is not None:
                expected[version][-1] = r["arrival_ts"]
            expected[r["msg_id"]] = [r["user_id"], r["user_name"], r["age"], r["arrival_ts"], None]
            last[r["user_id"]] = ((r["user_name"], r["age"]), r["msg_id"])
    got = topics.people_profile_history(spark, sf001, slice_rows=40).collect()
    assert expected and len(got) == len(expected)
    for r in got:
        assert [r["user_id"], r["user_name"], r["age"], r["valid_from"], r["valid_to"]] == expected[r["msg_id"]]


def test_routing_jobs_write_each_output(spark, odd, tmp_path):
    staff.staff_high_salary_split(spark, odd, target=f"{tmp_path}/staff")
    side = spark.read.parquet(f"{tmp_path}/staff/route=side")
    assert side.count() == staff.staff(spark, odd).where("salary > 10000").count()
    sensors.sensor_level_side_split(spark, odd, target=f"{tmp_path}/levels")
    assert spark.read.parquet(f"{tmp_path}/levels/side").columns == ["sensor_id", "vc"]
    readings = sensors.distinct_readings(spark, odd)
    main = spark.read.parquet(f"{tmp_path}/levels/main")
    assert main.columns == readings.columns and main.count() == readings.where("vc >= 30").count()
    sensors.sensor_delayed_notice(spark, odd, target=f"{tmp_path}/notices")
    assert spark.read.parquet(f"{tmp_path}/notices/main").count() == readings.count()
    rows = payments.order_receipt_reconciliation(spark, odd, target=f"{tmp_path}/receipts")
    unpaid = spark.read.parquet(f"{tmp_path}/receipts/status=no_payment")
    assert unpaid.count() == rows.where("status = 'no_payment'").count()


SESSIONS_FIRST = """
import sys
from eddy.session import build_session
from eddy.plans import traffic
spark = build_session("local[2]", spark__sql__shuffle__partitions="4", spark__sql__autoBroadcastJoinThreshold="-1",
                      spark__sql__adaptive__autoBroadcastJoinThreshold="-1")
traffic.session_pageview_funnel(spark, sys.argv[1], slice_rows=30).write.parquet(sys.argv[1] + "/got")
"""


def test_sessions_over_slices_are_the_first_job_of_a_program(spark):
    # Made up: user 1 views, takes and buys an item every 4 s without a pause, user 2 buys one every 10 s.
    steps = ["pv", "cart", "buy"]
    rows = [(i, 1, i // 3, 1, steps[i % 3], "web", 1000 + 4 * i, ts(1000 + 4 * i)) for i in range(90)]
    rows += [(100 + i, 2, 7, 1, "buy", "web", 1000 + 10 * i, ts(1000 + 10 * i)) for i in range(30)]
    root = write_tables(spark, {"behavior_log": rows})
    package = str(Path(ordered.__file__).parents[2])
    subprocess.run([sys.executable, "-c", SESSIONS_FIRST, root], check=True, cwd=package)
    got = spark.read.parquet(f"{root}/got")
    assert rows_of(got, *got.columns) == [(1, at(1000), 30, 30, 30, True)] + [
        (2, at(1000 + 10 * i), 0, 0, 0, False) for i in range(30)]


def test_only_sessions_cut_by_a_slice_are_gathered_by_item(spark):
    # Made up: user 1 never pauses for long, users 2 to 6 do; some items are null, some events come twice.
    steps = ["pv", "cart", "buy", "fav", None]
    rows = [(i, 1, i // 7 % 5 or None, 1, steps[i * i % 5], "web", 1000 + 4 * i, ts(0)) for i in range(100)]
    rows += [(200 + i, 2 + i % 5, i // 9 % 4, 1, steps[i * 3 // 2 % 5], "web", 1000 + i + i // 20 * 9, ts(0)) for i in range(300)]
    root = write_tables(spark, {"behavior_log": rows + rows[::6] + [(900, None, 1, 1, "pv", "web", 1000, ts(0))]})
    got = traffic.session_pageview_funnel(spark, root, slice_rows=30)
    sessions, last = {}, {}
    for seq, user, item, _, behavior, _, at_s, _ in sorted(rows, key=lambda r: (r[6], r[0])):
        start = last[user][0] if user in last and at_s - last[user][1] <= 5 else at_s
        last[user] = start, at_s
        found = sessions.setdefault((user, start), (set(), set(), set()))
        if item is not None and behavior in steps[:3]:
            reached = steps.index(behavior)
            if reached == 0 or item in found[reached - 1]:
                found[reached].add(item)
    assert rows_of(got, *got.columns) == sorted(
        (user, at(start), len(v), len(c), len(b), bool(b)) for (user, start), (v, c, b) in sessions.items())
    by_item = re.findall(r"hashpartitioning\(user_id#\d+L?, session_start#\d+L?, item_id.*\n.*\n?.*", got._jdf.queryExecution().executedPlan().toString())
    assert len(by_item) == 1 and "_goes_on" in by_item[0]


@pytest.mark.parametrize("job", [traffic.channel_behavior_running_counts,
                                 traffic.user_activity_profile,
                                 traffic.keyed_running_count,
                                 traffic.user_activity_sessions])
def test_tasks_do_not_grow_with_the_table(spark, sf001, monkeypatch, job):
    most = []

    def noted(df, *args):
        found = once(df, *args)
        most.append(max(r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()))
        return found

    once = ordered.sliced_once
    monkeypatch.setattr(ordered, "TASK_ROWS", 500)
    monkeypatch.setattr(traffic, "sliced_once", noted)
    job(spark, sf001, slice_rows=2000)
    # A slice's rows of one key stay together.
    assert most and most[0] <= 2500


@pytest.mark.parametrize("job", [traffic.user_activity_profile,
                                 traffic.keyed_running_count,
                                 traffic.user_activity_sessions])
def test_tasks_that_gather_users_grow_in_number(spark, sf001, monkeypatch, job):
    monkeypatch.setattr(ordered, "TASK_ROWS", 500)
    found = job(spark, sf001, slice_rows=2000)
    plan = found._jdf.queryExecution().executedPlan().toString()
    by_user = [int(n) for n in re.findall(r"hashpartitioning\(user_id#\d+L?, (\d+)\)", plan)]
    assert by_user and min(by_user) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_same(found, sf001, getattr(traffic, f"{job.__name__.upper()}_SQL"))
