"""Stream jobs survive stops: a second run with the same progress folder resumes.

The input table is split into several files; the first run sees only some
of them, the second run (same target and checkpoint) sees all.  The final
content must equal one batch pass over the whole table: nothing lost,
nothing written twice, redeliveries across files counted once.
"""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same
from eddy.plans import alerts, payments, replays, sensors, topics
from eddy.sources.tables import read_table

PARTS = 4


def _split(spark, src_root, name, order_col, dest_root, parts):
    """Write table ``name`` as ``parts`` files ordered by ``order_col``; return their paths."""
    df = read_table(spark, src_root, name)
    ranked = df.withColumn("_p", F.ntile(parts).over(Window.orderBy(order_col)))
    staged = os.path.join(dest_root, "_staged")
    ranked.write.partitionBy("_p").parquet(staged)
    return [os.path.join(staged, f"_p={i}") for i in range(1, parts + 1)]


def _feed(part_dirs, table_dir):
    """Make the files of ``part_dirs`` appear in the streamed table folder."""
    for d in part_dirs:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.makedirs(table_dir, exist_ok=True)
                os.link(os.path.join(d, f), os.path.join(table_dir, f"{os.path.basename(d)}-{f}"))


def test_stream_windows_over_several_batches_equal_batch(spark, sf001):
    from eddy.plans import replays, sensors

    work = tempfile.mkdtemp(prefix="eddy-windows-")
    parts = _split(spark, sf001, "sensor_readings", "arrival_ts", work, PARTS)
    src = os.path.join(work, "src")
    _feed(parts, os.path.join(src, "sensor_readings.parquet"))
    got = replays.sensor_tumbling_sum_stream(spark, src, max_files_per_trigger=1)
    assert_same(got, sf001, sensors.SENSOR_TUMBLING_SUM_SQL)


@pytest.mark.parametrize(("stream", "batch", "tables"), [
    (replays.sensor_tumbling_sum_stream, sensors.sensor_tumbling_sum, {"sensor_readings": "reading_id"}),
    (replays.word_count_arrival_windows_stream, topics.word_count_arrival_windows, {"topic_messages": "msg_id"}),
    (replays.order_receipt_interval_join_stream, payments.order_receipt_interval_join,
     {"order_log": "log_id", "receipt_log": None}),
])
def test_files_with_much_older_rows_may_come_later(spark, sf001, tmp_path, stream, batch, tables):
    src, folders = str(tmp_path / "src"), [str(tmp_path / "out"), str(tmp_path / "progress")]

    def feed(days):
        for name, key in tables.items():
            rows = read_table(spark, sf001, name)
            moved = {c: F.col(c) + (F.lit(days * 86400) if c == "ts" else F.make_dt_interval(F.lit(days)))
                     for c in ("ts", "arrival_ts") if c in rows.columns}
            if key:
                moved[key] = F.col(key) + F.lit(days * 10**9)
            rows.withColumns(moved).coalesce(1).write.mode("append").parquet(f"{src}/{name}.parquet")

    out = "target" if "receipt_log" in tables else "store"
    for days in (2, 0):
        feed(days)
        got = stream(spark, src, **dict(zip((out, "checkpoint"), folders, strict=True)))
    want = batch(spark, src)
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_retract_changelog_stream_over_several_batches_equals_batch(spark, sf001):
    from eddy.plans import replays

    work = tempfile.mkdtemp(prefix="eddy-retract-")
    parts = _split(spark, sf001, "topic_messages", "msg_id", work, PARTS)
    src = os.path.join(work, "src")
    _feed(parts, os.path.join(src, "topic_messages.parquet"))
    got = replays.word_count_retract_changelog_stream(spark, src, max_files_per_trigger=1)
    assert_same(got, sf001, topics.WORD_COUNT_RETRACT_CHANGELOG_SQL)


def test_late_data_stream_over_several_batches_equals_batch(spark, sf001):
    from eddy.plans import replays, sensors

    work = tempfile.mkdtemp(prefix="eddy-late-")
    parts = _split(spark, sf001, "sensor_readings", "arrival_ts", work, PARTS)
    src = os.path.join(work, "src")
    table_dir = os.path.join(src, "sensor_readings.parquet")
    store, ck = os.path.join(work, "store"), os.path.join(work, "ck")
    _feed(parts[:2], table_dir)
    replays.sensor_late_updates_stream(spark, src, store=store, checkpoint=ck,
                                       max_files_per_trigger=1).count()
    _feed(parts[2:], table_dir)
    got = replays.sensor_late_updates_stream(spark, src, store=store, checkpoint=ck,
                                             max_files_per_trigger=1)
    assert_same(got, sf001, sensors.SENSOR_LATE_UPDATES_SQL)
    side = replays.sensor_late_side_output_stream(spark, src, max_files_per_trigger=1)
    assert_same(side, sf001, sensors.SENSOR_LATE_SIDE_OUTPUT_SQL)


def test_count_windows_stream_restart_equals_batch(spark, sf001):
    from eddy.plans import replays, sensors

    work = tempfile.mkdtemp(prefix="eddy-countwin-")
    parts = _split(spark, sf001, "sensor_readings", "arrival_ts", work, PARTS)
    src = os.path.join(work, "src")
    table_dir = os.path.join(src, "sensor_readings.parquet")
    target, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    _feed(parts[:2], table_dir)
    replays.sensor_count_window_sliding_stream(spark, src, target=target, checkpoint=ck,
                                               max_files_per_trigger=1).count()
    _feed(parts[2:], table_dir)
    got = replays.sensor_count_window_sliding_stream(spark, src, target=target, checkpoint=ck,
                                                     max_files_per_trigger=1)
    assert_same(got, sf001, sensors.SENSOR_COUNT_WINDOW_SLIDING_SQL)


def test_rack_pattern_stream_restart_equals_batch(spark, sf001):
    from eddy.plans import alerts, replays

    work = tempfile.mkdtemp(prefix="eddy-racks-")
    parts = _split(spark, sf001, "rack_telemetry", "event_id", work, PARTS)
    src = os.path.join(work, "src")
    table_dir = os.path.join(src, "rack_telemetry.parquet")
    store, ck = os.path.join(work, "store"), os.path.join(work, "ck")
    _feed(parts[:2], table_dir)
    replays.rack_temperature_warnings_stream(spark, src, store=store, checkpoint=ck,
                                             max_files_per_trigger=1).count()
    _feed(parts[2:], table_dir)
    got = replays.rack_temperature_warnings_stream(spark, src, store=store, checkpoint=ck,
                                                   max_files_per_trigger=1)
    assert_same(got, sf001, alerts.RACK_TEMPERATURE_WARNINGS_SQL)


def test_login_burst_stream_over_several_batches_equals_batch(spark, sf001):
    from eddy.plans import alerts, replays

    work = tempfile.mkdtemp(prefix="eddy-logins-")
    parts = _split(spark, sf001, "login_log", "log_id", work, PARTS)
    src = os.path.join(work, "src")
    _feed(parts, os.path.join(src, "login_log.parquet"))
    got = replays.login_failure_bursts_stream(spark, src, max_files_per_trigger=1)
    assert_same(got, sf001, alerts.LOGIN_FAILURE_BURSTS_SQL)


@pytest.mark.parametrize(("stream", "batch", "table", "key"), [
    (replays.login_failure_bursts_stream, alerts.login_failure_bursts, "login_log", "log_id"),
    (replays.rack_temperature_warnings_stream, alerts.rack_temperature_warnings, "rack_telemetry", "event_id"),
    (replays.rack_temperature_alerts_stream, alerts.rack_temperature_alerts, "rack_telemetry", "event_id"),
])
def test_patterns_do_not_depend_on_the_order_of_files(spark, sf001, tmp_path, stream, batch, table, key):
    for rest in (1, 0):  # every second event comes after all others
        rows = read_table(spark, sf001, table).where(F.col(key) % 2 == rest)
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
        got = stream(spark, str(tmp_path), store=f"{tmp_path}/store", checkpoint=f"{tmp_path}/progress")
    want = batch(spark, sf001)
    assert want.count() and sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))


def test_inactivity_timer_stream_restart_equals_batch(spark, sf001):
    from eddy.plans import replays, sensors

    work = tempfile.mkdtemp(prefix="eddy-timers-")
    parts = _split(spark, sf001, "sensor_readings", "arrival_ts", work, PARTS)
    src = os.path.join(work, "src")
    table_dir = os.path.join(src, "sensor_readings.parquet")
    store, ck = os.path.join(work, "store"), os.path.join(work, "ck")
    _feed(parts[:2], table_dir)
    replays.sensor_inactivity_timeout_stream(spark, src, store=store, checkpoint=ck,
                                             max_files_per_trigger=1).count()
    _feed(parts[2:], table_dir)
    got = replays.sensor_inactivity_timeout_stream(spark, src, store=store, checkpoint=ck,
                                                   max_files_per_trigger=1)
    assert_same(got, sf001, sensors.SENSOR_INACTIVITY_TIMEOUT_SQL)


def test_delayed_notice_stream_over_several_batches_equals_batch(spark, sf001):
    from eddy.plans import replays, sensors

    work = tempfile.mkdtemp(prefix="eddy-notices-")
    parts = _split(spark, sf001, "sensor_readings", "arrival_ts", work, PARTS)
    src = os.path.join(work, "src")
    _feed(parts, os.path.join(src, "sensor_readings.parquet"))
    got = replays.sensor_delayed_notice_stream(spark, src, max_files_per_trigger=1)
    assert_same(got, sf001, sensors.SENSOR_DELAYED_NOTICE_SQL)
