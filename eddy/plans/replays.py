"""Streaming runs of windowed reports and joins, equal to their batch forms.

Each job reads its tables as file streams (one micro-batch per new file),
keeps windows and join state however old they are, and returns the final
content of its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import trimmed_comma_tokens
from eddy.operators.changelog import as_retractions
from eddy.operators.ordered import (
    add_slices,
    micros_of,
    neighbor,
    row_number_in,
    running,
    sliced_once,
)
from eddy.plans.alerts import alerts_of, bursts_of, warnings_of
from eddy.plans.sensors import ARRIVAL, late_emissions, late_status
from eddy.session import fresh_dir, use_utc
from eddy.sources.messages import VALID, decode_clicks, topic
from eddy.streaming import jobs
from eddy.streaming.counters import COUNT_WINDOW_OUTPUT, count_windows_stream, running_counts_stream
from eddy.streaming.patterns import run_pattern_stream
from eddy.streaming.profile import use_rocksdb
from eddy.streaming.windows import interval_join_stream, read_windows, window_updates, \
    windows_to_store


def _dirs(spark: SparkSession, name: str, store: str | None, checkpoint: str | None):
    base = fresh_dir(spark, name)
    return store or f"{base}/store", checkpoint or f"{base}/progress"


def sensor_tumbling_sum_stream(spark: SparkSession, root: str, size_s: int = 5,
                               store: str | None = None,
                               checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Five-second sensor windows (count, level sum, first arrived ts) from a stream."""
    use_utc(spark)
    store, checkpoint = _dirs(spark, "sensor_tumbling_sum_stream", store, checkpoint)
    stream = jobs.stream_table(spark, root, "sensor_readings", max_files_per_trigger).withColumn(
        "event_time", F.timestamp_seconds("ts"))
    values = ["readings", "vc_sum", "first_ts"]
    updates = window_updates(
        stream, keys=["sensor_id"], time="event_time", size_s=size_s, slide_s=None,
        distinct_by="reading_id",
        aggs={"readings": F.count(F.lit(1)), "vc_sum": F.sum(F.col("vc").cast("long")),
              "first_ts": F.min_by("ts", F.struct("arrival_ts", "reading_id"))})
    windows_to_store(updates, keys=["sensor_id"], values=values, store=store,
                     checkpoint=checkpoint)
    return read_windows(spark, store, keys=["sensor_id"], values=values).select(
        "sensor_id", "window_start", "window_end", *values)


def word_count_arrival_windows_stream(spark: SparkSession, root: str, size_s: int = 5,
                                      store: str | None = None,
                                      checkpoint: str | None = None,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw-line word counts per five-second arrival window, from a stream."""
    use_utc(spark)
    store, checkpoint = _dirs(spark, "word_count_arrival_windows_stream", store, checkpoint)
    msgs = topic(jobs.stream_table(spark, root, "topic_messages", max_files_per_trigger),
                 "raw_lines")
    tokens = msgs.select("arrival_ts", F.explode(trimmed_comma_tokens(F.col("payload"))).alias(
        "word"))
    updates = window_updates(tokens, keys=["word"], time="arrival_ts", size_s=size_s,
                             slide_s=None, aggs={"count": F.count(F.lit(1))})
    windows_to_store(updates, keys=["word"], values=["count"], store=store,
                     checkpoint=checkpoint)
    return read_windows(spark, store, keys=["word"], values=["count"]).select(
        "window_start", "window_end", "word", "count")


def order_receipt_interval_join_stream(spark: SparkSession, root: str, lower_s: int = 0,
                                       upper_s: int = 2,
                                       target: str | None = None,
                                       checkpoint: str | None = None) -> DataFrame:
    """Payments joined to receipts 0 to 2 seconds later, as a stream-stream join."""
    use_utc(spark)
    target, checkpoint = _dirs(spark, "order_receipt_interval_join_stream", target, checkpoint)
    pays = jobs.stream_table(spark, root, "order_log").where(
        (F.col("event") == F.lit("pay")) & F.col("tx_id").isNotNull()).select(
        "log_id", "tx_id", F.col("ts").alias("pay_ts"),
        F.timestamp_seconds("ts").alias("pay_time"))
    recs = jobs.stream_table(spark, root, "receipt_log").select(
        "tx_id", "channel", F.col("ts").alias("receipt_ts"),
        F.timestamp_seconds("ts").alias("receipt_time"))
    recs = recs.dropDuplicates(["tx_id", "channel", "receipt_ts", "receipt_time"])
    pairs = interval_join_stream(pays, recs, on="tx_id", left_time="pay_time",
                                 right_time="receipt_time", lower_s=lower_s, upper_s=upper_s)
    out = pairs.select(F.col("l.log_id").alias("log_id"), F.col("l.tx_id").alias("tx_id"),
                       F.col("l.pay_ts").alias("pay_ts"), F.col("r.receipt_ts").alias("receipt_ts"),
                       F.col("r.channel").alias("channel"))
    jobs.run_available(jobs.file_sink(out, target, checkpoint))
    return spark.read.schema(
        "log_id BIGINT, tx_id STRING, pay_ts BIGINT, receipt_ts BIGINT, channel STRING"
    ).parquet(target)


# --- running counts with keyed state ---------------------------------------------------------

_TOKEN_ORDER = ["arrival_ts", "msg_id", "pos"]
_COUNTED = "msg_id LONG, pos INT, word STRING, cnt LONG"


def _raw_line_tokens(msgs: DataFrame) -> DataFrame:
    return topic(msgs, "raw_lines").select(
        "msg_id", "arrival_ts",
        F.posexplode(trimmed_comma_tokens(F.col("payload"))).alias("pos", "word"),
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def _counted_to_files(spark: SparkSession, tokens: DataFrame, name: str, target: str | None,
                      checkpoint: str | None, retract: bool) -> DataFrame:
    use_rocksdb(spark)
    target, checkpoint = _dirs(spark, name, target, checkpoint)
    counted = running_counts_stream(tokens, key="word", order=_TOKEN_ORDER,
                                    columns=["msg_id", "pos", "word"], output_schema=_COUNTED)
    out = as_retractions(counted) if retract else counted
    jobs.run_available(jobs.file_sink(out, target, checkpoint))
    if retract:
        return spark.read.schema(
            "msg_id LONG, pos INT, is_add BOOLEAN, word STRING, cnt LONG").parquet(target)
    return spark.read.schema(_COUNTED).parquet(target)


def word_count_retract_changelog_stream(spark: SparkSession, root: str,
                                        target: str | None = None, checkpoint: str | None = None,
                                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw-lines word count as a retract changelog, from a keyed-state stream."""
    use_utc(spark)
    msgs = jobs.stream_table(spark, root, "topic_messages", max_files_per_trigger)
    return _counted_to_files(spark, _raw_line_tokens(msgs), "word_count_retract_changelog_stream",
                             target, checkpoint, retract=True)


def union_streams_running_counts_stream(spark: SparkSession, root: str, dropped: str = "p_00001",
                                        target: str | None = None,
                                        checkpoint: str | None = None,
                                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw-line words and clicked products merged into one stream with running counts."""
    use_utc(spark)
    msgs = jobs.stream_table(spark, root, "topic_messages", max_files_per_trigger)
    clicks = decode_clicks(msgs).where(F.col(VALID) & F.col("product_id").isNotNull()).select(
        "msg_id", "arrival_ts", F.lit(1).alias("pos"), F.col("product_id").alias("word"))
    merged = _raw_line_tokens(msgs).unionByName(clicks).where(F.col("word") != F.lit(dropped))
    return _counted_to_files(spark, merged, "union_streams_running_counts_stream", target,
                             checkpoint, retract=False).select("msg_id", "pos", "word", "cnt")


# --- late data across micro-batches ----------------------------------------------------------

_CLASSIFIED = ["reading_id", "sensor_id", "ts", "vc", "arrival_ts", "max_earlier_ts", "_ws",
               "status"]


def _overwrite_batch(df: DataFrame, batch_id: int, path: str) -> None:
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def classify_late_batch(batch: DataFrame, batch_id: int, *, store: str, size_s: int,
                        delay_s: int, allowance_s: int) -> None:
    """Classify one micro-batch of readings against the per-event watermark.

    The largest event time of all earlier micro-batches is kept as one
    mark per batch in ``<store>/marks``; within the batch the largest
    earlier event time comes from the skew-safe running maximum.  A
    replayed batch reads only the marks of batches before it and
    overwrites its own rows and mark, so a restart changes nothing.
    """
    spark = batch.sparkSession
    marks = f"{store}/marks"
    prev = None
    if jobs._is_dir(spark, marks):
        prev = spark.read.parquet(marks).where(F.col("batch_id") < F.lit(batch_id)).agg(
            F.max("max_ts")).first()[0]
    rows = batch.dropDuplicates(["reading_id"])
    pos = micros_of("arrival_ts", "timestamp")
    sliced = sliced_once(rows, pos, [], "reading_id")
    m = running(sliced, keys=[], order=ARRIVAL, value=F.col("ts"), out="_m_in", how="max",
                inclusive=False)
    m = m.withColumn("max_earlier_ts", F.greatest("_m_in", F.lit(prev).cast("long")))
    _overwrite_batch(late_status(m, size_s, delay_s, allowance_s).select(*_CLASSIFIED),
                     batch_id, f"{store}/rows")
    top = rows.agg(F.max("ts")).first()[0]
    mark = max([x for x in (prev, top) if x is not None], default=None)
    _overwrite_batch(spark.createDataFrame([(mark,)], "max_ts LONG"), batch_id, marks)


def _late_store(spark: SparkSession, root: str, name: str, size_s: int, delay_s: int,
                allowance_s: int, store: str | None, checkpoint: str | None,
                max_files_per_trigger: int | None) -> DataFrame:
    use_utc(spark)
    store, checkpoint = _dirs(spark, name, store, checkpoint)
    stream = jobs.stream_table(spark, root, "sensor_readings", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        classify_late_batch(batch, batch_id, store=store, size_s=size_s, delay_s=delay_s,
                            allowance_s=allowance_s)

    q = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
         .trigger(availableNow=True).start())
    jobs.run_available(q)
    rows = spark.read.parquet(f"{store}/rows")
    first = rows.groupBy("reading_id").agg(
        F.min_by(F.struct(*_CLASSIFIED), "batch_id").alias("_r")).select("_r.*")
    return first


def sensor_late_updates_stream(spark: SparkSession, root: str, size_s: int = 5,
                               delay_s: int = 2, allowance_s: int = 2,
                               store: str | None = None, checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Late-update window emissions from a stream, the watermark carried across batches."""
    c = _late_store(spark, root, "sensor_late_updates_stream", size_s, delay_s, allowance_s,
                    store, checkpoint, max_files_per_trigger)
    return late_emissions(c, size_s)


def sensor_late_side_output_stream(spark: SparkSession, root: str, size_s: int = 5,
                                   delay_s: int = 2, allowance_s: int = 2,
                                   store: str | None = None, checkpoint: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The late side output from a stream, the watermark carried across batches."""
    c = _late_store(spark, root, "sensor_late_side_output_stream", size_s, delay_s,
                    allowance_s, store, checkpoint, max_files_per_trigger)
    return c.where(F.col("status") == "dropped").select(
        "reading_id", "sensor_id", "ts", "vc", F.timestamp_seconds("_ws").alias("window_start"),
        "max_earlier_ts")


# --- count windows with keyed state ----------------------------------------------------------

def _count_windows(spark: SparkSession, root: str, name: str, size: int, slide: int,
                   target: str | None, checkpoint: str | None,
                   max_files_per_trigger: int | None) -> DataFrame:
    use_utc(spark)
    use_rocksdb(spark)
    target, checkpoint = _dirs(spark, name, target, checkpoint)
    readings = jobs.without_redeliveries(
        jobs.stream_table(spark, root, "sensor_readings", max_files_per_trigger),
        key="reading_id")
    out = count_windows_stream(readings, size, slide)
    jobs.run_available(jobs.file_sink(out, target, checkpoint))
    return spark.read.schema(COUNT_WINDOW_OUTPUT).parquet(target)


def sensor_count_window_sliding_stream(spark: SparkSession, root: str, size: int = 5,
                                       slide: int = 2, target: str | None = None,
                                       checkpoint: str | None = None,
                                       max_files_per_trigger: int | None = None) -> DataFrame:
    """At every second reading of a sensor, the sum of its last five, from a keyed-state stream."""
    rows = _count_windows(spark, root, "sensor_count_window_sliding_stream", size, slide, target,
                          checkpoint, max_files_per_trigger)
    return rows.where(F.col("kind") == "sliding").select(
        "sensor_id", "n", "reading_id", "readings", "vc_sum")


def sensor_count_window_tumbling_stream(spark: SparkSession, root: str, size: int = 5,
                                        target: str | None = None,
                                        checkpoint: str | None = None,
                                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Full groups of five readings per sensor, from a keyed-state stream."""
    rows = _count_windows(spark, root, "sensor_count_window_tumbling_stream", size, 2, target,
                          checkpoint, max_files_per_trigger)
    return rows.where(F.col("kind") == "tumbling").select(
        "sensor_id", F.col("n").alias("window_no"), "first_reading_id",
        F.col("reading_id").alias("last_reading_id"), "vc_sum")


# --- event patterns across micro-batches -----------------------------------------------------

def rack_temperature_warnings_stream(spark: SparkSession, root: str, store: str | None = None,
                                     checkpoint: str | None = None,
                                     max_files_per_trigger: int | None = None,
                                     slice_rows: int = 1_000_000) -> DataFrame:
    """Rack temperature warnings from a stream whose events come in any order."""
    use_utc(spark)
    store, checkpoint = _dirs(spark, "rack_temperature_warnings_stream", store, checkpoint)
    return run_pattern_stream(
        jobs.stream_table(spark, root, "rack_telemetry", max_files_per_trigger),
        store=store, checkpoint=checkpoint, time="ts_ms", event_id="event_id", span=10_000, width=3_600_000,
        match=lambda events: warnings_of(events, slice_rows=slice_rows), end_time="warning_ts_ms")


def rack_temperature_alerts_stream(spark: SparkSession, root: str, store: str | None = None,
                                   checkpoint: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Escalating rack warnings over the warnings matched by the stream."""
    return alerts_of(rack_temperature_warnings_stream(
        spark, root, store=store, checkpoint=checkpoint, max_files_per_trigger=max_files_per_trigger))


def login_failure_bursts_stream(spark: SparkSession, root: str, store: str | None = None,
                                checkpoint: str | None = None,
                                max_files_per_trigger: int | None = None,
                                slice_rows: int = 1_000_000) -> DataFrame:
    """Three failed logins within ten seconds, on a stream whose events come in any order."""
    use_utc(spark)
    store, checkpoint = _dirs(spark, "login_failure_bursts_stream", store, checkpoint)
    fails = jobs.stream_table(spark, root, "login_log", max_files_per_trigger).where(
        F.col("status") == F.lit("fail"))
    return run_pattern_stream(
        fails, store=store, checkpoint=checkpoint, time="ts", event_id="log_id", span=10, width=3600,
        match=lambda events: bursts_of(events, slice_rows=slice_rows), end_time="last_ts")


# --- inactivity timers across micro-batches --------------------------------------------------

_TIMER_STATE = ("part STRING, reading_id LONG, sensor_id STRING, ts LONG, arrival_ts TIMESTAMP, "
                "cnt LONG, max_ts LONG, batch_id LONG")
_TIMER_COLS = ["part", "reading_id", "sensor_id", "ts", "arrival_ts", "cnt", "max_ts"]


def _timer_state(spark: SparkSession, store: str, batch_id: int | None) -> DataFrame | None:
    path = f"{store}/state"
    if not jobs._is_dir(spark, path):
        return None
    df = spark.read.schema(_TIMER_STATE).parquet(path)
    if batch_id is not None:
        df = df.where(F.col("batch_id") < F.lit(batch_id))
    top = df.agg(F.max("batch_id")).first()[0]
    return None if top is None else df.where(F.col("batch_id") == F.lit(top)).drop("batch_id")


def timeout_batch(batch: DataFrame, batch_id: int, *, store: str, gap_ms: int,
                  delay_ms: int) -> None:
    """Decide the timers of one micro-batch of readings.

    A reading's timer is decided when the next reading of its sensor
    arrives: it fires if that reading met a watermark at or past
    ``ts + gap``.  Each sensor's last reading stays undecided ('open') in
    the state with its running count; a 'mark' row carries the largest
    event time seen, so the per-event watermark continues across batches.
    """
    spark = batch.sparkSession
    state = _timer_state(spark, store, batch_id)
    prev = None
    opened = None
    if state is not None:
        prev = state.where(F.col("part") == "mark").agg(F.max("max_ts")).first()[0]
        opened = state.where(F.col("part") == "open")
    rows = batch.dropDuplicates(["reading_id"]).select("reading_id", "sensor_id", "ts",
                                                        "arrival_ts")
    pos = micros_of("arrival_ts", "timestamp")
    sliced = sliced_once(rows, pos, [], "reading_id")
    m = running(sliced, keys=[], order=ARRIVAL, value=F.col("ts"), out="_m_in", how="max",
                inclusive=False)
    m = m.withColumn("_me", F.greatest("_m_in", F.lit(prev).cast("long"))).withColumn(
        "_wm", F.col("_me") * F.lit(1000) - F.lit(delay_ms + 1))
    counted = row_number_in(m, keys=["sensor_id"], order=ARRIVAL, out="_pos")
    if opened is not None:
        base = opened.select("sensor_id", F.col("cnt").alias("_base"))
        counted = counted.join(base, "sensor_id", "left")
    else:
        counted = counted.withColumn("_base", F.lit(None).cast("long"))
    current = counted.select("reading_id", "sensor_id", "ts", "arrival_ts",
                             (F.coalesce("_base", F.lit(0)) + F.col("_pos")).alias("cnt"), "_wm")
    pool = current
    if opened is not None:
        pool = current.unionByName(opened.select(
            "reading_id", "sensor_id", "ts", "arrival_ts", "cnt",
            F.lit(None).cast("long").alias("_wm")))
    pos2 = micros_of("arrival_ts", "timestamp")
    pool = add_slices(pool, pos2)
    nxt = neighbor(pool, keys=["sensor_id"], order=ARRIVAL, fields=["_wm"], out="_next",
                   direction="next")
    decided = nxt.where(F.col("_next").isNotNull())
    fired = decided.where(F.col("_next._wm") >= F.col("ts") * F.lit(1000) + F.lit(gap_ms))
    _overwrite_batch(fired.select("reading_id", "sensor_id", "ts", "cnt"), batch_id,
                     f"{store}/fired")
    still_open = nxt.where(F.col("_next").isNull()).select(
        F.lit("open").alias("part"), "reading_id", "sensor_id", "ts", "arrival_ts", "cnt",
        F.lit(None).cast("long").alias("max_ts"))
    top = rows.agg(F.max("ts")).first()[0]
    seen = max([x for x in (prev, top) if x is not None], default=None)
    mark = spark.createDataFrame([("mark", seen)], "part STRING, max_ts LONG").select(
        "part", F.lit(None).cast("long").alias("reading_id"),
        F.lit(None).cast("string").alias("sensor_id"), F.lit(None).cast("long").alias("ts"),
        F.lit(None).cast("timestamp").alias("arrival_ts"), F.lit(None).cast("long").alias("cnt"),
        "max_ts")
    _overwrite_batch(still_open.select(*_TIMER_COLS).unionByName(mark.select(*_TIMER_COLS)),
                     batch_id, f"{store}/state")


def sensor_inactivity_timeout_stream(spark: SparkSession, root: str, gap_ms: int = 1000,
                                     delay_ms: int = 60_000, store: str | None = None,
                                     checkpoint: str | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Inactivity timers from a stream; at end of input every open timer fires."""
    use_utc(spark)
    store, checkpoint = _dirs(spark, "sensor_inactivity_timeout_stream", store, checkpoint)
    readings = jobs.without_redeliveries(
        jobs.stream_table(spark, root, "sensor_readings", max_files_per_trigger),
        key="reading_id")

    def each(batch: DataFrame, batch_id: int) -> None:
        timeout_batch(batch, batch_id, store=store, gap_ms=gap_ms, delay_ms=delay_ms)

    q = (readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
         .trigger(availableNow=True).start())
    jobs.run_available(q)
    cols = ["reading_id", "sensor_id", "ts", "cnt"]
    fired_path = f"{store}/fired"
    fired = spark.read.parquet(fired_path).select(*cols) if jobs._is_dir(
        spark, fired_path) else None
    state = _timer_state(spark, store, None)
    pending = None if state is None else state.where(F.col("part") == "open").select(*cols)
    parts = [d for d in (fired, pending) if d is not None]
    out = parts[0]
    for d in parts[1:]:
        out = out.unionByName(d)
    return out.dropDuplicates(["reading_id"])


# --- delayed notices -------------------------------------------------------------------------

def sensor_delayed_notice_stream(spark: SparkSession, root: str, delay_s: int = 5,
                                 store: str | None = None,
                                 checkpoint: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One notice per sensor and instant ``delay_s`` after each arrival, from a stream.

    Requests are counted per sensor and arrival instant, however late a file
    brings them; the fire time is the arrival instant plus ``delay_s``, and
    updated counts are upserted per notice.
    """
    use_utc(spark)
    store, checkpoint = _dirs(spark, "sensor_delayed_notice_stream", store, checkpoint)
    readings = jobs.without_redeliveries(
        jobs.stream_table(spark, root, "sensor_readings", max_files_per_trigger),
        key="reading_id")
    counts = readings.groupBy("sensor_id", "arrival_ts").agg(
        F.count(F.lit(1)).alias("requests")).select(
        "sensor_id",
        (F.col("arrival_ts") + F.make_dt_interval(secs=F.lit(delay_s))).alias("fire_ts"),
        "requests")
    q = jobs.upsert_stream(counts, store=store, checkpoint=checkpoint,
                           key=["sensor_id", "fire_ts"], rank=[], values=["requests"],
                           output_mode="update")
    jobs.run_available(q)
    return jobs.read_store(spark, store, key=["sensor_id", "fire_ts"], rank=[],
                           values=["requests"])
