"""Water-level sensor jobs over ``sensor_readings``.

Readings arrive with a recorded ``arrival_ts``; ``ts`` is event time in
epoch seconds.  Rows repeating a ``reading_id`` are redeliveries and count
once.  Arrival order is ``(arrival_ts, reading_id)``.

Per-sensor ordered jobs (running sums, count windows, sessions, timeouts)
and the global arrival order (watermarks, late data) use the slice-based
operators of :mod:`eddy.operators.ordered`, because a few sensors carry
most readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.time import clock_label, millis_label
from eddy.operators.joins import as_of
from eddy.operators.ordered import (
    micros_of,
    neighbor,
    row_number_in,
    running,
    sessions,
    sliced_once,
)
from eddy.operators.windows import count_sliding, count_tumbling, time_windows
from eddy.session import fresh_dir, use_utc
from eddy.sources.tables import read_table

ARRIVAL = ["arrival_ts", "reading_id"]
SLICE_ROWS = 1_000_000


def readings(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "sensor_readings")


def distinct_readings(spark: SparkSession, root: str) -> DataFrame:
    return readings(spark, root).dropDuplicates(["reading_id"])


def _in_arrival_slices(df: DataFrame, keys: list[str], slice_rows: int) -> DataFrame:
    pos = micros_of("arrival_ts", "timestamp")
    return sliced_once(df, pos, keys, "reading_id", slice_rows)


def _vc_sum():
    return F.sum(F.col("vc").cast("long"))


def _arrival_rank():
    return F.struct("arrival_ts", "reading_id")


# --- event-time windows -----------------------------------------------------

def sensor_tumbling_sum(spark: SparkSession, root: str, size_s: int = 5) -> DataFrame:
    """Five-second event-time windows per sensor: count, level sum, first arrived ts."""
    r = distinct_readings(spark, root)
    return time_windows(
        r, keys=["sensor_id"], time=F.timestamp_seconds("ts"), size_s=size_s,
        aggs={
            "readings": F.count(F.lit(1)),
            "vc_sum": _vc_sum(),
            "first_ts": F.min_by("ts", _arrival_rank()),
        },
    )


SENSOR_TUMBLING_SUM_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT sensor_id,
       to_timestamp(ts - (ts % 5)) AS window_start,
       to_timestamp(ts - (ts % 5) + 5) AS window_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum,
       arg_min(ts, (arrival_ts, reading_id)) AS first_ts
FROM r GROUP BY sensor_id, ts - (ts % 5)
"""


def sensor_sliding_windows(spark: SparkSession, root: str, size_s: int = 6,
                           slide_s: int = 2) -> DataFrame:
    """Six-second event-time windows every two seconds per sensor."""
    r = distinct_readings(spark, root)
    return time_windows(
        r, keys=["sensor_id"], time=F.timestamp_seconds("ts"), size_s=size_s, slide_s=slide_s,
        aggs={"readings": F.count(F.lit(1)), "vc_sum": _vc_sum()},
    )


SENSOR_SLIDING_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
w AS (SELECT r.*, (ts - (ts % 2)) - k * 2 AS ws FROM r, range(0, 3) t(k))
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 6) AS window_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum
FROM w GROUP BY sensor_id, ws
"""


def sensor_window_first_last(spark: SparkSession, root: str, size_s: int = 10,
                             slide_s: int = 5) -> DataFrame:
    """Ten-second windows every five: count and first/last arrived event times."""
    r = distinct_readings(spark, root)
    return time_windows(
        r, keys=["sensor_id"], time=F.timestamp_seconds("ts"), size_s=size_s, slide_s=slide_s,
        aggs={
            "readings": F.count(F.lit(1)),
            "first_ts": F.min_by("ts", _arrival_rank()),
            "last_ts": F.max_by("ts", _arrival_rank()),
        },
    )


SENSOR_WINDOW_FIRST_LAST_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
w AS (SELECT r.*, (ts - (ts % 5)) - k * 5 AS ws FROM r, range(0, 2) t(k))
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       count(*) AS readings,
       arg_min(ts, (arrival_ts, reading_id)) AS first_ts,
       arg_max(ts, (arrival_ts, reading_id)) AS last_ts
FROM w GROUP BY sensor_id, ws
"""


def sensor_window_event_times(spark: SparkSession, root: str, size_s: int = 5) -> DataFrame:
    """Five-second windows listing the event times of their readings in arrival order."""
    r = distinct_readings(spark, root)
    ordered = F.transform(
        F.array_sort(F.collect_list(F.struct("arrival_ts", "reading_id", "ts"))),
        lambda x: x["ts"],
    )
    return time_windows(
        r, keys=["sensor_id"], time=F.timestamp_seconds("ts"), size_s=size_s,
        aggs={"readings": F.count(F.lit(1)), "event_times": ordered},
    )


SENSOR_WINDOW_EVENT_TIMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT sensor_id, to_timestamp(ts - (ts % 5)) AS window_start,
       to_timestamp(ts - (ts % 5) + 5) AS window_end, count(*) AS readings,
       list(ts ORDER BY arrival_ts, reading_id) AS event_times
FROM r GROUP BY sensor_id, ts - (ts % 5)
"""


# --- arrival-time (processing-time replay) windows --------------------------

def sensor_arrival_window_counts(spark: SparkSession, root: str, size_s: int = 5) -> DataFrame:
    """Five-second windows on the recorded arrival time per sensor."""
    r = distinct_readings(spark, root)
    return time_windows(
        r, keys=["sensor_id"], time=F.col("arrival_ts"), size_s=size_s,
        aggs={"readings": F.count(F.lit(1)), "vc_sum": _vc_sum()},
    )


_US = "epoch_us(arrival_ts)"
_TS_OF_US = "(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds({}))"

SENSOR_ARRIVAL_WINDOW_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
b AS (SELECT *, {_US} - ({_US} % 5000000) AS ws FROM r)
SELECT sensor_id, {_TS_OF_US.format('ws')} AS window_start,
       {_TS_OF_US.format('ws + 5000000')} AS window_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum
FROM b GROUP BY sensor_id, ws
"""


def sensor_arrival_sliding(spark: SparkSession, root: str, size_s: int = 6,
                           slide_s: int = 2) -> DataFrame:
    """Six-second windows every two seconds on the recorded arrival time."""
    r = distinct_readings(spark, root)
    return time_windows(
        r, keys=["sensor_id"], time=F.col("arrival_ts"), size_s=size_s, slide_s=slide_s,
        aggs={"readings": F.count(F.lit(1)), "vc_sum": _vc_sum()},
    )


SENSOR_ARRIVAL_SLIDING_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
b AS (SELECT r.*, {_US} - ({_US} % 2000000) - k * 2000000 AS ws FROM r, range(0, 3) t(k))
SELECT sensor_id, {_TS_OF_US.format('ws')} AS window_start,
       {_TS_OF_US.format('ws + 6000000')} AS window_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum
FROM b GROUP BY sensor_id, ws
"""


# --- sessions ---------------------------------------------------------------

def _session_rows(df: DataFrame, time_col: str, gap: int, slice_rows: int) -> DataFrame:
    sliced = sliced_once(df, F.col(time_col), ["sensor_id"], "reading_id", slice_rows)
    return sessions(sliced, keys=["sensor_id"], time=time_col, tiebreak="reading_id", gap=gap)


def sensor_sessions(spark: SparkSession, root: str, gap_s: int = 5,
                    slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Event-time gap sessions per sensor (readings exactly one gap apart join)."""
    r = readings(spark, root)
    labelled = _session_rows(r, "ts", gap_s, slice_rows)
    return labelled.groupBy("sensor_id", "session_start").agg(
        F.max("ts").alias("_last"), F.count(F.lit(1)).alias("readings"), _vc_sum().alias("vc_sum")
    ).select(
        "sensor_id",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds(F.col("_last") + F.lit(gap_s)).alias("session_end"),
        "readings",
        "vc_sum",
    )


SENSOR_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) <= 5
                     THEN 0 ELSE 1 END AS brk FROM r),
s AS (SELECT *, sum(brk) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id) AS sid FROM g)
SELECT sensor_id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts) + 5) AS session_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum
FROM s GROUP BY sensor_id, sid
"""


def sensor_arrival_sessions(spark: SparkSession, root: str, gap_s: int = 5,
                            slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Gap sessions per sensor on the recorded arrival time."""
    r = readings(spark, root).withColumn("_at", F.unix_micros("arrival_ts"))
    gap = gap_s * 1_000_000
    labelled = _session_rows(r, "_at", gap, slice_rows)
    return labelled.groupBy("sensor_id", "session_start").agg(
        F.max("_at").alias("_last"), F.count(F.lit(1)).alias("readings"), _vc_sum().alias("vc_sum")
    ).select(
        "sensor_id",
        F.timestamp_micros("session_start").alias("session_start"),
        F.timestamp_micros(F.col("_last") + F.lit(gap)).alias("session_end"),
        "readings",
        "vc_sum",
    )


SENSOR_ARRIVAL_SESSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT *, {_US} AS us FROM sensor_readings),
g AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY sensor_id ORDER BY us, reading_id) <= 5000000
                     THEN 0 ELSE 1 END AS brk FROM r),
s AS (SELECT *, sum(brk) OVER (PARTITION BY sensor_id ORDER BY us, reading_id) AS sid FROM g)
SELECT sensor_id, {_TS_OF_US.format('min(us)')} AS session_start,
       {_TS_OF_US.format('max(us) + 5000000')} AS session_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum
FROM s GROUP BY sensor_id, sid
"""


# --- running values and count windows ---------------------------------------

def _numbered(spark: SparkSession, root: str, slice_rows: int) -> DataFrame:
    sliced = _in_arrival_slices(readings(spark, root), ["sensor_id"], slice_rows)
    return row_number_in(sliced, keys=["sensor_id"], order=ARRIVAL, out="n")


def sensor_running_sum(spark: SparkSession, root: str,
                       slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Running level sum per sensor for every reading, in arrival order."""
    sliced = _in_arrival_slices(readings(spark, root), ["sensor_id"], slice_rows)
    out = running(sliced, keys=["sensor_id"], order=ARRIVAL, value=F.col("vc").cast("long"),
                  out="running_vc")
    return out.select("reading_id", "sensor_id", "vc",
                      F.coalesce("running_vc", F.lit(0).cast("long")).alias("running_vc"))


SENSOR_RUNNING_SUM_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT reading_id, sensor_id, vc,
       coalesce(sum(vc) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, reading_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS running_vc
FROM r
"""


def sensor_count_window_tumbling(spark: SparkSession, root: str, size: int = 5,
                                 slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Groups of five readings per sensor in arrival order; the partial tail is dropped."""
    numbered = _numbered(spark, root, slice_rows)
    return count_tumbling(
        numbered, keys=["sensor_id"], n="n", size=size,
        aggs=[
            F.min_by("reading_id", "n").alias("first_reading_id"),
            F.max_by("reading_id", "n").alias("last_reading_id"),
            _vc_sum().alias("vc_sum"),
        ],
    ).select("sensor_id", "window_no", "first_reading_id", "last_reading_id", "vc_sum")


SENSOR_COUNT_WINDOW_TUMBLING_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival_ts, reading_id) AS n FROM r)
SELECT sensor_id, (n - 1) // 5 + 1 AS window_no,
       arg_min(reading_id, n) AS first_reading_id, arg_max(reading_id, n) AS last_reading_id,
       sum(vc)::BIGINT AS vc_sum
FROM n GROUP BY sensor_id, (n - 1) // 5 HAVING count(*) = 5
"""


def sensor_count_window_sliding(spark: SparkSession, root: str, size: int = 5, slide: int = 2,
                                slice_rows: int = SLICE_ROWS) -> DataFrame:
    """At every second reading of a sensor, the sum of its last five readings."""
    numbered = _numbered(spark, root, slice_rows)
    return count_sliding(numbered, keys=["sensor_id"], n="n", size=size, slide=slide,
                         value="vc", carry="reading_id").select(
        "sensor_id", "n", "reading_id", "readings", "vc_sum")


SENSOR_COUNT_WINDOW_SLIDING_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival_ts, reading_id) AS n FROM r)
SELECT sensor_id, n, reading_id,
       count(*) OVER (PARTITION BY sensor_id ORDER BY n ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS readings,
       sum(vc) OVER (PARTITION BY sensor_id ORDER BY n ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)::BIGINT AS vc_sum
FROM n QUALIFY n % 2 = 0
"""


# --- watermarks and late data -----------------------------------------------

def _with_max_earlier(spark: SparkSession, root: str, slice_rows: int,
                      keys: list[str] | None = None) -> DataFrame:
    sliced = _in_arrival_slices(readings(spark, root), keys or [], slice_rows)
    return running(sliced, keys=[], order=ARRIVAL, value=F.col("ts"), out="max_earlier_ts",
                   how="max", inclusive=False)


def sensor_watermark_audit(spark: SparkSession, root: str, delay_s: int = 2,
                           slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The per-event watermark each reading met on arrival, and its lateness."""
    m = _with_max_earlier(spark, root, slice_rows)
    wm = F.col("max_earlier_ts") * F.lit(1000) - F.lit(delay_s * 1000 + 1)
    return m.select(
        "reading_id", "sensor_id", "ts", "max_earlier_ts",
        wm.alias("watermark_ms"),
        (wm - F.col("ts") * F.lit(1000)).alias("lateness_ms"),
    )


SENSOR_WATERMARK_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
m AS (SELECT *, max(ts) OVER (ORDER BY arrival_ts, reading_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_ts FROM r)
SELECT reading_id, sensor_id, ts, max_earlier_ts,
       max_earlier_ts * 1000 - 2001 AS watermark_ms,
       max_earlier_ts * 1000 - 2001 - ts * 1000 AS lateness_ms
FROM m
"""


def late_status(m: DataFrame, size_s: int, delay_s: int, allowance_s: int) -> DataFrame:
    """Classify readings carrying ``max_earlier_ts`` against their window's deadlines.

    Adds ``_ws`` (window start, epoch seconds) and ``status``: 'on_time'
    before the watermark passes the window end plus ``delay_s``, 'late'
    within the further ``allowance_s``, else 'dropped'.
    """
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(size_s))
    end = start + F.lit(size_s)
    me = F.col("max_earlier_ts")
    status = (
        F.when(me.isNull() | (me < end + F.lit(delay_s)), F.lit("on_time"))
        .when(me < end + F.lit(delay_s + allowance_s), F.lit("late"))
        .otherwise(F.lit("dropped"))
    )
    return m.withColumn("_ws", start).withColumn("status", status)


def _late_classified(spark: SparkSession, root: str, size_s: int, delay_s: int,
                     allowance_s: int, slice_rows: int) -> DataFrame:
    return late_status(_with_max_earlier(spark, root, slice_rows), size_s, delay_s, allowance_s)


def late_emissions(c: DataFrame, size_s: int) -> DataFrame:
    """Window emissions of classified readings: the on-time result, then one per late update."""
    late = F.col("status") == "late"
    # On-time readings first, so running totals are what each emission reports.
    window = Window.partitionBy("sensor_id", "_ws")
    w = window.orderBy(late, *ARRIVAL).rowsBetween(Window.unboundedPreceding, 0)
    counted = c.where(F.col("status") != "dropped").select(
        "sensor_id", "_ws", late.alias("_late"),
        F.count(F.lit(1)).over(w).alias("readings"),
        F.sum(F.col("vc").cast("long")).over(w).alias("vc_sum"),
        F.count(F.when(~late, 1)).over(window).alias("_on_time"),
    )
    return counted.where(F.col("_late") | (F.col("readings") == F.col("_on_time"))).select(
        "sensor_id",
        F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds(F.col("_ws") + F.lit(size_s)).alias("window_end"),
        (F.col("readings") - F.col("_on_time")).cast("int").alias("emission"),
        "readings", "vc_sum",
    )


def sensor_late_updates(spark: SparkSession, root: str, size_s: int = 5, delay_s: int = 2,
                        allowance_s: int = 2, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Window results re-emitted for each late reading within the allowed lateness.

    Emission 0 covers a window's on-time readings; emission k adds the
    first k late updates in arrival order.  Readings past the allowance are
    never counted (see :func:`sensor_late_side_output`).  Every window is
    emitted, as at end of input all pending windows fire.
    """
    c = _late_classified(spark, root, size_s, delay_s, allowance_s, slice_rows)
    return late_emissions(c, size_s)


_LATE_BASE_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
m AS (SELECT *, max(ts) OVER (ORDER BY arrival_ts, reading_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS me,
             ts - (ts % 5) AS ws FROM r),
c AS (SELECT *, CASE WHEN me IS NULL OR me < ws + 5 + 2 THEN 'on_time'
                     WHEN me < ws + 5 + 4 THEN 'late' ELSE 'dropped' END AS status FROM m)
"""

SENSOR_LATE_UPDATES_SQL = _LATE_BASE_SQL + """,
o AS (SELECT sensor_id, ws, count(*) AS n0, sum(vc) AS s0 FROM c WHERE status = 'on_time' GROUP BY 1, 2),
l AS (SELECT sensor_id, ws, row_number() OVER (PARTITION BY sensor_id, ws ORDER BY arrival_ts, reading_id) AS k,
             sum(vc) OVER (PARTITION BY sensor_id, ws ORDER BY arrival_ts, reading_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sl
      FROM c WHERE status = 'late')
SELECT sensor_id, to_timestamp(ws) AS window_start, to_timestamp(ws + 5) AS window_end,
       0 AS emission, n0 AS readings, s0::BIGINT AS vc_sum FROM o
UNION ALL
SELECT l.sensor_id, to_timestamp(l.ws), to_timestamp(l.ws + 5), l.k::INT, coalesce(o.n0, 0) + l.k,
       CASE WHEN o.s0 IS NULL AND l.sl IS NULL THEN NULL ELSE coalesce(o.s0, 0) + coalesce(l.sl, 0) END::BIGINT
FROM l LEFT JOIN o ON l.sensor_id = o.sensor_id AND l.ws = o.ws
"""


def sensor_late_side_output(spark: SparkSession, root: str, size_s: int = 5, delay_s: int = 2,
                            allowance_s: int = 2, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Readings that arrive after their window's lateness allowance ran out."""
    c = _late_classified(spark, root, size_s, delay_s, allowance_s, slice_rows)
    return c.where(F.col("status") == "dropped").select(
        "reading_id", "sensor_id", "ts", "vc",
        F.timestamp_seconds("_ws").alias("window_start"),
        "max_earlier_ts",
    )


SENSOR_LATE_SIDE_OUTPUT_SQL = _LATE_BASE_SQL + """
SELECT reading_id, sensor_id, ts, vc, to_timestamp(ws) AS window_start, me AS max_earlier_ts
FROM c WHERE status = 'dropped'
"""


def sensor_inactivity_timeout(spark: SparkSession, root: str, gap_ms: int = 1000,
                              delay_ms: int = 60_000, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Running count per sensor, emitted when a reading's timeout fires.

    Each reading sets a timer at ``ts + gap``; a newer reading of the same
    sensor replaces it.  The timer fires if the watermark (largest earlier
    event time minus ``delay`` minus 1 ms, over all sensors) reaches it
    before that newer reading arrives.  At end of input all pending timers
    fire, so every sensor's last reading emits.
    """
    m = _with_max_earlier(spark, root, slice_rows, keys=["sensor_id"])
    m = m.withColumn("_wm", F.col("max_earlier_ts") * F.lit(1000) - F.lit(delay_ms + 1))
    counted = row_number_in(m, keys=["sensor_id"], order=ARRIVAL, out="cnt")
    nxt = neighbor(counted, keys=["sensor_id"], order=ARRIVAL, fields=["_wm"], out="_next",
                   direction="next")
    fires = F.col("_next").isNull() | (
        F.col("_next._wm") >= F.col("ts") * F.lit(1000) + F.lit(gap_ms)
    )
    return nxt.where(fires).select("reading_id", "sensor_id", "ts", "cnt")


SENSOR_INACTIVITY_TIMEOUT_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
m AS (SELECT *, max(ts) OVER (ORDER BY arrival_ts, reading_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000 - 60001 AS wm FROM r),
n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival_ts, reading_id) AS cnt,
             lead(wm) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, reading_id) AS next_wm,
             lead(reading_id) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, reading_id) AS next_id
      FROM m)
SELECT reading_id, sensor_id, ts, cnt FROM n
WHERE next_id IS NULL OR next_wm >= ts * 1000 + 1000
"""


# --- timers, labels, routing, rules -----------------------------------------

def sensor_delayed_notice(spark: SparkSession, root: str, delay_s: int = 5,
                          target: str | None = None) -> DataFrame:
    """One notice per sensor and instant, ``delay_s`` after each arrival.

    All readings pass through unchanged to the main output, ``target``/main.
    """
    main = f"{target or fresh_dir(spark, 'sensor_delayed_notice')}/main"
    distinct_readings(spark, root).write.parquet(main)
    r = spark.read.parquet(main)
    fire = F.col("arrival_ts") + F.make_dt_interval(secs=F.lit(delay_s))
    return r.groupBy("sensor_id", fire.alias("fire_ts")).agg(
        F.count(F.lit(1)).alias("requests"))


SENSOR_DELAYED_NOTICE_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT sensor_id, arrival_ts + INTERVAL 5 SECOND AS fire_ts, count(*) AS requests
FROM r GROUP BY 1, 2
"""


def reading_time_labels(spark: SparkSession, root: str) -> DataFrame:
    """Readable UTC labels of each reading's event and arrival times."""
    r = distinct_readings(spark, root)
    return r.select(
        "reading_id", "sensor_id",
        millis_label(F.col("ts") * F.lit(1000)).alias("event_time_text"),
        clock_label(F.col("arrival_ts")).alias("arrival_time_text"),
    )


READING_TIME_LABELS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT reading_id, sensor_id,
       strftime(to_timestamp(ts) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS event_time_text,
       strftime(arrival_ts AT TIME ZONE 'UTC', '%H:%M:%S') AS arrival_time_text
FROM r
"""


def level_routes(spark: SparkSession, root: str, limit: int = 30) -> DataFrame:
    """Every reading with its route: 'main' if ``vc >= limit``, else 'side'."""
    r = distinct_readings(spark, root)
    route = F.when(F.col("vc") >= F.lit(limit), F.lit("main")).otherwise(F.lit("side"))
    return r.withColumn("route", route)


def sensor_level_split_outputs(spark: SparkSession, root: str, limit: int = 30):
    """The two outputs: main carries full readings, side only ``(sensor_id, vc)``."""
    routed = level_routes(spark, root, limit)
    main = routed.where(F.col("route") == "main").drop("route")
    side = routed.where(F.col("route") == "side").select("sensor_id", "vc")
    return main, side


def sensor_level_side_split(spark: SparkSession, root: str, limit: int = 30,
                            target: str | None = None) -> DataFrame:
    """Write both outputs to ``target``/main and /side; return each reading's route."""
    target = target or fresh_dir(spark, "sensor_level_side_split")
    for name, rows in zip(("main", "side"), sensor_level_split_outputs(spark, root, limit), strict=True):
        rows.write.parquet(f"{target}/{name}")
    return level_routes(spark, root, limit).select("reading_id", "sensor_id", "vc", "route")


SENSOR_LEVEL_SIDE_SPLIT_SQL = """
SELECT DISTINCT reading_id, sensor_id, vc,
       CASE WHEN vc >= 30 THEN 'main' ELSE 'side' END AS route
FROM sensor_readings
"""


def sensor_threshold_rules(spark: SparkSession, root: str, metric: str = "vc") -> DataFrame:
    """Readings above the threshold rule version in force at their event time."""
    r = distinct_readings(spark, root)
    rules = read_table(spark, root, "alert_rules").where(F.col("metric") == F.lit(metric)).select(
        F.col("metric").alias("_metric_key"), "effective_ts", "rule_id", "threshold")
    facts = r.withColumn("_metric_key", F.lit(metric))
    joined = as_of(
        facts, rules, key="_metric_key", fact_time=F.timestamp_seconds("ts"),
        version_time="effective_ts", prefer=[F.col("rule_id")], take=["rule_id", "threshold"],
        how="inner",
    )
    return joined.where(F.col("vc") > F.col("threshold")).select(
        "reading_id", "sensor_id", "ts", "vc", "rule_id", "threshold")


SENSOR_THRESHOLD_RULES_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
j AS (SELECT r.reading_id, r.sensor_id, r.ts, r.vc, a.rule_id, a.threshold,
             row_number() OVER (PARTITION BY r.reading_id ORDER BY a.effective_ts DESC, a.rule_id DESC) AS rk
      FROM r JOIN alert_rules a ON a.metric = 'vc' AND a.effective_ts <= to_timestamp(r.ts))
SELECT reading_id, sensor_id, ts, vc, rule_id, threshold FROM j WHERE rk = 1 AND vc > threshold
"""


def processing_time_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Each reading stamped with the wall-clock time the job handled it."""
    r = distinct_readings(spark, root)
    return r.withColumn("processed_at", F.current_timestamp())
