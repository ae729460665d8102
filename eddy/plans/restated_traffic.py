"""Hourly traffic, reported when an hour closes and corrected when late page views come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.session import fresh_dir, use_utc
from eddy.streaming import history, jobs

HOUR = 3600
EVENT = ["seq", "user_id", "behavior", "ts", "ingest_ts"]
ARRIVAL = "struct<ingest_ts:timestamp,seq:long>"
FIGURES = "hour long, pv_at_close long, uv_at_close long, pv long, uv long, last_restated timestamp"


def hours_closed_by(events: DataFrame, delay_s: int) -> DataFrame:
    """Each hour that has events, and the last hour that each event closes with its earliest such event."""
    had = events.select(history.slice_of(F.col("ts"), HOUR).alias("hour"), F.lit(None).cast(ARRIVAL).alias("closed_at"))
    closing = events.select((history.slice_of(F.col("ts") - delay_s, HOUR) - 1).alias("hour"), F.struct("ingest_ts", "seq").alias("closed_at"))
    return had.union(closing).groupBy("hour").agg(F.min("closed_at").alias("closed_at"))


def closings(marks: DataFrame) -> DataFrame:
    """When each hour closed, null if it is open; an event that closes an hour closes all earlier ones too.

    The window runs over one row per hour.
    """
    hours = marks.groupBy("hour").agg(F.min("closed_at").alias("closed_at"))
    return hours.select("hour", F.min("closed_at").over(Window.orderBy(F.desc("hour"))).alias("closed_at"))


def figures_of(events: DataFrame, closed: DataFrame) -> DataFrame:
    """Page views and visitors of each hour, on time and in all.  Counting per visitor first spreads a busy hour."""
    views = events.where("behavior = 'pv'").withColumn("hour", history.slice_of(F.col("ts"), HOUR)).join(closed, "hour")
    late = F.coalesce(F.struct("ingest_ts", "seq") > F.col("closed_at"), F.lit(False))
    per_user = views.groupBy("hour", "user_id").agg(
        F.count_if(~late).alias("on_time"), F.count(F.lit(1)).alias("views"), F.max(F.when(late, F.col("ingest_ts"))).alias("restated"))
    return per_user.groupBy("hour").agg(
        F.sum("on_time").alias("pv_at_close"), F.count(F.when(F.col("on_time") > 0, F.col("user_id"))).alias("uv_at_close"),
        F.sum("views").alias("pv"), F.count("user_id").alias("uv"), F.max("restated").alias("last_restated"))


def hourly_traffic_restatement(spark: SparkSession, root: str, delay_s: int = 5, store: str | None = None, checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Page views and visitors of every hour, both when it closed and with what came later.

    An hour closes once an event from ``delay_s`` after its end has arrived.  Its figures are stored
    in that micro-batch.  Later ones correct only the hours that their events concern.  Hours that
    are still open at the end of input are reported but not stored.
    """
    use_utc(spark)
    work = fresh_dir(spark, "hourly_traffic_restatement")
    store, checkpoint = store or f"{work}/store", checkpoint or f"{work}/progress"
    stream = jobs.stream_table(spark, root, "behavior_log", max_files_per_trigger).select(*EVENT)

    def marks(before: int | None = None) -> DataFrame:
        return history.kept(spark, f"{store}/marks", f"hour long, closed_at {ARRIVAL}", {0}, before)

    def each(batch: DataFrame, batch_id: int) -> None:
        events = history.unseen(batch, batch_id, f"{store}/events", "seq", F.col("ts"), HOUR)
        history.keep(hours_closed_by(events, delay_s).coalesce(1), batch_id, f"{store}/marks", F.lit(0), 1)
        closed = closings(marks(batch_id + 1)).where("closed_at IS NOT NULL")
        before = closings(marks(batch_id)).where("closed_at IS NOT NULL")
        touched = events.where("behavior = 'pv'").select(history.slice_of(F.col("ts"), HOUR).alias("hour"))
        moved = closed.join(before, ["hour", "closed_at"], "left_anti").select("hour")
        hours = {r[0] for r in touched.union(moved).distinct().join(closed, "hour", "left_semi").collect()}
        views = history.kept(spark, f"{store}/events", stream.schema, hours, batch_id + 1)
        history.keep(figures_of(views, closed), batch_id, f"{store}/figures", F.col("hour"), 1)

    history.run(stream, each, checkpoint)
    still_open = closings(marks()).where("closed_at IS NULL")
    views = history.kept(spark, f"{store}/events", stream.schema, {r["hour"] for r in still_open.collect()})
    return history.newest(spark, f"{store}/figures", FIGURES).unionByName(figures_of(views, still_open)).select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"), "pv_at_close", "uv_at_close", "pv", "uv", "last_restated")


HOURLY_TRAFFIC_RESTATEMENT_SQL = """
WITH b AS (SELECT DISTINCT * FROM behavior_log),
m AS (SELECT *, max(ts) OVER (ORDER BY ingest_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM b),
p AS (SELECT *, ts - ts % 3600 AS hour, coalesce(newest >= ts - ts % 3600 + 3605, false) AS late FROM m WHERE behavior = 'pv')
SELECT to_timestamp(hour) AS hour_start, count(*) FILTER (WHERE NOT late) AS pv_at_close,
       count(DISTINCT user_id) FILTER (WHERE NOT late) AS uv_at_close, count(*) AS pv, count(DISTINCT user_id) AS uv,
       max(ingest_ts) FILTER (WHERE late) AS last_restated
FROM p GROUP BY hour
"""
