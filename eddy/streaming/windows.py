"""Streaming forms of windowed aggregates and time-bounded joins.

Windowed aggregates run in update mode and upsert each updated window into a
store keyed by ``(keys, window_start)``, so after the input is read the store
holds every window's final value.

Windows and joined rows stay in the state store, since a file may bring rows of
any age; a watermark would drop old rows.  So the result equals the batch job's,
and the state grows with the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.streaming import jobs


def window_updates(stream: DataFrame, *, keys: Sequence[str], time: str, size_s: int,
                   slide_s: int | None, aggs: dict[str, Column],
                   distinct_by: str | None = None) -> DataFrame:
    """Updated window aggregates of a stream, one row per changed window and batch.

    ``distinct_by`` drops repeated deliveries of a row first.
    """
    s = jobs.without_redeliveries(stream, distinct_by) if distinct_by else stream
    size = f"{int(size_s)} seconds"
    w = F.window(time, size) if not slide_s or slide_s == size_s else F.window(
        time, size, f"{int(slide_s)} seconds")
    return s.groupBy(*keys, w.alias("_w")).agg(
        *[e.alias(n) for n, e in aggs.items()]).select(
        *keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        *aggs.keys())


def windows_to_store(updates: DataFrame, *, keys: Sequence[str], values: Sequence[str],
                     store: str, checkpoint: str, timeout_s: float | None = None) -> StreamingQuery:
    """Upsert updated windows into ``store`` until the available input is read."""
    q = jobs.upsert_stream(updates, store=store, checkpoint=checkpoint,
                           key=[*keys, "window_start"], rank=[],
                           values=["window_end", *values], output_mode="update")
    return jobs.run_available(q, timeout_s)


def read_windows(spark: SparkSession, store: str, *, keys: Sequence[str],
                 values: Sequence[str]) -> DataFrame:
    """Final window values: the latest update of each window."""
    return jobs.read_store(spark, store, key=[*keys, "window_start"], rank=[],
                           values=["window_end", *values])


def interval_join_stream(left: DataFrame, right: DataFrame, *, on: str, left_time: str,
                         right_time: str, lower_s: int, upper_s: int) -> DataFrame:
    """Stream-stream pairs with equal ``on`` and ``l + lower <= r <= l + upper``."""
    l, r = left.alias("l"), right.alias("r")
    cond = (
        (F.col(f"l.{on}") == F.col(f"r.{on}"))
        & (F.col(f"r.{right_time}") >= F.col(f"l.{left_time}") + F.make_dt_interval(
            secs=F.lit(lower_s)))
        & (F.col(f"r.{right_time}") <= F.col(f"l.{left_time}") + F.make_dt_interval(
            secs=F.lit(upper_s)))
    )
    return l.join(r, cond, "inner")
