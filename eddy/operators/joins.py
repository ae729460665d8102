"""Joins: as-of (versioned table), interval, same-window and small-set joins.

Broadcasts happen only behind an explicit row-count check against
``broadcast_rows``; above it the same join runs as a shuffle join on the
key plus a time bucket, so no single key lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Versioned tables up to this many rows are broadcast to every task.
BROADCAST_ROWS = 2_000_000


def versions_with_validity(
    versions: DataFrame,
    *,
    key: str,
    version_time: str,
    prefer: Sequence[Column],
) -> DataFrame:
    """One version per ``(key, version_time)`` with its validity range.

    Among versions sharing key and time, the greatest ``prefer`` struct
    wins.  ``valid_to`` is the next version's time (null for the newest).
    """
    rank = F.struct(*prefer)
    cols = [c for c in versions.columns if c not in (key, version_time)]
    winners = versions.groupBy(key, version_time).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_v")
    )
    w = Window.partitionBy(key).orderBy(version_time)
    return winners.select(
        key,
        F.col(version_time).alias("valid_from"),
        F.lead(version_time).over(w).alias("valid_to"),
        *[F.col(f"_v.{c}").alias(c) for c in cols],
    )


def as_of(
    facts: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    fact_time: Column,
    version_time: str,
    prefer: Sequence[Column],
    take: Sequence[str],
    version_time_as: str | None = None,
    how: str = "left",
    broadcast_rows: int = BROADCAST_ROWS,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """Give each fact the newest version with ``version_time <= fact_time``.

    ``how='left'`` keeps facts with no qualifying version (nulls); ``inner``
    drops them.  Adds ``take`` columns of the version and, if
    ``version_time_as`` is given, the version's time under that name.

    Both sides are cut into ``bucket_seconds`` time buckets: a version is
    repeated in each bucket its validity range shares with the facts, and
    the join is an equi-join on ``(key, bucket)`` plus the range test, so no
    fact is compared with versions of other buckets and a key with few
    values still spreads over many buckets.  The repeated versions are
    broadcast when there are at most ``broadcast_rows`` of them; otherwise
    both sides are shuffled on ``(key, bucket)``.
    """
    valid = versions_with_validity(versions, key=key, version_time=version_time, prefer=prefer)
    picked = valid.select(
        F.col(key).alias("_vk"),
        "valid_from",
        "valid_to",
        *[F.col(c).alias(f"_take_{c}") for c in take],
    )
    width = F.lit(int(bucket_seconds) * 1_000_000)

    def bucket(ts: Column) -> Column:
        return F.floor(F.unix_micros(ts) / width).cast("long")

    f = facts.withColumn("_ft", fact_time).withColumn("_b", bucket(F.col("_ft")))
    lo, hi = f.agg(F.min("_b"), F.max("_b")).first()
    lo, hi = (0, 0) if lo is None else (int(lo), int(hi))
    first = F.greatest(bucket(F.col("valid_from")), F.lit(lo))
    last = F.least(F.coalesce(bucket(F.col("valid_to")), F.lit(hi)), F.lit(hi))
    spread = picked.where(first <= last).withColumn("_vb", F.explode(F.sequence(first, last)))
    if spread.count() <= broadcast_rows:
        spread = F.broadcast(spread)
    in_range = (F.col("_ft") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("_ft") < F.col("valid_to"))
    )
    cond = (F.col(key) == F.col("_vk")) & (F.col("_b") == F.col("_vb")) & in_range
    out = f.join(spread, cond, how)
    for c in take:
        out = out.withColumnRenamed(f"_take_{c}", c)
    if version_time_as:
        out = out.withColumnRenamed("valid_from", version_time_as)
    else:
        out = out.drop("valid_from")
    return out.drop("_vk", "valid_to", "_ft", "_b", "_vb")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    *,
    on: str,
    left_time: str,
    right_time: str,
    lower: int,
    upper: int,
) -> DataFrame:
    """Pairs with equal ``on`` and ``l + lower <= r <= l + upper`` (both ends in)."""
    l, r = left.alias("l"), right.alias("r")
    cond = (
        (F.col(f"l.{on}") == F.col(f"r.{on}"))
        & (F.col(f"r.{right_time}") >= F.col(f"l.{left_time}") + F.lit(lower))
        & (F.col(f"r.{right_time}") <= F.col(f"l.{left_time}") + F.lit(upper))
    )
    return l.join(r, cond, "inner")


def window_join(
    left: DataFrame,
    right: DataFrame,
    *,
    on: str,
    left_time: Column,
    right_time: Column,
    size_s: int,
) -> DataFrame:
    """Pairs with equal ``on`` whose times fall in the same tumbling window.

    Both sides get the epoch-aligned window start, then an equi-join on
    ``(on, window_start)``: no range condition is needed.
    """
    width = F.lit(int(size_s) * 1_000_000)

    def start(ts: Column) -> Column:
        us = F.unix_micros(ts)
        return F.timestamp_micros(us - F.pmod(us, width))

    l = left.withColumn("window_start", start(left_time)).alias("l")
    r = right.withColumn("window_start", start(right_time)).alias("r")
    cond = (F.col(f"l.{on}") == F.col(f"r.{on}")) & (
        F.col("l.window_start") == F.col("r.window_start")
    )
    return l.join(r, cond, "inner")


def exclude_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose ``column`` equals any of ``values`` (exact match).

    The exclusion set is a caller parameter, so its size is known; it is
    broadcast as a one-column table and applied as a left anti join.
    Null values of ``column`` are kept, as they equal nothing.
    """
    spark = df.sparkSession
    if not values:
        return df
    small = spark.createDataFrame([(v,) for v in values], "_x string")
    return df.join(F.broadcast(small), df[column] == small["_x"], "left_anti")
