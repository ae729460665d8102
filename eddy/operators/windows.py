"""Time windows, count windows and window cascades.

Time windows are epoch-aligned and half-open ``[start, end)``; empty
windows give no row.  They are plain ``groupBy(keys, window(...))``
aggregates, so Spark combines partial results before the shuffle and a hot
key costs no more than its share of windows.

Count windows number a key's rows in arrival order with the skew-safe
:func:`eddy.operators.ordered.row_number_in`; the windows themselves are
then ordinary grouped aggregates on the row number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _duration(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def time_windows(
    df: DataFrame,
    *,
    keys: Sequence[str],
    time: Column,
    size_s: int,
    slide_s: int | None = None,
    aggs: dict[str, Column],
) -> DataFrame:
    """Aggregate ``aggs`` (name to expression) per key and time window.

    Windows are tumbling, or sliding when ``slide_s`` differs from
    ``size_s``.  Output columns: ``keys``, ``window_start``,
    ``window_end``, then the ``aggs`` names.
    """
    if slide_s is None or slide_s == size_s:
        w = F.window(time, _duration(size_s))
    else:
        w = F.window(time, _duration(size_s), _duration(slide_s))
    return (
        df.groupBy(*keys, w.alias("_w"))
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
        .select(
            *keys,
            F.col("_w.start").alias("window_start"),
            F.col("_w.end").alias("window_end"),
            *aggs.keys(),
        )
    )


def count_tumbling(
    df: DataFrame,
    *,
    keys: Sequence[str],
    n: str,
    size: int,
    aggs: Sequence[Column],
) -> DataFrame:
    """Cut each key's numbered rows into groups ``1..size``, ``size+1..2*size`` ...

    Only full groups give a row.  Adds ``window_no`` (1-based).
    """
    grouped = df.withColumn("window_no", F.floor((F.col(n) - 1) / F.lit(size)).cast("long") + 1)
    return (
        grouped.groupBy(*keys, "window_no")
        .agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        .where(F.col("_rows") == F.lit(size))
        .drop("_rows")
    )


def count_sliding(
    df: DataFrame,
    *,
    keys: Sequence[str],
    n: str,
    size: int,
    slide: int,
    value: str,
    carry: str,
) -> DataFrame:
    """At every ``slide``-th row n of a key, sum ``value`` over rows ``n-size+1..n``.

    Each row is sent to the (at most ``ceil(size/slide)``) emitting rows
    whose range covers it, then summed with a grouped aggregate, so no
    window frame is needed.  Output: ``keys``, ``n``, ``carry`` of row n,
    ``readings`` (rows covered), ``vc_sum`` (null if all values are null).
    """
    targets = F.filter(
        F.sequence(F.col(n), F.col(n) + F.lit(size - 1)),
        lambda t: F.pmod(t, F.lit(slide)) == F.lit(0),
    )
    spread = df.select(
        *keys,
        F.col(n).alias("_src"),
        F.col(value).alias("_val"),
        F.col(carry).alias("_carry"),
        F.explode(targets).alias("n"),
    )
    return (
        spread.groupBy(*keys, "n")
        .agg(
            F.max(F.when(F.col("_src") == F.col("n"), F.col("_carry"))).alias(carry),
            F.count(F.lit(1)).alias("readings"),
            F.sum(F.col("_val").cast("long")).alias("vc_sum"),
            F.max((F.col("_src") == F.col("n")).cast("int")).alias("_present"),
        )
        .where(F.col("_present") == F.lit(1))
        .drop("_present")
    )
