"""Order-dependent operators that stay distributed when one key is huge.

Running totals, "the previous/next row of this key", sessions and bounded
event patterns all depend on an order.  The textbook plan is a window
partitioned by the key, which puts a whole key -- the crawler user, a busy
sensor, one of ten racks, or the single global order -- into one task.

Here every such operator cuts the order into *slices*: consecutive ranges of
the order's leading time column.  The heavy work (window frames, lag/lead)
runs per ``(key, slice)``, a per-slice summary (one row per key and slice) is
reduced with a small window over the slices of a key, and the result is
joined back.  A hot key therefore spreads over as many tasks as it has
slices, and the global order (no key) over all slices; only the summary, at
most one row per slice, meets in one place.  Slices come from
:func:`slice_bounds`, which cuts at quantiles so that no slice holds much
more than a target number of rows of all keys together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"
# Names the number of tasks of a sliced table in the metadata of its slice column.
TASKS = "tasks"

# Bounds the table of slice bounds in a plan and the broadcast summary of the global order.
MAX_SLICES = 20_000

# About how many rows of a table with several slices a task sorts at once.
TASK_ROWS = 250_000


def slice_bounds(
    df: DataFrame, position: Column, target_rows: int = 1_000_000, min_width: int = 1
) -> list[int]:
    """Positions at which slices of about ``target_rows`` rows begin, but for the first slice.

    The bounds are approximate quantiles, so busy hours get narrow slices and
    a stray early or late row doesn't widen the others.  Slices are at least
    ``min_width`` wide.  Beyond ``MAX_SLICES`` slices grow instead.  Tables of
    up to ``target_rows`` rows have one slice, and no bounds.
    """
    rows = df.select(position.cast("long").alias("at"))
    slices = min(MAX_SLICES, math.ceil(rows.agg(F.count("at")).first()[0] / max(1, target_rows)))
    if slices < 2:
        return []
    shares = [i / slices for i in range(1, slices)]
    bounds: list[int] = []
    for at in rows.agg(F.percentile_approx("at", shares, max(10_000, 4 * slices))).first()[0]:
        if not bounds or at - bounds[-1] >= max(1, min_width):
            bounds.append(at)
    return bounds


def slice_number(position: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at or before ``position``, by binary search."""
    if not bounds:
        # Always 0, but no literal: joins on a constant would lose their key.
        return position.cast("long") % F.lit(1)
    table = F.lit(bounds).cast("array<bigint>")
    steps = F.lit([1 << i for i in reversed(range(len(bounds).bit_length()))])
    # The search gets the position as an element.  Where a lambda takes a column from outside, Spark
    # may filter the other side of a join on slices by that column, which isn't there.
    return F.get(F.transform(F.array(position), lambda sought: F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.get(table, at + step - 1) <= sought, at + step).otherwise(at),
    )), F.lit(0)).cast("long")


def add_slices(
    df: DataFrame, position: Column, target_rows: int = 1_000_000, name: str = SLICE,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the number of each row's slice along ``position`` as column ``name``.

    Where ``df`` takes long to work out, ``like`` gives the positions to cut at instead: a table
    with at least the positions of ``df``, and few others.
    """
    bounds = slice_bounds(df if like is None else like, position, target_rows)
    return df.withColumn(name, slice_number(position, bounds))


def micros_of(column: str, unit: str) -> Column:
    """Microseconds since the epoch of a timestamp or an epoch number column."""
    c = F.col(column)
    if unit == "timestamp":
        return F.unix_micros(c)
    scale = {"s": 1_000_000, "ms": 1_000, "us": 1}[unit]
    return c.cast("long") * F.lit(scale)


def sliced_once(df: DataFrame, position: Column, keys: Sequence[str], copy_key: str,
                target_rows: int = 1_000_000, task_rows: int | None = None) -> DataFrame:
    """Add each row's slice and drop exact copies (equal ``copy_key``).

    Copies share every column, so they land in the same ``(keys, slice)``
    partition; hash-partitioning once on ``(keys, slice)`` lets the
    de-duplication and every later slice-local window reuse one shuffle.
    Its partitions grow in number with the table, not in size; ``task_rows`` is for jobs
    that need smaller ones than ``TASK_ROWS``.
    """
    bounds = slice_bounds(df, position, target_rows)
    part = [*keys, SLICE]
    sliced = df.withColumn(SLICE, slice_number(position, bounds))
    if bounds:
        # Given a number, Spark doesn't merge partitions that are small only when compressed.
        least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        tasks = max(least, (len(bounds) + 1) * target_rows // (task_rows or TASK_ROWS))
        spread = sliced.withMetadata(SLICE, {TASKS: tasks}).repartition(tasks, *part)
    else:
        spread = sliced.repartition(*part)
    return spread.dropDuplicates([*part, copy_key])


def gathered(summary: DataFrame, keys: Sequence[str], slice_col: str = SLICE) -> DataFrame:
    """Bring a key's rows of all slices together, in as many tasks as the sliced table has.

    A summary of slices grows with the number of keys, so a fixed number of tasks wouldn't do.
    """
    tasks = summary.schema[slice_col].metadata.get(TASKS)
    return summary.repartition(tasks, *keys) if tasks and keys else summary


def _combine(how: str, local: Column, before: Column) -> Column:
    if how == "sum":
        return F.when(local.isNull() & before.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(before, F.lit(0))
        )
    if how == "max":
        return F.greatest(local, before)
    if how == "min":
        return F.least(local, before)
    raise ValueError(how)


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def running(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
    slice_col: str = SLICE,
) -> DataFrame:
    """Running ``how`` (sum, max or min) of ``value`` per key along ``order``.

    ``inclusive`` counts the row itself; otherwise only earlier rows count
    (null when there are none).  ``df`` must carry ``slice_col``, which must
    not decrease along ``order`` within a key (see :func:`add_slices`).
    Nulls in ``value`` are skipped, as in SQL aggregates.
    """
    part = [*keys, slice_col]
    agg = _AGG[how]
    frame = (
        Window.partitionBy(*part)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    base = df.withColumn("_v", value)
    local = base.withColumn("_local", agg("_v").over(frame))
    summary = gathered(base.groupBy(*part).agg(agg("_v").alias("_slice_agg")), keys, slice_col)
    before_frame = (
        Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = summary.select(*part, agg("_slice_agg").over(before_frame).alias("_before"))
    if not keys:
        # At most MAX_SLICES rows by construction of the slices.
        offsets = F.broadcast(offsets)
    joined = local.join(offsets, on=part, how="left")
    return joined.withColumn(out, _combine(how, F.col("_local"), F.col("_before"))).drop(
        "_v", "_local", "_before"
    )


def neighbor(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    out: str,
    direction: str = "prev",
    slice_col: str = SLICE,
) -> DataFrame:
    """Attach the previous (``prev``) or next (``next``) row of the same key.

    ``out`` is a struct of ``fields`` of that row, or null at the key's
    first (last) row.  ``order`` must be unique within a key.  The row one
    step away is found inside the slice; at a slice edge it is the edge row
    of the nearest non-empty slice of the key, read from the slice summary.
    """
    part = [*keys, slice_col]
    rec = F.struct(*[F.col(f) for f in fields])
    rank = F.struct(*[F.col(o) for o in order])
    w = Window.partitionBy(*part).orderBy(*order)
    step = F.lag(rec, 1) if direction == "prev" else F.lead(rec, 1)
    local = df.withColumn("_local", step.over(w))
    if direction == "prev":
        summary = df.groupBy(*part).agg(F.max_by(rec, rank).alias("_edge_rec"))
        edge = F.lag("_edge_rec", 1)
    else:
        summary = df.groupBy(*part).agg(F.min_by(rec, rank).alias("_edge_rec"))
        edge = F.lead("_edge_rec", 1)
    sw = Window.partitionBy(*keys).orderBy(slice_col)
    offsets = summary.select(*part, edge.over(sw).alias("_edge"))
    if not keys:
        offsets = F.broadcast(offsets)
    joined = local.join(offsets, on=part, how="left")
    return joined.withColumn(out, F.coalesce(F.col("_local"), F.col("_edge"))).drop(
        "_local", "_edge"
    )


def row_number_in(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    out: str,
    slice_col: str = SLICE,
) -> DataFrame:
    """1-based position of each row among its key's rows along ``order``."""
    return running(df, keys=keys, order=order, value=F.lit(1).cast("long"), out=out,
                   slice_col=slice_col)


def sessions(
    df: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    tiebreak: str,
    gap: int,
    out: str = "session_start",
    cut: str | None = None,
    slice_col: str = SLICE,
) -> DataFrame:
    """Label each row with the start time of its gap session.

    Per key, rows sorted by ``time`` form a session while each row is at
    most ``gap`` after the previous one; a longer pause starts a new
    session.  The label is the session's first ``time``.  Rows exactly
    ``gap`` apart stay in one session.  Column ``cut``, if named, tells whether the
    session has rows in other slices too.
    """
    part = [*keys, slice_col]
    w = Window.partitionBy(*part).orderBy(time, tiebreak)
    at = F.col(time)
    # Null in a slice's first row, whose session may have begun in an earlier slice.
    rows = df.withColumn("_start", F.when(at - F.lag(time).over(w) > F.lit(gap), at))
    local = rows.withColumn(
        "_local", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = gathered(rows.groupBy(*part).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"), F.max("_start").alias("_inner")), keys, slice_col)
    across = Window.partitionBy(*keys).orderBy(slice_col)
    pause = F.col("_first") - F.lag("_last").over(across)
    opened = summary.withColumn("_edge", F.when(pause.isNull() | (pause > F.lit(gap)), F.col("_first")))
    earlier = F.max(F.greatest("_inner", "_edge")).over(
        across.rowsBetween(Window.unboundedPreceding, -1))
    carried = opened.select(
        *part, F.coalesce("_edge", earlier).alias("_carried"), "_inner", F.col("_edge").isNull().alias("_begun"),
        F.coalesce(F.lead("_first").over(across) - F.col("_last") <= F.lit(gap), F.lit(False)).alias("_goes_on"))
    found = local.join(carried, part).withColumn(out, F.coalesce("_local", "_carried"))
    if cut:
        last = F.col(out) == F.coalesce("_inner", "_carried")
        found = found.withColumn(cut, (F.col("_local").isNull() & F.col("_begun")) | (last & F.col("_goes_on")))
    return found.drop("_start", "_local", "_carried", "_inner", "_begun", "_goes_on")


def with_following(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    bound: int,
    bounds: list[int],
    fields: Sequence[str],
    steps: int,
    prefix: str = "next",
    direction: str = "next",
) -> DataFrame:
    """Attach the next (or previous) ``steps`` rows of a key for bounded patterns.

    For patterns whose matches span at most ``bound`` in time (the first
    column of ``order``), rows farther away never match.  ``bounds`` are
    those of slices at least ``bound`` wide.  Only rows within ``bound`` of a
    slice's edge are copied into the neighbour slice, and ``lead``/``lag`` run
    per ``(key, slice)`` with no key ever gathered in one task.  A returned
    neighbour is always the true one; a null means the true neighbour (if
    any) lies beyond the bound, so it cannot match.
    Adds columns ``{prefix}1 .. {prefix}{steps}``, structs of ``fields``.
    """
    time, shift = F.col(order[0]), F.lit(-bound if direction == "next" else bound)
    home = slice_number(time, bounds)
    both = df.withColumn("_own", home).withColumn(
        "_home", F.explode(F.array_distinct(F.array("_own", slice_number(time + shift, bounds)))))
    w = Window.partitionBy(*keys, "_home").orderBy(*order)
    rec = F.struct(*[F.col(f) for f in fields])
    step = F.lead if direction == "next" else F.lag
    found = [step(rec, i).over(w).alias(f"{prefix}{i}") for i in range(1, steps + 1)]
    return both.select("*", *found).where("_own = _home").drop("_own", "_home")
