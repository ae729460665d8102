"""Numbers rows within groups of any size, without bringing a group together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.shared import stored


def ranked(rows: DataFrame, group: str, order: Sequence[str], folder: str) -> DataFrame:
    """Add ``rank``, a row's place in its group from 0, and ``group_rows``, the rows of the group.

    All rows are sorted together and dealt over tasks by range, so a large group
    lies in several tasks; each task's share of a group is then counted to tell
    where its ranks begin.  Nulls come first and equal rows in any order.  A null
    ``group`` is a group too.  ``folder`` takes the sorted rows.
    """
    # Equal rows differ in their number, so that many of them don't fall to one task.
    numbered = rows.withColumn("_number", F.monotonically_increasing_id())
    keys = [group, *order, "_number"]
    ordered = numbered.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_number")
    kept = stored(ordered.withColumn("_at", F.monotonically_increasing_id()), folder)
    share = F.shiftright("_at", 33)
    shares = kept.groupBy(F.col(group).alias("_group"), share.alias("_share")).agg(
        F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    whole = Window.partitionBy("_group")
    starts = shares.select(
        "_group", "_share", F.sum("_rows").over(whole).alias("group_rows"),
        (F.sum("_rows").over(whole.orderBy("_share")) - F.col("_rows") - F.col("_first")).alias("_shift"))
    same = F.col(group).eqNullSafe(F.col("_group")) & (share == F.col("_share"))
    return kept.join(starts, same).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("rank"), "group_rows")
