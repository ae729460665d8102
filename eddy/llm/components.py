"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.shared import stored


def star(links: DataFrame, folder: str, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest one.

    The smallest neighbours are stored, so that the join with them can split a
    node with very many links over several tasks.
    """
    both = links if not larger else links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = stored(both.groupBy("high").agg(F.min("low").alias("least")), f"{folder}-least")
    joined = both.join(least, "high").withColumn("least", F.least("high", "least"))
    if larger:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
    return stored(moved.where("high > low").distinct(), folder)


def connected(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each linked node can reach (``node``, ``root``).

    ``links`` has two columns of one type.  Nodes without links, and roots, have
    no row.  Large-star and small-star steps alternate until every node hangs on
    its root; their number grows with the logarithm of the longest path.  Each
    step's table is written to ``folder``, so a lost executor costs one step.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    now = stored(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
                 f"{folder}/links")
    state, step = None, 0
    total = (F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    while (after := tuple(now.agg(*total).first())) != state:
        state, step = after, step + 1
        now = star(star(now, f"{folder}/{step}-large", True), f"{folder}/{step}-small", False)
    return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
