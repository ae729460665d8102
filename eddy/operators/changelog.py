"""Changelog forms of running results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_retractions(counted: DataFrame) -> DataFrame:
    """A running count as a retract changelog: withdraw ``cnt - 1``, then add ``cnt``."""
    changes = F.filter(
        F.array(
            F.when(F.col("cnt") > 1, F.struct(F.lit(False).alias("is_add"),
                                              (F.col("cnt") - 1).alias("c"))),
            F.struct(F.lit(True).alias("is_add"), F.col("cnt").alias("c")),
        ),
        lambda x: x.isNotNull(),
    )
    return counted.select("msg_id", "pos", "word", F.explode(changes).alias("_ch")).select(
        "msg_id", "pos", F.col("_ch.is_add").alias("is_add"), "word", F.col("_ch.c").alias("cnt"))
