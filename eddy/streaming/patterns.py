"""Event patterns on a stream, whatever order its files come in.

A match involves only events less than the pattern's span apart.  New events can
therefore change only the matches that end in their own slice of time or, near its
end, in the next one.  Each micro-batch finds the matches of those slices again,
among all their events and those of the slice before, with the matcher that also
runs on whole tables.  Its result replaces the slices' earlier matches: a late event
adds matches and can also break one, as when it comes between two that had to be
consecutive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eddy.streaming import history, jobs

Matcher = Callable[[DataFrame], DataFrame]


def run_pattern_stream(events: DataFrame, *, store: str, checkpoint: str, time: str, event_id: str, span: int,
                       width: int, match: Matcher, end_time: str) -> DataFrame:
    """Match over the available input and return all matches so far.

    ``time`` and the matches' ``end_time`` are whole numbers in the unit of ``span`` and of the
    slices' ``width``, which is no less than ``span``.  Repeated events count once.
    """
    spark = events.sparkSession
    of_event, of_match = F.col(time), F.col(end_time)

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        history.keep(batch, batch_id, f"{store}/events", of_event, width)
        changed = history.slices_in(batch, of_event, of_event + span, width=width)
        around = history.kept(spark, f"{store}/events", batch.schema, changed | {s - 1 for s in changed}, batch_id + 1)
        found = match(around.dropDuplicates([event_id]))
        history.keep(found.where(history.slice_of(of_match, width).isin(sorted(changed))), batch_id, f"{store}/matches", of_match, width)
        newest = spark.createDataFrame([(s, batch_id) for s in changed], "slice long, newest long")
        jobs.upsert_batch(newest.withColumn("_batch", F.col("newest")), batch_id, store=f"{store}/newest", key="slice",
                          rank=["_batch"], values=["newest"])

    history.run(events, each, checkpoint)
    none = match(spark.createDataFrame([], events.schema))
    if not jobs._is_dir(spark, f"{store}/newest"):
        return none
    newest = jobs.read_store(spark, f"{store}/newest", key="slice", rank=[], values=["newest"])
    found = spark.read.schema(StructType([*none.schema.fields]).add("slice", "long").add("batch_id", "long")).parquet(f"{store}/matches")
    return found.join(newest.withColumnRenamed("newest", "batch_id"), ["slice", "batch_id"], "left_semi").select(*none.columns)
