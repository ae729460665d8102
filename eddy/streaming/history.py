"""Rows that a stream has brought, kept by time so that late ones can meet them.

A micro-batch writes its rows to ``<folder>/slice=<n>/batch_id=<m>``, where a slice is a
span of the rows' own time.  A micro-batch that runs again replaces what it wrote.
Later ones read only the slices that their rows concern, so their cost depends on the
new rows and not on the age of the stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eddy.operators import ordered
from eddy.sources.files import matching
from eddy.streaming import jobs


def slice_of(time: Column, width: int) -> Column:
    return F.floor(time / width).cast("long")


def keep(rows: DataFrame, batch_id: int, folder: str, time: Column, width: int) -> None:
    """Write a micro-batch's rows to their slices.

    Rows of a slice are brought together first; otherwise each task would write a file to every slice.
    Spark splits slices that are too large for one task.
    """
    (rows.withColumns({"slice": slice_of(time, width), "batch_id": F.lit(batch_id).cast("long")}).hint("rebalance", F.col("slice"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slice", "batch_id").parquet(folder))


def _stored(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """All rows in ``folder`` with their ``slice`` and ``batch_id``."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else StructType([*schema.fields])
    fields = fields.add("slice", "long").add("batch_id", "long")
    return spark.read.schema(fields).parquet(folder) if jobs._is_dir(spark, folder) else spark.createDataFrame([], fields)


def kept(spark: SparkSession, folder: str, schema: StructType | str, slices: Iterable[int], before: int | None = None,
         since: int = 0) -> DataFrame:
    """The rows of some slices that micro-batches from ``since`` on, or to one ``before`` another, brought."""
    rows = _stored(spark, folder, schema).where(F.col("slice").isin(sorted(slices)) & (F.col("batch_id") >= since))
    return (rows if before is None else rows.where(F.col("batch_id") < before)).drop("slice", "batch_id")


def newest(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """The rows of every slice, as the last micro-batch that wrote to the slice left it."""
    rows = _stored(spark, folder, schema)
    return rows.join(rows.groupBy("slice").agg(F.max("batch_id").alias("batch_id")), ["slice", "batch_id"]).drop("slice", "batch_id")


def slices_in(rows: DataFrame, *times: Column, width: int) -> set[int]:
    """The slices that any of ``times`` fall in; as many as the rows' time spans at most."""
    return {r[0] for r in rows.select(F.explode(F.array(*(slice_of(t, width) for t in times)))).distinct().collect()} - {None}


def later_slices(spark: SparkSession, folder: str, first: int | None = None) -> set[int]:
    """The slices that have rows, from ``first`` on."""
    found = {int(name.rsplit("=", 1)[1]) for name in matching(spark, f"{folder}/slice=*") if not name.endswith("__")}
    return {s for s in found if first is None or s >= first}


def once_per(rows: DataFrame, key: str, number: int) -> DataFrame:
    """One row of each ``key``.  Tasks grow in number with the ``number`` of rows, not in size."""
    tasks = -(-number // ordered.TASK_ROWS)
    return (rows.repartition(tasks, key) if tasks > 1 else rows).dropDuplicates([key])


def unseen(batch: DataFrame, batch_id: int, folder: str, key: str, time: Column, width: int) -> DataFrame:
    """A micro-batch's rows without those whose ``key`` came before; they are kept in ``folder``.

    Copies of a row must share its ``time``, so only keys of the same slices are compared.
    """
    spark = batch.sparkSession
    rows_of = dict(batch.groupBy(slice_of(time, width)).count().collect())  # as many as the rows' time spans at most
    new = once_per(batch, key, sum(rows_of.values()))
    if batch_id:
        new = new.join(kept(spark, folder, batch.schema, set(rows_of) - {None}, batch_id).select(key), key, "left_anti")
    keep(new.select(*batch.columns), batch_id, folder, time, width)
    return kept(spark, folder, batch.schema, set(rows_of) - {None}, batch_id + 1, since=batch_id)


def run(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand every micro-batch of the available input to ``each``."""
    jobs.run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each).trigger(availableNow=True).start())
