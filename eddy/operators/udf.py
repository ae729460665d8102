"""Extension points for callers' own Python functions, all Arrow-batched.

* :func:`map_partitions` -- a function over whole partitions with one setup
  per partition (``mapInPandas``).
* :func:`scalar_with_setup` -- a per-row map or predicate with a one-time
  setup, as an iterator pandas UDF (setup runs once per task, not per row).
* :func:`table_function` -- a generator of zero or more rows per input row,
  registered as a Python UDTF and joined laterally in SQL.
* :class:`Aggregate` / :func:`fold_groups` -- a mergeable aggregate with
  create, add, merge and result steps.  Partial accumulators are built per
  partition (``mapInPandas``), so each key sends at most one accumulator
  per partition through the shuffle, then merged after a hash exchange on
  the key: a hot key never gathers its rows in one place.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_partitions(df: DataFrame, make: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]],
                   schema: T.StructType | str) -> DataFrame:
    """Apply ``make()`` once per partition and the function it returns to each batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = make()
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def scalar_with_setup(make: Callable[[], Callable[[pd.Series], pd.Series]],
                      return_type: T.DataType | str) -> Callable[..., Column]:
    """A column function from ``make()``, whose setup runs once per task."""

    @F.pandas_udf(return_type)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fn = make()
        for s in batches:
            yield fn(s)

    return run


def table_function(spark: SparkSession, name: str, cls: type, return_type: str):
    """Register ``cls`` (with an ``eval`` generator) as SQL table function ``name``."""
    from pyspark.sql.functions import udtf

    fn = udtf(cls, returnType=return_type)
    spark.udtf.register(name, fn)
    return fn


class Aggregate:
    """A mergeable aggregate: ``create() -> acc``, ``add(acc, rows) -> acc``,
    ``merge(a, b) -> acc`` and ``result(acc) -> dict``.

    ``add`` receives a pandas DataFrame of rows of one key (one batch at a
    time), so it can work vectorised.
    """

    def create(self):
        raise NotImplementedError

    def add(self, acc, rows: pd.DataFrame):
        raise NotImplementedError

    def merge(self, a, b):
        raise NotImplementedError

    def result(self, acc) -> dict:
        raise NotImplementedError


def fold_groups(df: DataFrame, keys: Sequence[str], agg: Aggregate,
                result_schema: str, chunk_rows: int = 1_000_000) -> DataFrame:
    """Fold each key's rows with ``agg``; output ``keys`` plus the result fields.

    ``result_schema`` lists the result fields as DDL (``"n BIGINT, r DOUBLE"``).
    Arrow batches are pooled into chunks of up to ``chunk_rows`` rows before
    grouping, so ``add`` sees large slices and memory stays bounded.
    """
    keys = list(keys)
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType([*key_fields, T.StructField("_acc", T.BinaryType())])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        pool, size = [], 0
        for batch in batches:
            pool.append(batch)
            size += batch.num_rows
            if size >= chunk_rows:
                yield frame(pa.Table.from_batches(pool))
                pool, size = [], 0
        if pool:
            yield frame(pa.Table.from_batches(pool))

    def frame(table: pa.Table) -> pd.DataFrame:
        rows = table.to_pandas()
        for k in keys:  # pandas would turn 64-bit integers beside nulls into floats
            rows[k] = pd.Series(table[k].to_pylist(), dtype=object)
        return rows

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict = {}
        for pdf in chunks(batches):
            for key, rows in pdf.groupby(keys, dropna=False, sort=False):
                k = tuple(None if pd.isna(part) else part for part in (key if isinstance(key, tuple) else (key,)))
                accs[k] = agg.add(accs.get(k, agg.create()), rows)
        yield batch_of([{**dict(zip(keys, k)), "_acc": pickle.dumps(a)} for k, a in accs.items()], partial_schema)

    out_fields = T._parse_datatype_string(result_schema)
    final_schema = T.StructType([*key_fields, *out_fields.fields])

    def batch_of(rows: list[dict], schema: T.StructType) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict = {}
        for batch in batches:
            for row in batch.to_pylist():
                acc = pickle.loads(row.pop("_acc"))
                k = tuple(row.values())
                merged[k] = agg.merge(merged[k], acc) if k in merged else acc
        yield batch_of([{**dict(zip(keys, k)), **agg.result(acc)} for k, acc in merged.items()], final_schema)

    # All accumulators of a key meet in one partition after the hash exchange;
    # each partition then merges its keys in one pass.
    partials = df.mapInArrow(partial, partial_schema)
    return partials.repartition(*keys).mapInArrow(final, final_schema)
