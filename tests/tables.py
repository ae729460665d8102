"""Build small workload tables for a test in a fresh folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from eddy.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, tz=UTC)


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each ``name -> rows`` as ``<root>/<name>.parquet`` with its declared schema."""
    root = tempfile.mkdtemp(prefix="eddy-tables-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    return v


def rows_of(df, *cols):
    """Sorted tuples of ``cols``; timestamps as naive UTC datetimes."""
    return sorted(tuple(_plain(r[c]) for c in cols) for r in df.collect())


def at(seconds: float) -> dt.datetime:
    """A naive UTC datetime, as collected timestamps come back."""
    return _plain(ts(seconds))
