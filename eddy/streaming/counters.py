"""Running counts per key on a stream, one output row per input row.

Spark's streaming aggregates emit per changed key and micro-batch; a
running count that emits for every event needs the previous count in keyed
state.  :class:`RunningCount` keeps it in a value state, numbers a key's new
rows in the given order within each micro-batch, and emits every row with
its count (append mode: each emitted row is final).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


class RunningCount(StatefulProcessor):
    """Number each key's rows 1, 2, ... across micro-batches, in ``order``."""

    def __init__(self, order: Sequence[str], columns: Sequence[str]):
        self.order = list(order)
        self.columns = list(columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n LONG")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        start = int(self.count.get()[0]) if self.count.exists() else 0
        n = len(batch)
        self.count.update((start + n,))
        out = batch[self.columns].copy()
        out["cnt"] = np.arange(start + 1, start + n + 1, dtype="int64")
        yield out

    def close(self) -> None:
        pass


def running_counts_stream(rows: DataFrame, *, key: str, order: Sequence[str],
                          columns: Sequence[str], output_schema: str) -> DataFrame:
    """Each row of a stream with ``cnt``, its 1-based position among its key's rows.

    Rows of one micro-batch are ordered by ``order``; micro-batches must
    arrive in that order too (file streams replay files in arrival order).
    """
    return rows.groupBy(key).transformWithStateInPandas(
        RunningCount(order, columns), outputStructType=output_schema, outputMode="Append",
        timeMode="None")


COUNT_WINDOW_STATE = ("n LONG, recent ARRAY<STRUCT<reading_id: LONG, vc: INT>>, "
                      "group_first LONG, group_sum LONG, group_values LONG")
COUNT_WINDOW_OUTPUT = ("kind STRING, sensor_id STRING, n LONG, reading_id LONG, readings LONG, "
                       "first_reading_id LONG, vc_sum LONG")


class CountWindows(StatefulProcessor):
    """Count windows of a key's rows in arrival order, kept in one value state.

    Emits a 'sliding' row at every ``slide``-th row n, covering rows
    ``n - size + 1 .. n``, and a 'tumbling' row for every full group of
    ``size`` rows.  The state holds the row count, the last ``size - 1``
    rows and the open tumbling group.
    """

    def __init__(self, size: int = 5, slide: int = 2):
        self.size = size
        self.slide = slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("windows", COUNT_WINDOW_STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(
            ["arrival_ts", "reading_id"], kind="stable")
        saved = self.state.get()
        if saved is not None:
            n, recent, first, total, values = saved
            recent = [(int(r[0]), None if r[1] is None else int(r[1])) for r in (recent or [])]
        else:
            n, recent, first, total, values = 0, [], None, 0, 0
        out = []
        for reading_id, vc in zip(batch["reading_id"], batch["vc"]):
            n += 1
            vc = None if pd.isna(vc) else int(vc)
            recent = (recent + [(int(reading_id), vc)])[-self.size:]
            if n % self.slide == 0:
                known = [v for _, v in recent if v is not None]
                out.append(("sliding", key[0], n, int(reading_id), len(recent), None,
                            sum(known) if known else None))
            if first is None:
                first, total, values = int(reading_id), 0, 0
            if vc is not None:
                total, values = total + vc, values + 1
            if n % self.size == 0:
                out.append(("tumbling", key[0], n // self.size, int(reading_id), self.size, first,
                            total if values else None))
                first, total, values = None, 0, 0
            recent = recent[-(self.size - 1):]
        self.state.update((n, recent, first, total, values))
        yield pd.DataFrame(out, columns=["kind", "sensor_id", "n", "reading_id", "readings",
                                         "first_reading_id", "vc_sum"])

    def close(self) -> None:
        pass


def count_windows_stream(readings: DataFrame, size: int = 5, slide: int = 2) -> DataFrame:
    """Sliding and tumbling count windows of each sensor's readings, as a stream."""
    rows = readings.select("sensor_id", "reading_id", "vc", "arrival_ts")
    return rows.groupBy("sensor_id").transformWithStateInPandas(
        CountWindows(size, slide), outputStructType=COUNT_WINDOW_OUTPUT, outputMode="Append",
        timeMode="None")
