"""Packs documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.packing_plan import plan
from eddy.llm.shared import stored
from eddy.llm.tokens import encoder, with_end
from eddy.llm.words import by_size
from eddy.operators.joins import BROADCAST_ROWS

PIECES = ("doc_id long, piece int, start long, length long, ids binary, ids_crc32 long, "
          "task int, number long")


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of each text and ``end_id``, cut into pieces of at most ``capacity``.

    ``number`` counts the pieces of equal length within a task, from 0.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in by_size(batches, "text"):
            flat, counts = with_end(*encode.encode(batch["text"]), end_id)
            pieces = -(-counts // capacity)
            of = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            lengths = np.minimum(capacity, counts[of] - piece * capacity)
            bounds = np.concatenate(([0], np.cumsum(lengths))) * 4
            data = memoryview(flat.tobytes())
            order = np.argsort(lengths, kind="stable")
            ranked = lengths[order]
            number = np.empty(len(of), np.int64)
            number[order] = seen[ranked] + np.arange(len(of)) - np.searchsorted(ranked, ranked)
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(piece * capacity),
                pa.array(lengths),
                pa.BinaryArray.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(bounds.astype(np.int32)),
                                                                   pa.py_buffer(data)]),
                pa.array([zlib.crc32(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.int64()),
                pa.array(np.full(len(of), task), pa.int32()), pa.array(number),
            ], ["doc_id", "piece", "start", "length", "ids", "ids_crc32", "task", "number"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, PIECES)


def pack(docs: DataFrame, folder: str, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text
    is empty and still has its end id.  Only documents longer than ``capacity``
    are cut.  Each row is a document of its own, also with a null or repeated
    ``doc_id``.  An empty table gives no row.  The token ids are kept in ``folder``.

    Gives ``doc_id``, ``piece``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian, 32 bits each), ``ids_crc32``,
    ``sequence_id`` and ``offset``.  The pieces of a sequence follow each other
    without gaps.
    """
    pieces = stored(cut_pieces(docs, tokenizer, capacity, end_id), f"{folder}/pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts, rows = np.zeros(capacity + 1, np.int64), 0
    per_length = per_task.groupBy("length").agg(F.sum("n").alias("n"), F.count("*").alias("tasks"))
    for row in per_length.collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["n"]
        rows += row["tasks"]
    runs = plan(counts).table()
    keys = (runs[:, 0] << 48) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1]
        after = rank.to_numpy() - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + after // run[:, 3],
                             "offset": run[:, 4] + after % run[:, 3] * run[:, 0]})

    # Pieces of one length are ranked by task and, within it, by their number.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if rows <= BROADCAST_ROWS:  # then the token ids stay where they are
        before = F.broadcast(before)
    placed = (pieces.join(before, ["length", "task"])
              .withColumn("at", place("length", F.col("before") + F.col("number"))))
    return placed.select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "at.sequence_id", "at.offset")
