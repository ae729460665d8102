"""Vectorised access to the words of whole texts inside Arrow batches.

A word is a run of characters other than the space and the five characters
from tab to carriage return.  Texts are split on their UTF-8 bytes, where those
six characters are single bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: UTF-8 bytes of text that are worked on at once, unless one text is longer.
BATCH_BYTES = 4 << 20


def by_size(batches: Iterator[pa.RecordBatch], column: str,
            limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``limit`` bytes (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pa.compute.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class Words:
    """The words of a string array; a null text has none.

    ``first[i]:first[i + 1]`` are the words of text ``i``; word ``k`` is
    ``data[starts[k]:ends[k]]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        texts = pa.concat_arrays([texts.cast(pa.string()).fill_null("")])
        _, offsets, data = texts.buffers()
        self.offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
        self.buffer = data if data is not None else pa.py_buffer(b"")
        self.data = np.frombuffer(self.buffer, np.uint8)[: self.offsets[-1]]
        inside = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        # A text's end also ends its last word.
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        edge[1:] |= ~inside
        self.starts = np.flatnonzero(inside & edge[:-1])
        edge[:] = False
        edge[self.offsets] = True
        edge[:-1] |= ~inside
        self.ends = np.flatnonzero(inside & edge[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def take(self, which: np.ndarray) -> pa.Array:
        """Some of the words."""
        # Cutting at both ends of each word gives words and gaps in turn.
        cuts = np.empty(2 * len(self) + 1, np.int32)
        cuts[:-1:2], cuts[1::2], cuts[-1] = self.starts, self.ends, self.offsets[-1]
        parts = pa.BinaryArray.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), self.buffer])
        return parts.take(pa.array(2 * which))

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """A code for each word and the distinct words that the codes stand for."""
        coded = self.take(np.arange(len(self))).dictionary_encode()
        return coded.indices.to_numpy(), coded.dictionary


def expand(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s:s + n]`` for each start and length, joined."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]
