"""Removes passages that an earlier document already has.

A window is a number of consecutive words.  To find windows that start in more
than one document, without sending every window of the corpus over the network:

1. Each task counts the windows of some megabytes of text in a count-min sketch and
   sends the cells that it touched, in slices.  A slice adds them up and tells every
   file which of its cells hold two windows or more.  The merged sketch never counts a
   window too low, so every repeated window shows as repeated.
2. Only such windows are compared exactly, by 112-bit hashes.  Each file sends a window
   once, with its smallest document, and learns of those that an earlier document has.
3. Each file's texts are cut.

The sketch grows with the text and no task holds more than a slice of it, so the share of
windows that pass it stays the same at every size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eddy.llm.exchange import FILE_BYTES, gathered, joined, load, packed, save, unpacked
from eddy.llm.shared import stored
from eddy.llm.words import Words

#: Cells of a slice, which one task adds up.
SLICE = 1 << 22
#: Rows of the sketch; each has its own hash of a window.
ROWS = 2
#: Bytes of text for each task that compares windows exactly.
GROUP_BYTES = 32 << 20
#: The two halves of a hash are made with different keys.
HASH_KEYS = ("passages of text", "windows of words")
#: Bits of the second half that aren't sent, and those of the rest by which a file knows its own windows again.
UNSENT, TOLD = np.uint64(16), 0xFFFF


class Windows:
    """The windows of a stored table whose document has an id."""

    def __init__(self, table: pa.Table, width: int) -> None:
        self.width = width
        self.words = words = Words(table["text"].combine_chunks())
        self.codes, distinct = words.coded()
        self.names = np.array(distinct.to_pylist(), object)
        each = np.maximum(words.counts - width + 1, 0)
        row = np.repeat(np.arange(len(each)), each)
        first = np.arange(len(row)) + np.repeat(words.first[:-1] - np.cumsum(each) + each, each)
        docs = table["_doc"].combine_chunks()
        known = docs.is_valid().to_numpy(zero_copy_only=False)[row]
        #: First word of each window, and its document.
        self.first, self.doc = first[known], docs.fill_null(0).to_numpy()[row[known]]
        self.keys = self.half(0, self.first)

    def half(self, which: int, first: np.ndarray) -> np.ndarray:
        """One half of the hashes of the windows that start at ``first``."""
        mixed = np.zeros(len(first), np.uint64)
        if len(first):
            each = pd.util.hash_array(self.names, hash_key=HASH_KEYS[which], categorize=False).astype(np.uint64)[self.codes]
            for i in range(self.width):
                mixed ^= each[first + i]
                mixed *= np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
        return mixed

    def cells(self, row: int, slices: int) -> np.ndarray:
        """The cell of each window in a row of the sketch; the first ``SLICE`` are the first slice."""
        mixed = (self.keys ^ np.uint64(row * 0x5851F42D4C957F2D)) * np.uint64(0xD1342543DE82EF95)
        mixed ^= mixed >> np.uint64(32)
        return ((mixed >> np.uint64(24)) % np.uint64(slices) * np.uint64(SLICE) + (mixed & np.uint64(SLICE - 1))).astype(np.int64)


def gaps(numbers: np.ndarray) -> bytes:
    """Ascending numbers below ``SLICE`` as gaps, all low bytes first, which compresses to little over a byte each."""
    return np.diff(numbers, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_gaps(data: pa.Scalar) -> np.ndarray:
    parts = np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(4, -1).T)
    return np.cumsum(parts.view("<u4").ravel(), dtype=np.int64)


def count_windows(docs: DataFrame, folder: str, width: int, slices: int) -> DataFrame:
    """Store the texts in files; return the cells that each file touches once and more often, by slice.

    Every file has a row without a slice too, so that files without windows aren't lost.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches):
            file, windows = save(table, f"{folder}/texts"), Windows(table, width)
            out = [(file, None, None, None)]
            for row in range(ROWS):
                touched, n = np.unique(windows.cells(row, slices), return_counts=True)
                held = np.unique(touched // SLICE)
                for s, a, b in zip(held.tolist(), *(np.searchsorted(touched, (held + end) * SLICE) for end in (0, 1)), strict=True):
                    part = touched[a:b] - s * SLICE
                    out.append((file, row * slices + s, gaps(part[n[a:b] == 1]), gaps(part[n[a:b] > 1])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.string(), pa.int64(), pa.binary(), pa.binary()), strict=True)],
                ["file", "slice", "once", "more"])

    return docs.mapInArrow(count, "file string, slice long, once binary, more binary")


def merge_cells(counted: DataFrame, tasks: int) -> DataFrame:
    """Tell each file for the cells that it touches once (``once``) whether another one does too."""

    def merge(parts: pa.Table) -> pa.Table:
        counts = np.zeros(SLICE, np.uint8)
        for once, more in zip(parts["once"], parts["more"], strict=True):
            at = from_gaps(once)
            counts[at] = np.minimum(counts[at] + 1, 2)
            counts[from_gaps(more)] = 2
        shared = [(counts[from_gaps(once)] == 2).tobytes() for once in parts["once"]]
        return pa.table({"file": parts["file"], "slice": parts["slice"], "shared": pa.array(shared, pa.binary())})

    rows = counted.where("slice IS NOT NULL").repartition(tasks, "slice").groupBy("slice")
    lone = counted.where("slice IS NULL").select("file", "slice", F.lit(None).cast("binary").alias("shared"))
    return rows.applyInArrow(merge, "file string, slice long, shared binary").union(lone)


def ask_windows(cells: DataFrame, width: int, slices: int, tasks: int, groups: int) -> DataFrame:
    """Each file's windows that the sketch holds for repeated, with their smallest document and how much further the largest is."""

    def ask(table: pa.Table) -> pa.Table:
        file, table = table["file"][0].as_py(), table.filter(pc.is_valid(table["slice"])).sort_by("slice")
        windows = Windows(load(file), width)
        hit = np.ones(len(windows.first), bool)
        shared = np.frombuffer(b"".join(table["shared"].to_pylist()), bool)
        for row in range(ROWS):
            cell = windows.cells(row, slices)
            order = np.argsort(cell)
            touched = np.flatnonzero(np.diff(cell[order], prepend=-1))
            n = np.diff(touched, append=len(cell))
            repeated = n > 1
            single = np.flatnonzero(~repeated)
            repeated[single], shared = shared[: len(single)], shared[len(single) :]
            hit[order] &= np.repeat(repeated, n)
        one, two, docs = windows.keys[hit], windows.half(1, windows.first[hit]) >> UNSENT, windows.doc[hit]
        order = np.lexsort((docs, one))
        one, two, docs = one[order], two[order], docs[order]
        group = ((one >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        new = np.ones(len(one), bool)
        new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(one))[: len(first)] - 1
        held, starts = np.unique(group[first], return_index=True)
        rows = [(file, None, None, None, None, None)]
        for g, a, b in zip(held.tolist(), starts, np.append(starts[1:], len(first)), strict=False):
            rows.append((file, g, *map(packed, (one[first[a:b]], two[first[a:b]], docs[first[a:b]], docs[last[a:b]] - docs[first[a:b]]))))
        types = (pa.string(), pa.int64(), *[pa.binary()] * 4)
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                        ["file", "group", "one", "two", "least", "further"])

    return cells.repartition(tasks, "file").groupBy("file").applyInArrow(
        ask, "file string, group long, one binary, two binary, least binary, further binary")


def merge_windows(asked: DataFrame, groups: int) -> DataFrame:
    """Tell each file of its windows that start in a smaller document than some of its own."""

    def merge(table: pa.Table) -> pa.Table:
        one, two, least, further = (joined(table[c]) for c in ("one", "two", "least", "further"))
        most = least + further
        order = np.lexsort((least, two, one))
        new = np.ones(len(order), bool)
        new[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
        least[order] = least[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
        ends = np.cumsum([len(unpacked(v)) for v in table["one"]])[:-1]
        rows = []
        for file, *part in zip(table["file"].to_pylist(), *(np.split(v, ends) for v in (one, two, least, most)), strict=True):
            told = part[2] < part[3]
            rows.append((file, packed(part[0][told]), packed(part[1][told] & TOLD), packed(part[2][told])))
        return pa.table([pa.array(c) for c in zip(*rows, strict=True)], ["file", "one", "two", "least"])

    rows = asked.where("group IS NOT NULL").repartition(groups, "group").groupBy("group")
    lone = asked.where("group IS NULL").select("file", "one", "two", "least")
    return rows.applyInArrow(merge, "file string, one binary, two binary, least binary").union(lone)


def cut_texts(repeated: DataFrame, width: int, tasks: int, schema: StructType) -> DataFrame:
    """Each file's rows with what stays of their texts."""

    def cut(told: pa.Table) -> pa.Table:
        table, told = load(told["file"][0].as_py()), told.filter(pc.is_valid(told["one"]))
        windows = Windows(table, width)
        words = windows.words
        covered = np.zeros(len(words) + 1, np.int64)
        if len(told):
            one, two, least = (joined(told[c]) for c in ("one", "two", "least"))
            one, two = one.view(np.uint64), two.view(np.uint64)
            order = np.lexsort((two, one))
            one, two, least = one[order], two[order], least[order]
            # Two hashes that agree in their first half lie side by side.
            for side in ("left", "right")[: len(one) and 1 + (one[1:] == one[:-1]).any()]:
                at = np.clip(np.searchsorted(one, windows.keys, side) - (side == "right"), 0, len(one) - 1)
                same = np.flatnonzero((one[at] == windows.keys) & (least[at] < windows.doc))
                first = windows.first[same]
                covered[first[two[at[same]] == (windows.half(1, first) >> UNSENT) & np.uint64(TOLD)]] = 1
        # A word is covered if a window starts at it or at one of the words before it.
        starts = np.concatenate(([0], np.cumsum(covered)))
        place = np.arange(len(words))
        stays = starts[place + 1] == starts[np.maximum(place - width + 1, np.repeat(words.first[:-1], words.counts))]
        kept = np.concatenate(([0], np.cumsum(stays)))[words.first]
        lists = pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), words.take(np.flatnonzero(stays)).cast(pa.string()))
        new = {"n_words": pa.array(words.counts), "n_removed": pa.array(words.counts - np.diff(kept)), "kept_text": pc.binary_join(lists, " ")}
        return pa.table({n: new.get(n, table[n] if n in table.column_names else None) for n in schema.names})

    return repeated.repartition(tasks, "file").groupBy("file").applyInArrow(cut, schema)


def remove_repeated(docs: DataFrame, folder: str, width: int = 13) -> DataFrame:
    """Remove the words of every window that also starts in a document with a smaller ``doc_id``.

    Windows are judged on the input, not on what is left.  Adds ``n_words``,
    ``n_removed`` and ``kept_text``, the words that stay, joined by single
    spaces; a text that loses none keeps its white space in ``text``.  All columns
    of ``docs`` stay, but for ones with these names.  A null text has no words.  A
    row without ``doc_id`` stays whole and takes nothing from others.  Rows that share
    a ``doc_id`` take nothing from each other, and each loses only what earlier documents
    have.  ``folder`` takes texts and sketch.
    """
    new = ("n_words", "n_removed", "kept_text")
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    rows = docs.select(*columns, F.col("doc_id").cast("long").alias("_doc"))
    size = rows.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    # About four cells a window, at six bytes a word.
    slices, groups, tasks = 1 + size * 2 // 3 // SLICE, 16 + size // GROUP_BYTES, 16 + size // FILE_BYTES * 2
    schema = StructType(docs.select(*columns).schema.fields).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    counted = stored(count_windows(rows, folder, width, slices), f"{folder}/cells")
    asked = ask_windows(merge_cells(counted, 16 + slices // 2), width, slices, tasks, groups)
    return cut_texts(merge_windows(asked, groups), width, tasks, schema)
