"""Token shards: raw token ids in files, with constant-time access by document key.

A shard is a pair of files.  ``*.ids`` holds the ids of its documents one after
another in ascending ``doc_id`` order, as little-endian unsigned integers of 16
bits where the vocabulary allows and 32 bits otherwise.  ``*.index`` (NumPy
``.npz``) finds them: a minimal perfect hash gives each distinct key a slot of
its own, and the slot holds a fingerprint of the key and the position of its
first record.  Keys are not stored; a key that is not in the shard is told by
its fingerprint, wrongly once in about four billion times.

``shards`` beside them is a table with a row per shard: its files, smallest
key, and numbers of records and ids.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.shared import new_file, open_folder
from eddy.llm.tokens import encoder, with_end
from eddy.llm.words import by_size

SHARDS = "shard string, first_key long, records long, ids long"
RECORDS = "doc_id long, copy int, start long, ids binary"


def scatter(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit keys as well-mixed unsigned 64-bit numbers, differently for each seed."""
    mixed = keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


class PerfectHash:
    """Gives each of n distinct keys its own slot from 0 to n - 1.

    Level by level, keys are hashed into twice as many cells as there are keys.
    A key alone in its cell stays there and the others go on to the next level,
    so a lookup takes two levels on average.  A key's slot is the number of
    taken cells before its own.
    """

    def __init__(self, sizes: np.ndarray, taken: np.ndarray) -> None:
        self.sizes, self.taken = sizes, taken
        self.before = np.cumsum(taken) - taken

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys)
            cells = (scatter(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            held = np.bincount(cells, minlength=size)
            sizes.append(size)
            levels.append(held == 1)
            keys = keys[held[cells] > 1]
        return cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, bool), *levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 or any slot for keys that the hash was not made from."""
        slots, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            cells = start + (scatter(keys[left], level) % np.uint64(size)).astype(np.int64)
            hit = self.taken[cells]
            slots[left[hit]] = self.before[cells[hit]]
            left, start = left[~hit], start + size
        return slots


class Index:
    """Finds a key's records in a shard."""

    def __init__(self, keys: np.ndarray | None = None, counts: np.ndarray | None = None, width: int = 4,
                 stored: bytes = b"") -> None:
        """From a shard's ascending keys and its records' ids, or as :meth:`stored`."""
        if keys is None:
            with np.load(io.BytesIO(stored)) as held:
                self.fields = dict(held)
            self.fields["taken"] = np.unpackbits(self.fields["taken"]).astype(bool)
            self.hash = PerfectHash(self.fields["levels"], self.fields["taken"])
            return
        distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
        self.hash = PerfectHash.of(distinct)
        order = np.argsort(self.hash.slots(distinct))
        self.fields = {
            "levels": self.hash.sizes, "taken": self.hash.taken, "width": np.array(width),
            "fingerprint": (scatter(distinct, -1) >> np.uint64(32)).astype(np.uint32)[order],
            "record": first[order].astype(np.uint32), "copies": copies[order].astype(np.uint32),
            "bounds": np.concatenate(([0], np.cumsum(counts))).astype(np.int64)}

    def stored(self) -> bytes:
        """The index as the content of a file."""
        held = io.BytesIO()
        np.savez(held, **self.fields | {"taken": np.packbits(self.fields["taken"])})
        return held.getvalue()

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First record and number of records of each key; none if it is not here."""
        slots = self.hash.slots(keys)
        here = (slots >= 0) & (self.fields["fingerprint"][slots]
                               == (scatter(keys, -1) >> np.uint64(32)).astype(np.uint32))
        return self.fields["record"][slots], np.where(here, self.fields["copies"][slots], 0)


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode each whole text, followed by ``end_id``, into shards in ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text is empty.  Rows with a repeated ``doc_id`` are all kept, as copies
    under one key, in the order of their texts.  A row with a null ``doc_id``
    has no key to be found by and is left out.  An empty table gives no shard.
    Returns the table of shards.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, keys, counts, ids, out = encoder(tokenizer), [], [], None, None
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        for batch in by_size(batches, "text"):
            if out is None:
                ids = new_file(folder, ".ids")
                files, path = open_folder(ids)
                out = files.open_output_stream(path)
            flat, n = with_end(*encode.encode(batch["text"]), end_id)
            out.write(flat.astype(f"<u{width}").tobytes())
            keys.append(batch["doc_id"].to_numpy())
            counts.append(n)
        if out is None:
            return
        out.close()
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        with files.open_output_stream(path.removesuffix(".ids") + ".index") as index:
            index.write(Index(keys, counts, width).stored())
        yield pa.RecordBatch.from_pydict({
            "shard": [ids.removesuffix(".ids")], "first_key": keys[:1],
            "records": [len(keys)], "ids": [int(counts.sum())]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    shards = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, SHARDS)
    shards.write.parquet(f"{folder}/shards")
    return docs.sparkSession.read.schema(SHARDS).parquet(f"{folder}/shards")


def read_documents(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The records of each distinct ``doc_id`` in ``keys``, read from the shards by key.

    Gives ``doc_id``, ``copy`` (from 0, for repeated keys), ``start`` (ids of all
    records before this one in ascending key order) and ``ids`` (little-endian,
    32 bits each).  Keys that are null or in no shard give no row.
    """
    # One small row per shard, as many as tasks wrote them.
    shards = spark.read.schema(SHARDS).parquet(f"{folder}/shards").orderBy("first_key").collect()
    names, firsts = [s["shard"] for s in shards], np.array([s["first_key"] for s in shards], np.int64)
    before = np.cumsum([0, *(s["ids"] for s in shards)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(firsts, batch["doc_id"].to_numpy(), "right") - 1
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(at, pa.int32())], ["doc_id", "shard"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, index, payload = -1, None, None
        for batch in batches:
            shard = batch["shard"].to_numpy()
            for part in np.split(np.arange(len(shard)), np.flatnonzero(np.diff(shard)) + 1):
                if not len(part):
                    continue
                if shard[part[0]] != at:
                    at = int(shard[part[0]])
                    files, path = open_folder(names[at])
                    with files.open_input_stream(path + ".index") as held:
                        index = Index(stored=held.read())
                    payload = files.open_input_file(path + ".ids")
                yield from records(batch["doc_id"].to_numpy()[part], index, payload, int(before[at]))

    placed = (keys.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct()
              .mapInArrow(place, "doc_id long, shard int").where("shard >= 0"))
    return placed.repartition("shard").sortWithinPartitions("shard", "doc_id").mapInArrow(read, RECORDS)


def records(keys: np.ndarray, index: Index, payload: pa.NativeFile, before: int) -> Iterator[pa.RecordBatch]:
    """The records of the keys in one shard, some megabytes at a time."""
    first, copies = index.find(keys)
    bounds, width = index.fields["bounds"], int(index.fields["width"])
    rows: list[tuple[int, int, int, bytes]] = []
    held = 0
    for key, record, n in zip(keys.tolist(), first.tolist(), copies.tolist(), strict=True):
        for copy in range(n):
            start, stop = int(bounds[record + copy]), int(bounds[record + copy + 1])
            ids = np.frombuffer(payload.read_at((stop - start) * width, start * width), f"<u{width}")
            rows.append((key, copy, before + start, ids.astype("<u4").tobytes()))
            held += 4 * len(ids)
        if held > 8 << 20:
            yield batch_of(rows)
            rows, held = [], 0
    yield batch_of(rows)


def batch_of(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    """Records as an Arrow batch."""
    columns = list(zip(*rows, strict=True)) or [()] * 4
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                      ["doc_id", "copy", "start", "ids"])
