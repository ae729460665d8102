"""Lets tasks look up what other tasks know, without one of them holding it all.

Texts are stored in files of some megabytes.  A task asks for each file's distinct keys, in
parts; a part answers every file; and a task reads the file again with all answers to
it.  So a key crosses the network once per file, and no table of keys is ever loaded whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from eddy.llm.shared import new_file, open_folder
from eddy.llm.words import by_size

#: UTF-8 bytes of text in a file.
FILE_BYTES = 5 << 20


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, all lowest bytes first, compressed."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: pa.Scalar) -> np.ndarray:
    raw = data.as_buffer()
    size = int.from_bytes(raw[:8], "little")
    planes = np.frombuffer(pa.decompress(raw[8:], size * 8, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()


def joined(column: pa.ChunkedArray) -> np.ndarray:
    """The numbers of all packed values."""
    return np.concatenate([unpacked(v) for v in column])


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of about ``FILE_BYTES`` of text."""
    held, size = [], 0
    for batch in by_size(batches, "text", FILE_BYTES):
        held.append(batch)
        size += batch["text"].nbytes
        if size >= FILE_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def save(table: pa.Table, folder: str) -> str:
    """Store a table as a file of its own and return its address."""
    file = new_file(folder, ".parquet")
    files, path = open_folder(file)
    with files.open_output_stream(path) as out:
        pq.write_table(table, out, compression="zstd")
    return file


def load(file: str) -> pa.Table:
    files, path = open_folder(file)
    with files.open_input_file(path) as source:
        return pq.read_table(source)
