"""Files in the folder that the driver and all executors share.

Spark reads and writes tables there itself; formats that Spark has no writer
for go through ``pyarrow.fs``, which takes the same ``file:``, ``hdfs:`` and
object-store addresses.  A task writes under a name of its own, so a repeated
or speculative attempt never touches what another one wrote, and only names
that a finished task reported are read.
"""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it."""
    return fs.FileSystem.from_uri(folder if urlparse(folder).scheme else f"file://{folder}")


def new_file(folder: str, ending: str) -> str:
    """A file address in ``folder`` that no other attempt uses."""
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{ending}"


def stored(frame: DataFrame, folder: str) -> DataFrame:
    """Write a table that several later steps need and return it as read back.

    It outlives lost executors and is computed once.
    """
    spark: SparkSession = frame.sparkSession
    frame.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
