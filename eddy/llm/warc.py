"""WARC archives of web pages, written and read without holding a whole record.

Archives are ``.warc.gz`` files with a gzip member per record, as the format
asks.  They are read as a chunked record table: a payload comes as rows of
(record, chunk number, data), each with the payload's size and SHA-1 digest up
to and including that chunk.  A reader keeps one chunk and one running digest,
however large the record is; the last chunk has the digest of it all.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.shared import new_file, open_folder, stored
from eddy.llm.words import by_size

CHUNK_BYTES = 1 << 20
#: An archive is closed and a new one begun once it has this many bytes.
ARCHIVE_BYTES = 1 << 30
RECORD_ID = "urn:page:"
CHUNKS = ("page_id long, url string, record_type string, refers_to long, chunk int, data binary, "
          "bytes_so_far long, digest_so_far string, last boolean")
KINDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                   ("refers_to", pa.int64()), ("chunk", pa.int32()), ("data", pa.binary()),
                   ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("last", pa.bool_())])


def base32(digest: bytes) -> str:
    """A digest as WARC headers write it."""
    return base64.b32encode(digest).decode()


def record_parts(page: dict, date: str) -> Iterator[bytes]:
    """One WARC record, in parts; a revisit has the HTTP headers only."""
    revisit = page["refers_to"] is not None
    payload = memoryview(page["payload"])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    url = re.sub(r"\s", lambda space: "".join(f"%{b:02X}" for b in space[0].encode()), page["url"] or "")
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date, "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{base32(bytes.fromhex(page['digest']))}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if revisit else len(payload))}
    if revisit:
        headers |= {"WARC-Refers-To": f"<{RECORD_ID}{page['refers_to']}>",
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    yield ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n").encode() + http
    if not revisit:
        for start in range(0, len(payload), CHUNK_BYTES):
            yield payload[start : start + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the html in UTF-8; a null one is empty.  Of rows with equal
    payloads, those with the smallest ``page_id`` become responses and the
    others revisits that refer to it.  Rows without a ``page_id`` are always
    responses.  ``date`` is the time of the crawl.  Other columns are ignored; an
    empty table gives no archive.  Returns the table of archives (``archive``).
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, archives = None, []
        for batch in by_size(batches, "payload"):
            for page in batch.to_pylist():
                if out is None:
                    archives.append(new_file(folder, ".warc.gz"))
                    files, path = open_folder(archives[-1])
                    out = files.open_output_stream(path)
                member = zlib.compressobj(level=1, wbits=31)
                for part in record_parts(page, date):
                    out.write(member.compress(part))
                out.write(member.flush())
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"archive": pa.array(archives, pa.string())})

    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("payload"),
                        F.sha1(html).alias("digest"))
    # Only payloads that occur again need the join; most don't.  They are stored, so
    # that the join can split a payload of very many pages over several tasks.
    repeated = stored(rows.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), f"{folder}/repeated")
    later = F.when(F.col("page_id") > F.col("first_id"), F.col("first_id"))
    archives = (rows.join(repeated, "digest", "left").withColumn("refers_to", later).drop("first_id")
                .mapInArrow(write, "archive string"))
    archives.write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.schema("archive string").parquet(f"{folder}/archives")


def headers_of(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Header lines up to the empty one, by lower-case name, and their size."""
    found, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found, size


def id_in(value: str | None) -> int | None:
    """The page id in a record id, if it has one."""
    number = (value or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if re.fullmatch(r"-?[0-9]+", number) else None


def chunks_of(stream: BinaryIO) -> Iterator[dict]:
    """The chunk rows of each record in an archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers, _ = headers_of(stream)
        left = int(headers["content-length"])
        http, used = headers_of(stream)
        left -= used
        row = {"page_id": id_in(headers.get("warc-record-id")), "url": headers.get("warc-target-uri"),
               "record_type": headers["warc-type"], "refers_to": id_in(headers.get("warc-refers-to"))}
        if row["record_type"] == "revisit":
            yield row | {"chunk": 0, "data": b"", "bytes_so_far": int(http["content-length"]), "last": True,
                         "digest_so_far": headers["warc-payload-digest"].removeprefix("sha1:")}
            continue
        digest, size, chunk = hashlib.sha1(), 0, 0
        while chunk == 0 or left:
            data = stream.read(min(left, CHUNK_BYTES))
            if left and not data:
                raise EOFError(f"the archive ends within record {headers.get('warc-record-id')}")
            left, size = left - len(data), size + len(data)
            digest.update(data)
            yield row | {"chunk": chunk, "data": data, "bytes_so_far": size,
                         "digest_so_far": base32(digest.digest()), "last": not left}
            chunk += 1


def read_chunks(archives: DataFrame) -> DataFrame:
    """The chunked record table of the archives named in column ``archive``.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (revisits
    only), ``chunk`` (from 0), ``data``, ``bytes_so_far``, ``digest_so_far`` and
    ``last``.  An empty payload has one empty chunk.  A revisit has one empty chunk
    too, with the size and digest of the payload that it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                files, path = open_folder(archive)
                with files.open_input_stream(path) as held, gzip.open(held) as stream:
                    rows, size = [], 0
                    for row in chunks_of(stream):
                        rows.append(row)
                        size += len(row["data"])
                        if size >= CHUNK_BYTES or len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, KINDS)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, KINDS)

    # Names are few bytes; dealing them out gives each task whole archives of its own.
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(read, CHUNKS)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`read_chunks` of all archives that :func:`write_archives` left in ``folder``."""
    return read_chunks(spark.read.schema("archive string").parquet(f"{folder}/archives"))
