"""WARC archives as exact round trips, and neighbours against brute force."""

import base64
import hashlib
import io
import random
import string

import numpy as np
from pyspark.sql import functions as F

from eddy.llm import neighbours, warc


def test_records_come_back_from_archives(spark, tmp_path):
    pages = [(3, "http://a/ b\r\nX: y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (4, "u", ""), (5, "u", "z" * 25000),
             (5, "u", "z" * 25000), (None, "u", "<p>é</p>"), (6, "u", "WARC/1.1\r\n\r\n")]
    table = spark.createDataFrame([(*p, "clash") for p in pages], "page_id long, url string, html string, digest string")
    warc.write_archives(table, f"file://{tmp_path}")
    rows = warc.read_archives(spark, f"file://{tmp_path}").collect()
    last = sorted((str(r["page_id"]), r["record_type"], r["refers_to"], r["bytes_so_far"], r["digest_so_far"]) for r in rows if r["last"])
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    expected = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        later = page_id is not None and page_id > first[html or ""]
        expected.append((str(page_id), "revisit" if later else "response", first[html or ""] if later else None, len(data),
                         base64.b32encode(hashlib.sha1(data).digest()).decode()))
    assert last == sorted(expected, key=lambda r: r[:2])


def test_a_large_payload_is_read_chunk_by_chunk(monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 1000)
    payload = bytes(range(256)) * 10
    page = {"page_id": 5, "url": "u", "refers_to": None, "payload": payload, "digest": hashlib.sha1(payload).hexdigest()}
    rows = list(warc.chunks_of(io.BytesIO(b"".join(warc.record_parts(page, "2000-01-01T00:00:00Z")) * 2)))[:3]
    assert [(r["chunk"], len(r["data"]), r["last"]) for r in rows] == [(0, 1000, False), (1, 1000, False), (2, 560, True)]
    for r in rows:
        so_far = payload[: r["bytes_so_far"]]
        assert r["digest_so_far"] == base64.b32encode(hashlib.sha1(so_far).digest()).decode()


def test_no_pages_give_no_records(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{tmp_path}")
    assert warc.read_archives(spark, f"file://{tmp_path}").count() == 0


def test_neighbours_are_exact(spark):
    rng = np.random.default_rng(7)
    vectors = [(i, rng.normal(size=16).tolist()) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 340)]  # ties
    usable = list(vectors)
    vectors += [(400, None), (401, []), (402, [0.0] * 16), (403, [None] * 16), (404, [float("nan")] * 16), (405, [float("inf")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<double>")
    found = neighbours.nearest(table.where("vec_id % 20 = 0"), table, 5, block=64).collect()
    got = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in found}
    expected = {}
    for i, v in usable:
        if i % 20 == 0:
            near = sorted((-round(float(np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w)), 12), j) for j, w in usable if j != i)
            expected |= {(i, rank): (j, -score) for rank, (score, j) in enumerate(near[:5], 1)}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and abs(got[k][1] - expected[k][1]) < 1e-9 for k in got)
    assert neighbours.nearest(table.limit(0), table).count() == neighbours.nearest(table, table.limit(0)).count() == 0
    assert neighbours.nearest(table.where("vec_id < 3"), table.where("vec_id < 3")).count() == 6


def test_pages_with_one_payload_are_written_by_several_tasks(spark, tmp_path):
    # Limits as small as the table, so that it counts as uneven.
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        # Longer than the window in which shuffled rows are compressed.
        error = "".join(random.Random(4).choices(string.ascii_letters, k=70_000))
        html = F.when(F.col("id") % 3 == 0, F.lit(error)).otherwise(F.sha2(F.col("id").cast("string"), 512))
        pages = spark.range(0, 300, 1, 8).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), html.alias("html"))
        archives = warc.write_archives(pages, f"file://{tmp_path}")
        chunks = warc.read_chunks(archives).where("last").select("page_id", "refers_to").collect()
        held = [sum(r["refers_to"] == 0 for r in warc.read_chunks(archives.where(F.col("archive") == a["archive"])).collect())
                for a in archives.collect()]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sorted(r["page_id"] for r in chunks) == list(range(300))
    assert sum(held) == 99
    assert max(held) < 99
