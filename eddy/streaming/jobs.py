"""Restartable Structured Streaming jobs: ingests, partition commits, upserts, JDBC.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarted with the same folder continues where it stopped:

* table ingests use Spark's file sink, whose commit log makes each
  micro-batch land exactly once (readers of the folder see only committed
  files);
* upserts write each micro-batch's winners into their own ``batch_id``
  partition with dynamic partition overwrite, so a replayed batch replaces
  its own earlier attempt; the store is read by merging on the key;
* JDBC appends skip keys the table already holds, so a replayed batch
  writes nothing twice.

``run_available`` waits until a query has read everything available now.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.sources.files import matching
from eddy.sources.tables import SCHEMAS


# --- sources and running ------------------------------------------------------------

def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` under ``root`` with its declared schema.

    A table stored as a folder is streamed file by file; a table stored
    as a single file is streamed from its parent folder filtered to it.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; stop it if it overruns a given limit."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = (),
              name: str | None = None, available_now: bool = True,
              fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to files exactly once, partitioned by ``partition_by``."""
    w = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.outputMode("append").start()


# --- behaviour-log ingests ----------------------------------------------------------

def without_redeliveries(events: DataFrame, key: str = "seq") -> DataFrame:
    """Drop exact redeliveries (equal ``key``) from a stream, however late they come.

    The keys seen stay in the state store, since a file may bring events of any age;
    a watermark would drop old events together with old keys.
    """
    return events.dropDuplicates([key])


def ingest_stream(events: DataFrame, target: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Write each distinct event once into ``target`` (restartable)."""
    return file_sink(without_redeliveries(events), target, checkpoint,
                     available_now=available_now)


USABLE = ("pv", "cart", "fav", "buy")


def cleaned_behavior(events: DataFrame) -> DataFrame:
    """Trimmed, lower-cased behaviour, event time and its day/hour labels, plus usability."""
    clean = F.lower(F.btrim(F.col("behavior")))
    event_time = F.timestamp_seconds("ts")
    usable = clean.isin(*USABLE) & F.col("user_id").isNotNull()
    return events.select(
        "seq", "user_id", "item_id", "category_id", clean.alias("behavior"), "channel",
        event_time.alias("event_time"),
        F.date_format(event_time, "yyyy-MM-dd").alias("dt"),
        F.date_format(event_time, "HH").alias("hr"),
        F.col("behavior").alias("raw_behavior"),
        F.col("ts"),
        F.col("ingest_ts"),
        F.coalesce(usable, F.lit(False)).alias("_usable"),
    )


CLEAN_COLUMNS = ["seq", "user_id", "item_id", "category_id", "behavior", "channel",
                 "event_time", "dt", "hr"]
QUARANTINE_COLUMNS = ["seq", "user_id", "item_id", "category_id", "raw_behavior", "channel",
                      "ts", "ingest_ts"]


def clean_ingest_streams(events: DataFrame, table: str, quarantine: str, checkpoint: str,
                         available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Usable events into a ``dt``/``hr`` partitioned table, the rest into quarantine.

    Late events land in the partition of their own event time.  Both
    outputs are exactly-once file sinks with their own progress folders.
    """
    c = cleaned_behavior(without_redeliveries(events))
    good = c.where(F.col("_usable")).select(*CLEAN_COLUMNS)
    bad = c.where(~F.col("_usable")).select(*QUARANTINE_COLUMNS)
    q1 = file_sink(good, table, f"{checkpoint}/table", partition_by=("dt", "hr"),
                   available_now=available_now)
    q2 = file_sink(bad, quarantine, f"{checkpoint}/quarantine", available_now=available_now)
    return q1, q2


# --- click table with partition commits --------------------------------------------

def _touch(spark: SparkSession, path: str) -> None:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        fs.create(p, True).close()


def _hour_of(folder: str) -> dt.datetime:
    d, h = folder.rstrip("/").split("/")[-2:]
    return dt.datetime.strptime(f"{d[3:]} {h[3:]}", "%Y-%m-%d %H").replace(tzinfo=dt.timezone.utc)


def event_watermark(spark: SparkSession, path: str, delay: dt.timedelta) -> dt.datetime | None:
    """Largest event time in the table less ``delay``; only the newest hour is read for it."""
    hours = matching(spark, f"{path}/dt=*/hr=*")
    while hours:
        newest = spark.read.parquet(path).where(
            (F.col("dt") == hours[-1].split("/dt=")[1][:10]) & (F.col("hr") == hours[-1][-2:])).agg(F.max("ts")).first()[0]
        if newest is not None:
            return dt.datetime.fromtimestamp(newest, dt.timezone.utc) - delay
        hours.pop()  # left by an attempt that failed
    return None


def commit_partitions(spark: SparkSession, table: str, path: str,
                      watermark: dt.datetime | None) -> list[tuple[str, str]]:
    """Register the partitions whose hour ended at or before ``watermark`` and mark them ``_SUCCESS``.

    Marked partitions of this folder are registered again only if the catalog lacks them all,
    as after the table moved here.  All go in one statement.
    """
    marked = {m.rsplit("/", 1)[0] for m in matching(spark, f"{path}/dt=*/hr=*/_SUCCESS")}
    ended = {h for h in matching(spark, f"{path}/dt=*/hr=*")
             if watermark and _hour_of(h) + dt.timedelta(hours=1) <= watermark}
    known = marked and spark.sql(f"SHOW PARTITIONS {table}").limit(1).count()
    due = sorted(ended - marked if known else ended | marked)
    if due:
        parts = [(f"{_hour_of(h):%Y-%m-%d}", f"{_hour_of(h):%H}") for h in due]
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(f"PARTITION (dt='{d}', hr='{h}')" for d, h in parts))
        for h in due:
            _touch(spark, f"{h}/_SUCCESS")
        return parts
    return []


CLICK_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {table}
  (msg_id BIGINT, user_id STRING, product_id STRING, click_count INT, ts BIGINT, dt STRING, hr STRING)
USING parquet PARTITIONED BY (dt, hr) LOCATION '{path}'
"""


def ensure_click_table(spark: SparkSession, database: str, table: str, path: str,
                       db_location: str) -> str:
    """Create the database and the partitioned click table if missing; return its name.

    A table of that name over another folder is moved to ``path``, without its registered
    partitions; no file is touched.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{db_location}'")
    full = f"{database}.{table}"
    # Over a folder that a stream has written, Spark would create a table without partitions.
    spark.sql(CLICK_TABLE_DDL.format(table=full, path=f"{path}_unused"))
    told = spark.sql(f"DESCRIBE TABLE EXTENDED {full}").where("col_name = 'Location'").first()
    here = spark._jvm.org.apache.hadoop.fs.Path(path)
    here = here.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(here).toString()
    if told["data_type"].rstrip("/") != here.rstrip("/"):
        parts = [dict(p.split("=") for p in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {full}").collect()]
        if parts:
            spark.sql(f"ALTER TABLE {full} DROP " + ", ".join(f"PARTITION (dt='{p['dt']}', hr='{p['hr']}')" for p in parts))
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
    return full


def clicks_ingest(spark: SparkSession, decoded: DataFrame, *, table: str, path: str,
                  rejects: str, checkpoint: str, delay: dt.timedelta = dt.timedelta(seconds=5),
                  timeout_s: float | None = None) -> list[tuple[str, str]]:
    """Stream valid clicks into the partitioned table and rejects aside; commit finished hours.

    The watermark is the largest event time in the table minus ``delay``, so it outlives a stop.
    An hour is committed once the watermark passes its end; clicks that come later still
    land in it.
    """
    from eddy.sources.messages import VALID

    valid = decoded.where(F.col(VALID)).select(
        "msg_id", "user_id", "product_id", "click_count", "ts", "dt", "hr")
    bad = decoded.where(~F.col(VALID)).select("msg_id", "arrival_ts", "payload")
    q = file_sink(valid, path, f"{checkpoint}/table", partition_by=("dt", "hr"))
    qr = file_sink(bad, rejects, f"{checkpoint}/rejects")
    run_available(q, timeout_s)
    run_available(qr, timeout_s)
    done = commit_partitions(spark, table, path, event_watermark(spark, path, delay))
    spark.catalog.refreshTable(table)
    return done


# --- upsert stores ------------------------------------------------------------------

def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


#: Every so many micro-batches, the store is merged into the newest one's partition.
MERGED = 32


def _since(batch_id: int) -> int:
    """The last merged partition up to ``batch_id``; it and later ones hold the whole store."""
    return (batch_id + 1) // MERGED * MERGED - 1


def upsert_batch(batch: DataFrame, batch_id: int, *, store: str, key,
                 rank: Sequence[str], values: Sequence[str]) -> None:
    """Write one micro-batch's last row per key into the store's ``batch_id`` partition.

    ``key`` is a column name or a list of names; ``rank`` orders rows of a
    key (the greatest wins), also across batches when the store is read.
    """
    keys = _keys(key)
    batch = batch.select(*keys, *rank, *values)
    if batch_id == _since(batch_id):
        earlier = batch.sparkSession.read.schema(batch.schema.add("batch_id", "long")).parquet(store)
        batch = batch.union(earlier.where(F.col("batch_id").between(_since(batch_id - 1), batch_id - 1)).drop("batch_id"))
    winners = batch.groupBy(*keys).agg(
        F.max_by(F.struct(*rank, *values), F.struct(*rank)).alias("_w")
    ).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in (*rank, *values)])
    (winners.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(store))


def upsert_stream(updates: DataFrame, *, store: str, checkpoint: str, key,
                  rank: Sequence[str], values: Sequence[str],
                  available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    """Upsert a stream into a keyed store; the row latest in ``rank`` order wins.

    An empty ``rank`` ranks rows by micro-batch: the latest batch wins, as
    for the updated rows of a streaming aggregate.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        if rank:
            upsert_batch(batch, batch_id, store=store, key=key, rank=rank, values=values)
        else:
            ranked = batch.withColumn("_batch", F.lit(int(batch_id)).cast("long"))
            upsert_batch(ranked, batch_id, store=store, key=key, rank=["_batch"], values=values)

    w = (updates.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
         .foreachBatch(each))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def read_store(spark: SparkSession, store: str, *, key, rank: Sequence[str],
               values: Sequence[str], before: int | None = None, schema: str | None = None) -> DataFrame:
    """The store's content: per key, the values of its latest row over all batches (``before`` a given one).

    With a ``schema``, a store that has no rows yet can be read too.
    """
    keys = _keys(key)
    rank = list(rank) or ["_batch"]
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(store)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    newest = rows.agg(F.max("batch_id")).first()[0]
    rows = rows.where(F.col("batch_id") >= _since(-1 if newest is None else newest))
    return rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(*rank)).alias("_v")
    ).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# --- JDBC ---------------------------------------------------------------------------

def _jdbc_keys(spark: SparkSession, url: str, table: str, key: str, lo, hi,
               options: Mapping[str, str]) -> DataFrame | None:
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in options.items():
        reader = reader.option(k, v)
    try:
        return reader.option(
            "query", f'SELECT "{key}" FROM {table} WHERE "{key}" BETWEEN {lo} AND {hi}').load()
    except Exception as err:  # the table does not exist before the first batch
        if "does not exist" in str(err) or "not found" in str(err).lower():
            return None
        raise


def jdbc_append_batch(batch: DataFrame, *, url: str, table: str, key: str,
                      options: Mapping[str, str], column_types: str | None = None) -> None:
    """Append a batch, skipping keys the table already holds (safe to replay)."""
    spark = batch.sparkSession
    bounds = batch.agg(F.min(key), F.max(key)).first()
    if bounds[0] is None:
        return
    existing = _jdbc_keys(spark, url, table, key, bounds[0], bounds[1], options)
    fresh = batch if existing is None else batch.join(existing, key, "left_anti")
    writer = fresh.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_append_stream(rows: DataFrame, *, url: str, table: str, key: str, checkpoint: str,
                       options: Mapping[str, str], column_types: str | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Append a stream into a database table with no row lost or written twice."""

    def each(batch: DataFrame, batch_id: int) -> None:
        jdbc_append_batch(batch, url=url, table=table, key=key, options=options,
                          column_types=column_types)

    w = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def insert_only_stream(rows: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Emit a stream as an insert-only (append) changelog into files."""
    return file_sink(rows, path, checkpoint)
