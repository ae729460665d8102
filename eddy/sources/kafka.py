"""Broker topics as DataFrames with the ``topic_messages`` schema.

The topic jobs decode a table with columns ``msg_id, topic, topic_partition,
msg_offset, arrival_ts, msg_key, payload``.  :func:`read_topics` produces
exactly that from a live broker, so every decoder and job runs unchanged on
a broker stream.  ``msg_id`` is a 64-bit hash of (topic, partition, offset),
which identifies a message for idempotent sinks.  Connection settings are
caller options.  The broker connector must be on the classpath
(``spark-sql-kafka``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_topics(spark: SparkSession, servers: str, topics: Sequence[str], *,
                starting: str = "earliest", streaming: bool = True,
                options: Mapping[str, str] | None = None) -> DataFrame:
    """Messages of ``topics`` as rows of the ``topic_messages`` schema.

    ``starting`` is ``earliest`` or ``latest`` (or a JSON offset map).
    """
    reader = spark.readStream if streaming else spark.read
    r = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", ",".join(topics)).option("startingOffsets", starting))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    raw = r.load()
    return raw.select(
        F.xxhash64("topic", "partition", "offset").alias("msg_id"),
        F.col("topic"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def write_topic(df: DataFrame, servers: str, topic: str, *, key: str | None = None,
                value: str = "payload", checkpoint: str | None = None,
                options: Mapping[str, str] | None = None) -> StreamingQuery | None:
    """Publish ``value`` (and ``key``) columns to ``topic``; streams need a checkpoint."""
    cols = [F.col(value).cast("string").alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    out = df.select(*cols)
    if df.isStreaming:
        w = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
             .option("topic", topic).option("checkpointLocation", checkpoint))
        for k, v in (options or {}).items():
            w = w.option(k, v)
        return w.start()
    w = out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()
    return None
