"""Session settings and durable work folders.

Jobs read and write times in UTC, so every plan calls :func:`use_utc` before
building expressions that format or bucket times.  Folders for checkpoints,
stream progress and materialised tables are taken below the shared folder
named by ``spark.checkpoint.dir``; a run gets a fresh sub-folder so it never
touches another run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "eddy", **conf: str) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, Arrow, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Stream state may outgrow memory: it lies on disk and is uploaded in changes.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all labels and day buckets are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def allow_repeated_fields(spark: SparkSession) -> None:
    """Read JSON objects that repeat a field too, the last one counting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable state, as configured on the session.

    ``spark.checkpoint.dir`` wins; otherwise the context's checkpoint
    folder.  If neither is set, a folder below the session's warehouse
    (where its tables live) becomes the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_eddy_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.setCheckpointDir`` follow the session setting."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/eddy/{name}/{uuid.uuid4().hex}"
