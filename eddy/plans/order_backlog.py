"""Products with several unpaid orders, as a changelog that also withdraws them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.ordered import add_slices, running
from eddy.session import fresh_dir, use_utc
from eddy.streaming import history, jobs

BATCH = "_batch"
STORED = "order_id long, _batch long, created struct<log_id:long,product:string>, ended long, batch_id long"


def changelog_of(orders: DataFrame, slice_rows: int) -> DataFrame:
    """What each order's opening and end does to the list of products with more than one open order."""
    opened = orders.where("created IS NOT NULL AND (ended IS NULL OR ended > created.log_id)")
    steps = opened.select("created.product", F.explode(F.array(
        F.struct(F.col("created.log_id").alias("log_id"), F.lit(1).cast("long").alias("step")),
        F.struct(F.col("ended").alias("log_id"), F.lit(-1).cast("long").alias("step")))).alias("s")).select(
        "product", "s.*").where("log_id IS NOT NULL")
    counted = running(add_slices(steps, F.col("log_id"), slice_rows), keys=["product"], order=["log_id"], value=F.col("step"), out="now")
    changes = F.array(F.struct(F.lit(False).alias("is_add"), (F.col("now") - F.col("step")).alias("open_orders")),
                      F.struct(F.lit(True).alias("is_add"), F.col("now").alias("open_orders")))
    return counted.select("log_id", "product", F.explode(changes).alias("c")).where("c.open_orders > 1").select(
        "log_id", "c.is_add", "product", "c.open_orders")


def unpaid_order_backlog_changelog(spark: SparkSession, root: str, slice_rows: int = 1_000_000, store: str | None = None,
                                   checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every change to the list of products that have more than one unpaid order.

    An order is open from its creation until it is paid or cancelled, and opens at most once.  The
    stream keeps one row per order, so changes come out in the log's order even if its files don't.
    """
    use_utc(spark)
    work = fresh_dir(spark, "unpaid_order_backlog_changelog")
    store, checkpoint = store or f"{work}/store", checkpoint or f"{work}/progress"
    orders = {"store": store, "key": "order_id", "rank": [BATCH], "values": ["created", "ended"]}
    event = F.col("event")

    def each(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("order_id").agg(F.min(F.when(event == "create", F.struct("log_id", "product"))).alias("created"),
                                            F.min(F.when(event.isin("pay", "cancel"), F.col("log_id"))).alias("ended"))
        if jobs._is_dir(spark, store):
            old = jobs.read_store(spark, **orders, before=batch_id, schema=STORED).join(new.select("order_id"), "order_id", "left_semi")
            new = new.unionByName(old).groupBy("order_id").agg(F.min("created").alias("created"), F.min("ended").alias("ended"))
        jobs.upsert_batch(new.withColumn(BATCH, F.lit(batch_id).cast("long")), batch_id, **orders)

    history.run(jobs.stream_table(spark, root, "order_log", max_files_per_trigger), each, checkpoint)
    return changelog_of(jobs.read_store(spark, **orders, schema=STORED), slice_rows)


UNPAID_ORDER_BACKLOG_CHANGELOG_SQL = """
WITH o AS (SELECT order_id, min(log_id) FILTER (WHERE event = 'create') AS opened,
                  arg_min(product, log_id) FILTER (WHERE event = 'create') AS product,
                  min(log_id) FILTER (WHERE event IN ('pay', 'cancel')) AS ended FROM order_log GROUP BY 1),
k AS (SELECT * FROM o WHERE opened IS NOT NULL AND (ended IS NULL OR ended > opened)),
s AS (SELECT opened AS log_id, product, 1 AS step FROM k UNION ALL SELECT ended, product, -1 FROM k WHERE ended IS NOT NULL),
c AS (SELECT *, sum(step) OVER (PARTITION BY product ORDER BY log_id)::BIGINT AS now FROM s)
SELECT log_id, false AS is_add, product, now - step AS open_orders FROM c WHERE now - step > 1
UNION ALL SELECT log_id, true, product, now FROM c WHERE now > 1
"""
