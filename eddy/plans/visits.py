"""Visits of customers, put together from what they do on the site, and how many led to an order.

A visit ends when its customer does nothing for longer than a gap.  What a customer does within
one span as long as the gap always belongs to one visit, so actions are added up per span first.
A customer then has few rows, however busy, and an order meets its visit by an equal span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.session import fresh_dir, use_utc
from eddy.streaming import history, jobs

DAY = 86_400
BATCH = "_batch"
VALUES = ["last_action", "actions", "logins", "entry"]
STORED = ("user_id long, visit_start long, _batch long, last_action long, actions long, logins long, "
          "entry struct<ts:long,seq:long,channel:string>, batch_id long")


def actions_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    """Events, logins and orders of known customers as one stream; only events have a ``seq``."""

    def table(name: str) -> DataFrame:
        return jobs.stream_table(spark, root, name, max_files_per_trigger).where("user_id IS NOT NULL")

    logins = table("login_log").select("user_id", "ts", (F.col("status") == "success").alias("login"))
    orders = table("order_log").select("user_id", "ts", F.when(F.col("event") == "create", F.col("order_id")).alias("order_id"))
    return table("behavior_log").select("user_id", "ts", "seq", "channel").unionByName(
        logins, allowMissingColumns=True).unionByName(orders, allowMissingColumns=True)


def spans_of(actions: DataFrame, gap_s: int) -> DataFrame:
    """What each customer did within each span of ``gap_s``, as the smallest possible visits."""
    entry = F.when(F.col("channel").isNotNull(), F.struct("ts", "seq", "channel"))
    return actions.groupBy("user_id", history.slice_of(F.col("ts"), gap_s).alias("span")).agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("last_action"), F.count(F.lit(1)).alias("actions"),
        F.count_if("login").alias("logins"), F.min(entry).alias("entry")).drop("span")


def joined_visits(new: DataFrame, old: DataFrame, gap_s: int) -> DataFrame:
    """The visits that change when ``new`` parts meet ``old`` visits.

    An old visit that goes on from an earlier one is returned without any actions.
    """
    by_start = Window.partitionBy("user_id").orderBy("visit_start")
    parts = new.withColumn("new", F.lit(True)).unionByName(old.withColumn("new", F.lit(False)))
    until = F.max("last_action").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opened = parts.withColumn("opened", F.when(until.isNull() | (F.col("visit_start") - until > gap_s), F.col("visit_start")))
    placed = opened.withColumn("joins", F.max("opened").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    visits = placed.groupBy("user_id", F.col("joins").alias("visit_start")).agg(
        F.max("last_action").alias("last_action"), F.sum("actions").alias("actions"), F.sum("logins").alias("logins"),
        F.min("entry").alias("entry"), F.bool_or("new").alias("new")).where("new").drop("new")
    gone = placed.where("NOT new AND joins < visit_start").withColumn("actions", F.lit(0).cast("long"))
    return visits.unionByName(gone.select(*visits.columns))


def with_orders(visits: DataFrame, orders: DataFrame, gap_s: int) -> DataFrame:
    """Add to each visit the number of different orders that were created during it."""
    first, last = (history.slice_of(F.col(c), gap_s) for c in ("visit_start", "last_action"))
    spans = visits.select("user_id", "visit_start", F.explode(F.sequence(first, last)).alias("span"))
    created = orders.select("user_id", "order_id", history.slice_of(F.col("ts"), gap_s).alias("span")).distinct()
    counts = created.join(spans, ["user_id", "span"]).select("user_id", "visit_start", "order_id").distinct().groupBy(
        "user_id", "visit_start").agg(F.count(F.lit(1)).alias("orders"))
    return visits.join(counts, ["user_id", "visit_start"], "left").fillna(0, ["orders"])


def customer_visits(spark: SparkSession, root: str, gap_s: int = 1800, store: str | None = None, checkpoint: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Every visit with its length, logins, orders and the channel it began through.

    Events, logins and orders are read as streams, in any order: a late action can make a visit
    longer or join two visits.  A micro-batch rewrites only the visits that it changes.
    """
    use_utc(spark)
    work = fresh_dir(spark, "customer_visits")
    store, checkpoint = store or f"{work}/store", checkpoint or f"{work}/progress"
    visits = {"store": f"{store}/visits", "key": ["user_id", "visit_start"], "rank": [BATCH], "values": VALUES}
    created = "user_id long, order_id long, ts long"

    def each(batch: DataFrame, batch_id: int) -> None:
        events = history.unseen(batch.where("seq IS NOT NULL").select("user_id", "ts", "seq", "channel"), batch_id,
                                f"{store}/events", "seq", F.col("ts"), DAY)
        others = batch.where("seq IS NULL")
        history.keep(others.where("order_id IS NOT NULL").select("user_id", "order_id", "ts"), batch_id, f"{store}/orders", F.col("ts"), DAY)
        new = spans_of(events.unionByName(others.drop("order_id"), allowMissingColumns=True), gap_s)
        old = new.limit(0)
        if jobs._is_dir(spark, visits["store"]):
            old = jobs.read_store(spark, **visits, before=batch_id, schema=STORED).where("actions > 0").join(
                new.select("user_id").distinct(), "user_id", "left_semi")
        jobs.upsert_batch(joined_visits(new, old, gap_s).withColumn(BATCH, F.lit(batch_id).cast("long")), batch_id, **visits)

    history.run(actions_stream(spark, root, max_files_per_trigger), each, checkpoint)
    found = jobs.read_store(spark, **visits, schema=STORED).where("actions > 0")
    orders = history.kept(spark, f"{store}/orders", created, history.later_slices(spark, f"{store}/orders"))
    return with_orders(found, orders, gap_s).select(
        "user_id", F.timestamp_seconds("visit_start").alias("visit_start"), F.timestamp_seconds("last_action").alias("last_action"),
        "actions", "logins", "orders", F.col("entry.channel").alias("entry_channel"))


CUSTOMER_VISITS_SQL = """
WITH a AS (SELECT DISTINCT user_id, ts, seq, channel, false AS login, NULL::BIGINT AS order_id FROM behavior_log
           UNION ALL SELECT user_id, ts, NULL, NULL, status = 'success', NULL FROM login_log
           UNION ALL SELECT user_id, ts, NULL, NULL, false, CASE WHEN event = 'create' THEN order_id END FROM order_log),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800, true)::INT AS opens
      FROM a WHERE user_id IS NOT NULL),
v AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM g)
SELECT user_id, to_timestamp(min(ts)) AS visit_start, to_timestamp(max(ts)) AS last_action, count(*) AS actions,
       count(*) FILTER (WHERE login) AS logins, count(DISTINCT order_id) AS orders,
       arg_min(channel, (ts, seq)) FILTER (WHERE channel IS NOT NULL) AS entry_channel
FROM v GROUP BY user_id, visit
"""


def daily_visit_conversion(spark: SparkSession, root: str, gap_s: int = 1800, store: str | None = None, checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits per day and entry channel, and the share of them that led to an order."""
    visits = customer_visits(spark, root, gap_s, store, checkpoint, max_files_per_trigger)
    ordering = F.count_if(F.col("orders") > 0)
    return visits.groupBy(F.to_date("visit_start").alias("day"), "entry_channel").agg(
        F.count(F.lit(1)).alias("visits"), ordering.alias("ordering_visits"), F.sum("orders").alias("orders"),
        (ordering / F.count(F.lit(1))).alias("conversion_rate"))


DAILY_VISIT_CONVERSION_SQL = f"""
WITH visits AS ({CUSTOMER_VISITS_SQL})
SELECT CAST(visit_start AS DATE) AS day, entry_channel, count(*) AS visits, count(*) FILTER (WHERE orders > 0) AS ordering_visits,
       sum(orders)::BIGINT AS orders, count(*) FILTER (WHERE orders > 0) / count(*) AS conversion_rate
FROM visits GROUP BY ALL
"""
