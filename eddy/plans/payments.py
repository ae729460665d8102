"""Order, payment and receipt jobs: windowed summaries, as-of rates, joins.

``order_log`` carries create, pay and cancel events (a payment may be
logged twice); ``receipt_log`` holds the payment provider's confirmations
(exact repeats count once); ``rate_history`` is a small versioned table of
currency rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.joins import as_of, interval_join, window_join
from eddy.operators.ordered import add_slices, running
from eddy.session import fresh_dir, use_utc
from eddy.sources.files import write_routed
from eddy.sources.tables import read_table, table_path


def order_log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "order_log")


def receipts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "receipt_log").dropDuplicates()


def payments(spark: SparkSession, root: str) -> DataFrame:
    """Pay events with a payment id; each logged row counts."""
    return order_log(spark, root).where(
        (F.col("event") == F.lit("pay")) & F.col("tx_id").isNotNull())


# --- declared table and windowed SQL ------------------------------------------------

ORDER_TABLE_DDL = """
CREATE OR REPLACE TEMPORARY VIEW {name}_files
  (log_id BIGINT, order_id BIGINT, event STRING, tx_id STRING, user_id BIGINT,
   product STRING, amount DECIMAL(32,2), currency STRING, ts BIGINT)
USING parquet OPTIONS (path '{path}')
"""

ORDER_EVENT_TIME_DDL = """
CREATE OR REPLACE TEMPORARY VIEW {name} AS
SELECT *, timestamp_seconds(ts) AS event_time FROM {name}_files
"""

ORDER_WINDOW_QUERY = """
SELECT window.start AS window_start,
       count(DISTINCT product) AS products,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       count(*) AS orders
FROM {name}
WHERE event = 'create'
GROUP BY window(event_time, '{size} seconds')
"""


def order_window_summary(spark: SparkSession, root: str, size_s: int = 5,
                         name: str = "order_events") -> DataFrame:
    """Tumbling event-time summary of created orders, in SQL over a declared table.

    The input is first declared as a table with a schema over the files and
    an event-time column; the query groups it by ``window``.  ``count(DISTINCT)`` is
    planned as a two-level aggregate, so no window's product set is ever
    gathered in one place.
    """
    use_utc(spark)
    spark.sql(ORDER_TABLE_DDL.format(name=name, path=table_path(root, "order_log")))
    spark.sql(ORDER_EVENT_TIME_DDL.format(name=name))
    return spark.sql(ORDER_WINDOW_QUERY.format(name=name, size=int(size_s)))


ORDER_WINDOW_SUMMARY_SQL = """
SELECT to_timestamp(ts - ts % 5) AS window_start, count(DISTINCT product) AS products,
       sum(amount)::DECIMAL(38,2) AS amount, count(*) AS orders
FROM order_log WHERE event = 'create' GROUP BY ts - ts % 5
"""


# --- as-of currency conversion -------------------------------------------------------

def rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rate_history")


def with_rate(spark: SparkSession, root: str, pays: DataFrame) -> DataFrame:
    """Attach the rate version in force at each payment's event time.

    Same currency, newest ``update_time`` not after the payment; ties on
    time go to the larger rate, and a null rate loses to any rate.
    """
    return as_of(
        pays, rates(spark, root), key="currency", fact_time=F.timestamp_seconds("ts"),
        version_time="update_time", prefer=[F.col("conversion_rate")],
        take=["conversion_rate"], version_time_as="rate_time", how="left",
    )


def order_currency_asof_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Each payment row with the currency rate version in force at its time."""
    pays = order_log(spark, root).where(F.col("event") == F.lit("pay"))
    return with_rate(spark, root, pays).select(
        "log_id", "order_id", "currency", "amount", "conversion_rate", "rate_time")


_RATE_PICK_SQL = """
SELECT p.*, r.conversion_rate, r.update_time AS rate_time,
       row_number() OVER (PARTITION BY p.log_id
                          ORDER BY r.update_time DESC NULLS LAST, r.conversion_rate DESC NULLS LAST) AS rk
FROM p LEFT JOIN rate_history r ON r.currency = p.currency AND r.update_time <= to_timestamp(p.ts)
"""

ORDER_CURRENCY_ASOF_CONVERSION_SQL = f"""
WITH p AS (SELECT * FROM order_log WHERE event = 'pay'),
j AS ({_RATE_PICK_SQL})
SELECT log_id, order_id, currency, amount, conversion_rate, rate_time FROM j WHERE rk = 1
"""


def first_payments(spark: SparkSession, root: str) -> DataFrame:
    """The first logged payment of each order."""
    pays = order_log(spark, root).where(F.col("event") == F.lit("pay"))
    first = pays.groupBy("order_id").agg(F.min_by(F.struct(*pays.columns), "log_id").alias("_p"))
    return first.select("_p.*")


def _daily_revenue(priced: DataFrame, *keys: str) -> DataFrame:
    converted = F.col("amount").isNotNull() & F.col("conversion_rate").isNotNull()
    return priced.groupBy(F.to_date(F.timestamp_seconds("ts")).alias("day"), *keys).agg(
        F.count(F.lit(1)).alias("paid_orders"),
        F.count(F.when(converted, F.lit(1))).alias("converted_orders"),
        F.coalesce(
            F.sum(F.when(converted, F.col("amount") * F.col("conversion_rate"))),
            F.lit(0),
        ).cast("decimal(38,4)").alias("revenue"),
    )


def daily_converted_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily paid orders and revenue converted at the rate in force at payment."""
    return _daily_revenue(with_rate(spark, root, first_payments(spark, root)))


DAILY_CONVERTED_REVENUE_SQL = f"""
WITH f AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY log_id) AS k
           FROM order_log WHERE event = 'pay'),
p AS (SELECT * EXCLUDE (k) FROM f WHERE k = 1),
j AS ({_RATE_PICK_SQL}),
c AS (SELECT * FROM j WHERE rk = 1)
SELECT CAST(to_timestamp(ts) AS DATE) AS day, count(*) AS paid_orders,
       count(*) FILTER (WHERE amount IS NOT NULL AND conversion_rate IS NOT NULL) AS converted_orders,
       coalesce(sum(amount * conversion_rate), 0)::DECIMAL(38,4) AS revenue
FROM c GROUP BY 1
"""


def channel_revenue_attribution(spark: SparkSession, root: str,
                                slice_rows: int = 1_000_000) -> DataFrame:
    """Daily converted revenue by the last channel each payer came through.

    Visits and payments are put in one order per user, and the latest visit is
    carried forward, so no payment is paired with all of its user's visits.
    """
    visits = read_table(spark, root, "behavior_log").where(
        F.col("channel").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", "ts", F.struct("ts", "seq", "channel").alias("_visit"))
    paid = first_payments(spark, root).select(
        "user_id", "ts", F.struct("ts", "currency", "amount").alias("_paid"))
    both = visits.unionByName(paid, allowMissingColumns=True).withColumn(
        "_pays", F.col("_paid").isNotNull())
    seen = running(add_slices(both, F.col("ts"), slice_rows), keys=["user_id"],
                   order=["ts", "_pays"], value=F.col("_visit"), out="_last", how="max")
    credited = seen.where("_pays").select("_paid.*", F.col("_last.channel").alias("channel"))
    return _daily_revenue(with_rate(spark, root, credited), "channel")


CHANNEL_REVENUE_ATTRIBUTION_SQL = f"""
WITH f AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY log_id) AS k
           FROM order_log WHERE event = 'pay'),
p AS (SELECT * EXCLUDE (k) FROM f WHERE k = 1),
j AS ({_RATE_PICK_SQL}),
v AS (SELECT p.order_id, max((b.ts, b.seq, b.channel))[3] AS channel
      FROM p JOIN behavior_log b ON b.user_id = p.user_id AND b.ts <= p.ts
      WHERE b.channel IS NOT NULL GROUP BY 1)
SELECT CAST(to_timestamp(ts) AS DATE) AS day, channel, count(*) AS paid_orders,
       count(*) FILTER (WHERE amount IS NOT NULL AND conversion_rate IS NOT NULL) AS converted_orders,
       coalesce(sum(amount * conversion_rate), 0)::DECIMAL(38,4) AS revenue
FROM j LEFT JOIN v USING (order_id) WHERE rk = 1 GROUP BY 1, 2
"""


def order_payment_timeouts(spark: SparkSession, root: str, deadline_s: int = 600) -> DataFrame:
    """Whether each created and never cancelled order was paid in time, late or not at all."""
    event = F.col("event")
    orders = order_log(spark, root).groupBy("order_id").agg(
        F.min_by("user_id", F.when(event == "create", F.col("log_id"))).alias("user_id"),
        F.min(F.when(event == "create", F.col("ts"))).alias("create_ts"),
        F.min(F.when(event == "pay", F.col("ts"))).alias("pay_ts"),
        F.count(F.when(event == "cancel", 1)).alias("_cancels"),
    )
    status = (F.when(F.col("pay_ts").isNull(), "unpaid")
              .when(F.col("pay_ts") <= F.col("create_ts") + F.lit(deadline_s), "paid")
              .otherwise("paid_late"))
    return orders.where("create_ts IS NOT NULL AND _cancels = 0").select(
        "order_id", "user_id", "create_ts", "pay_ts", status.alias("status"))


ORDER_PAYMENT_TIMEOUTS_SQL = """
WITH o AS (SELECT order_id, arg_min(user_id, log_id) FILTER (WHERE event = 'create') AS user_id,
                  min(ts) FILTER (WHERE event = 'create') AS create_ts,
                  min(ts) FILTER (WHERE event = 'pay') AS pay_ts
           FROM order_log GROUP BY 1 HAVING bool_or(event = 'create') AND NOT bool_or(event = 'cancel'))
SELECT *, CASE WHEN pay_ts IS NULL THEN 'unpaid' WHEN pay_ts <= create_ts + 600 THEN 'paid'
               ELSE 'paid_late' END AS status
FROM o
"""



# --- payment and receipt joins ----------------------------------------------------

def order_receipt_interval_join(spark: SparkSession, root: str, lower_s: int = 0,
                                upper_s: int = 2) -> DataFrame:
    """Payments with the receipt of the same id from ``lower_s`` to ``upper_s`` later."""
    pairs = interval_join(payments(spark, root), receipts(spark, root), on="tx_id",
                          left_time="ts", right_time="ts", lower=lower_s, upper=upper_s)
    return pairs.select(
        F.col("l.log_id").alias("log_id"), F.col("l.tx_id").alias("tx_id"),
        F.col("l.ts").alias("pay_ts"), F.col("r.ts").alias("receipt_ts"),
        F.col("r.channel").alias("channel"))


ORDER_RECEIPT_INTERVAL_JOIN_SQL = """
WITH r AS (SELECT DISTINCT * FROM receipt_log)
SELECT p.log_id, p.tx_id, p.ts AS pay_ts, r.ts AS receipt_ts, r.channel
FROM order_log p JOIN r ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts AND p.ts + 2
WHERE p.event = 'pay'
"""


def order_receipt_window_join(spark: SparkSession, root: str, size_s: int = 60) -> DataFrame:
    """Payments and receipts of the same id in the same one-minute window."""
    pairs = window_join(payments(spark, root), receipts(spark, root), on="tx_id",
                        left_time=F.timestamp_seconds("ts"),
                        right_time=F.timestamp_seconds("ts"), size_s=size_s)
    return pairs.select(
        F.col("l.log_id").alias("log_id"), F.col("l.tx_id").alias("tx_id"),
        F.col("l.window_start").alias("window_start"),
        F.col("l.ts").alias("pay_ts"), F.col("r.ts").alias("receipt_ts"))


ORDER_RECEIPT_WINDOW_JOIN_SQL = """
WITH r AS (SELECT DISTINCT * FROM receipt_log)
SELECT p.log_id, p.tx_id, to_timestamp(p.ts - p.ts % 60) AS window_start, p.ts AS pay_ts, r.ts AS receipt_ts
FROM order_log p JOIN r ON p.tx_id = r.tx_id AND p.ts - p.ts % 60 = r.ts - r.ts % 60
WHERE p.event = 'pay'
"""


def reconciliation(spark: SparkSession, root: str, early_s: int = 5,
                   late_s: int = 300) -> DataFrame:
    """Payments and receipts side by side with their match status.

    One full outer join on ``tx_id`` (one shuffle of each side) finds, per
    id, the payment, the receipt and whether the receipt came within
    ``[pay_ts - early_s, pay_ts + late_s]``.
    """
    pays = payments(spark, root).groupBy("tx_id").agg(F.min("ts").alias("pay_ts"))
    recs = receipts(spark, root).select("tx_id", F.col("ts").alias("receipt_ts"), "channel")
    both = pays.join(recs, "tx_id", "full_outer")
    in_time = (F.col("receipt_ts") >= F.col("pay_ts") - F.lit(early_s)) & (
        F.col("receipt_ts") <= F.col("pay_ts") + F.lit(late_s))
    matched = F.coalesce(in_time, F.lit(False))
    statuses = F.filter(
        F.array(
            F.when(matched, F.lit("matched")),
            F.when(F.col("pay_ts").isNotNull() & ~matched, F.lit("no_receipt")),
            F.when(F.col("receipt_ts").isNotNull() & ~matched, F.lit("no_payment")),
        ),
        lambda s: s.isNotNull(),
    )
    exploded = both.select("*", F.explode(statuses).alias("status"))
    return exploded.select(
        "tx_id", "status",
        F.when(F.col("status") != "no_payment", F.col("pay_ts")).alias("pay_ts"),
        F.when(F.col("status") != "no_receipt", F.col("receipt_ts")).alias("receipt_ts"),
        F.when(F.col("status") != "no_receipt", F.col("channel")).alias("channel"),
    )


def order_receipt_reconciliation(spark: SparkSession, root: str,
                                 target: str | None = None) -> DataFrame:
    """Write matches, unmatched payments and unmatched receipts as outputs of their own.

    They are ``status=matched``, ``status=no_receipt`` and ``status=no_payment``
    in ``target``; all their rows are returned.
    """
    target = target or fresh_dir(spark, "order_receipt_reconciliation")
    return write_routed(reconciliation(spark, root), "status", target)


ORDER_RECEIPT_RECONCILIATION_SQL = """
WITH p AS (SELECT tx_id, min(ts) AS pay_ts FROM order_log
           WHERE event = 'pay' AND tx_id IS NOT NULL GROUP BY tx_id),
r AS (SELECT DISTINCT tx_id, ts AS receipt_ts, channel FROM receipt_log),
m AS (SELECT p.tx_id, p.pay_ts, r.receipt_ts, r.channel FROM p JOIN r ON p.tx_id = r.tx_id
      AND r.receipt_ts BETWEEN p.pay_ts - 5 AND p.pay_ts + 300)
SELECT tx_id, 'matched' AS status, pay_ts, receipt_ts, channel FROM m
UNION ALL
SELECT tx_id, 'no_receipt', pay_ts, NULL, NULL FROM p WHERE tx_id NOT IN (SELECT tx_id FROM m)
UNION ALL
SELECT tx_id, 'no_payment', NULL, receipt_ts, channel FROM r WHERE tx_id NOT IN (SELECT tx_id FROM m)
"""
