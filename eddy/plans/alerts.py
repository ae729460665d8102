"""Event-pattern alerts: login failure bursts and rack temperature escalation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.ordered import add_slices, running
from eddy.operators.patterns import followed_by, preceded_by
from eddy.sources.tables import read_table

SLICE_ROWS = 1_000_000


def login_failure_bursts(spark: SparkSession, root: str, times: int = 3, within_s: int = 10,
                         slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Three failed logins of one user within ten seconds; other events may come between.

    Failures are rows with status exactly 'fail'.  Every failure may start
    a match, so matches overlap.
    """
    fails = read_table(spark, root, "login_log").where(F.col("status") == F.lit("fail"))
    return bursts_of(fails, times, within_s, slice_rows)


def bursts_of(fails: DataFrame, times: int = 3, within_s: int = 10,
              slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Runs of ``times`` consecutive failures of a user spanning less than ``within_s``."""
    nxt = followed_by(fails, keys=["user_id"], time="ts", tiebreak="log_id", bound=within_s,
                      steps=times - 1, fields=["log_id", "ts"], slice_rows=slice_rows)
    last = F.col(f"next{times - 1}")
    return nxt.where(last.isNotNull() & ((last["ts"] - F.col("ts")) < F.lit(within_s))).select(
        "user_id",
        F.col("log_id").alias("first_log_id"),
        F.col("next1.log_id").alias("second_log_id"),
        F.col("next2.log_id").alias("third_log_id"),
        F.col("ts").alias("first_ts"),
        last["ts"].alias("last_ts"),
    )


LOGIN_FAILURE_BURSTS_SQL = """
WITH f AS (SELECT * FROM login_log WHERE status = 'fail'),
n AS (SELECT *, lead(log_id, 1) OVER w AS l1, lead(log_id, 2) OVER w AS l2, lead(ts, 2) OVER w AS t2
      FROM f WINDOW w AS (PARTITION BY user_id ORDER BY ts, log_id))
SELECT user_id, log_id AS first_log_id, l1 AS second_log_id, l2 AS third_log_id,
       ts AS first_ts, t2 AS last_ts
FROM n WHERE l2 IS NOT NULL AND t2 - ts < 10
"""


def warnings_of(events: DataFrame, hot: float = 100.0, within_ms: int = 10_000,
                slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Warnings of rack events: two directly consecutive hot temperatures within a bound.

    Adjacency is over all of the rack's events in ``(ts_ms, event_id)``
    order, so a power event between two hot readings breaks the pair.
    """
    prev = preceded_by(events, keys=["rack_id"], time="ts_ms", tiebreak="event_id",
                       bound=within_ms, fields=["event_id", "kind", "temperature", "ts_ms"],
                       slice_rows=slice_rows)
    p = F.col("prev1")

    def is_hot(kind, temp):
        return (kind == F.lit("temperature")) & temp.isNotNull() & (temp >= F.lit(hot))

    cond = (
        p.isNotNull()
        & is_hot(p["kind"], p["temperature"])
        & is_hot(F.col("kind"), F.col("temperature"))
        & ((F.col("ts_ms") - p["ts_ms"]) < F.lit(within_ms))
    )
    return prev.where(cond).select(
        "rack_id",
        p["event_id"].alias("first_event_id"),
        F.col("event_id").alias("second_event_id"),
        F.col("ts_ms").alias("warning_ts_ms"),
        ((p["temperature"] + F.col("temperature")) / F.lit(2.0)).alias("avg_temperature"),
    )


def rack_temperature_warnings(spark: SparkSession, root: str, hot: float = 100.0,
                              within_ms: int = 10_000, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Two directly consecutive hot temperature events of a rack within ten seconds."""
    return warnings_of(read_table(spark, root, "rack_telemetry"), hot, within_ms, slice_rows)


RACK_TEMPERATURE_WARNINGS_SQL = """
WITH p AS (SELECT *, lag(event_id) OVER w AS pe, lag(kind) OVER w AS pk,
                  lag(temperature) OVER w AS pt, lag(ts_ms) OVER w AS pts
           FROM rack_telemetry WINDOW w AS (PARTITION BY rack_id ORDER BY ts_ms, event_id))
SELECT rack_id, pe AS first_event_id, event_id AS second_event_id, ts_ms AS warning_ts_ms,
       (pt + temperature) / 2.0 AS avg_temperature
FROM p WHERE pk = 'temperature' AND kind = 'temperature' AND pt >= 100 AND temperature >= 100
  AND ts_ms - pts < 10000
"""


def alerts_of(warnings: DataFrame, within_ms: int = 20_000,
              slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Alerts: two adjacent warnings of a rack within a bound, the second hotter."""
    prev = preceded_by(warnings, keys=["rack_id"], time="warning_ts_ms",
                       tiebreak="second_event_id", bound=within_ms,
                       fields=["second_event_id", "warning_ts_ms", "avg_temperature"],
                       slice_rows=slice_rows)
    p = F.col("prev1")
    cond = (
        p.isNotNull()
        & ((F.col("warning_ts_ms") - p["warning_ts_ms"]) < F.lit(within_ms))
        & (F.col("avg_temperature") > p["avg_temperature"])
    )
    return prev.where(cond).select(
        "rack_id",
        p["second_event_id"].alias("first_warning_id"),
        F.col("second_event_id").alias("second_warning_id"),
        F.col("warning_ts_ms").alias("alert_ts_ms"),
        p["avg_temperature"].alias("first_avg"),
        F.col("avg_temperature").alias("second_avg"),
    )


def rack_temperature_alerts(spark: SparkSession, root: str, within_ms: int = 20_000,
                            slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Two adjacent warnings of a rack within twenty seconds, the second hotter."""
    return alerts_of(rack_temperature_warnings(spark, root, slice_rows=slice_rows), within_ms,
                     slice_rows)


RACK_TEMPERATURE_ALERTS_SQL = f"""
WITH w AS ({RACK_TEMPERATURE_WARNINGS_SQL}),
p AS (SELECT *, lag(second_event_id) OVER v AS pid, lag(warning_ts_ms) OVER v AS pts,
             lag(avg_temperature) OVER v AS pavg
      FROM w WINDOW v AS (PARTITION BY rack_id ORDER BY warning_ts_ms, second_event_id))
SELECT rack_id, pid AS first_warning_id, second_event_id AS second_warning_id,
       warning_ts_ms AS alert_ts_ms, pavg AS first_avg, avg_temperature AS second_avg
FROM p WHERE pid IS NOT NULL AND warning_ts_ms - pts < 20000 AND avg_temperature > pavg
"""


def orders_after_login_attack(spark: SparkSession, root: str, within_s: int = 10,
                              slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Orders under a login that succeeded after a burst of failures: likely account takeovers.

    The failures of a login are those since the user's previous one.  An order belongs to
    its user's last login, however old.
    """
    success = F.col("status") == "success"
    tries = read_table(spark, root, "login_log").where(F.col("status").isin("success", "fail"))
    numbered = running(add_slices(tries, F.col("ts"), slice_rows), keys=["user_id"], order=["ts", "log_id"],
                       value=success.cast("long"), out="_earlier", inclusive=False).select(
        "user_id", "ts", "log_id", "status", F.coalesce("_earlier", F.lit(0)).alias("login"))
    fails = followed_by(numbered.where(~success), keys=["user_id"], time="ts", tiebreak="log_id",
                        bound=within_s, steps=2, fields=["ts", "login"], slice_rows=slice_rows)
    burst = (F.col("next2.login") == F.col("login")) & (F.col("next2.ts") - F.col("ts") < within_s)
    failed = fails.groupBy("user_id", "login").agg(
        F.count(F.lit(1)).alias("failures"), F.bool_or(F.coalesce(burst, F.lit(False))).alias("attacked"))
    logins = numbered.where(success).join(failed, ["user_id", "login"], "left").select(
        "user_id", "ts", F.struct("ts", "log_id", "failures", "attacked").alias("_login"))
    orders = read_table(spark, root, "order_log").where("event = 'create'").select(
        "user_id", "ts", F.struct("log_id", "order_id", "amount").alias("_order"))
    both = logins.unionByName(orders, allowMissingColumns=True).withColumn("_orders", F.col("_order").isNotNull())
    placed = running(add_slices(both, F.col("ts"), slice_rows), keys=["user_id"], order=["ts", "_orders"],
                     value=F.col("_login"), out="_last", how="max")
    return placed.where("_orders AND _last.attacked").select(
        "_order.log_id", "_order.order_id", "user_id", "_order.amount", F.col("_last.log_id").alias("login_log_id"), "_last.failures")


ORDERS_AFTER_LOGIN_ATTACK_SQL = """
WITH t AS (SELECT *, count(*) FILTER (WHERE status = 'success') OVER (
             PARTITION BY user_id ORDER BY ts, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS login
           FROM login_log WHERE status IN ('success', 'fail')),
f AS (SELECT *, lead(ts, 2) OVER (PARTITION BY user_id, login ORDER BY ts, log_id) - ts < 10 AS burst FROM t WHERE status = 'fail'),
a AS (SELECT user_id, login, count(*) AS failures, bool_or(burst) AS attacked FROM f GROUP BY ALL),
l AS (SELECT t.user_id, t.ts, t.log_id, failures, attacked FROM t LEFT JOIN a USING (user_id, login) WHERE status = 'success'),
o AS (SELECT o.log_id, o.order_id, o.user_id, o.amount, arg_max(l, (l.ts, l.log_id)) AS l
      FROM order_log o JOIN l ON l.user_id = o.user_id AND l.ts <= o.ts WHERE o.event = 'create' GROUP BY ALL)
SELECT log_id, order_id, user_id, amount, l.log_id AS login_log_id, l.failures AS failures FROM o WHERE l.attacked
"""
