"""Shop traffic jobs over ``behavior_log``.

The log has one row per user action; rows repeating a ``seq`` are exact
redeliveries and count once.  Arrival order is ``(ingest_ts, seq)``.  One
crawler user makes about a tenth of all rows, so every per-user ordered job
uses the slice-based operators of :mod:`eddy.operators.ordered`, and
grouped reports rely on Spark's partial aggregation before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.functions.text import dash_label
from eddy.operators.ordered import (
    SLICE,
    add_slices,
    gathered,
    micros_of,
    row_number_in,
    sessions,
    sliced_once,
)
from eddy.session import use_utc
from eddy.sources.tables import read_table

ARRIVAL = ["ingest_ts", "seq"]
SLICE_ROWS = 1_000_000
# The funnel sorts the events of a task once more than other jobs, so it gives a task fewer.
FUNNEL_TASK_ROWS = 150_000


def behavior_log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "behavior_log")


def _arrival_sliced(df: DataFrame, keys: list[str], slice_rows: int) -> DataFrame:
    pos = micros_of("ingest_ts", "timestamp")
    return sliced_once(df, pos, keys, "seq", slice_rows)


def _hour(ts_col: str = "ts"):
    return F.col(ts_col) - F.pmod(F.col(ts_col), F.lit(3600))


# --- grouped reports ----------------------------------------------------------

def events_and_users(df: DataFrame, groups: list[str], event_key: str, user: str) -> DataFrame:
    """Per group: distinct events and distinct non-null users.

    Copies share every column, so ``(groups, user, event_key)`` groups
    remove them; counting per ``(groups, user)`` and then per group needs
    no distinct aggregate over the whole group, and each step combines
    partial results before its shuffle.
    """
    per_user = (
        df.select(*groups, user, event_key).distinct()
        .groupBy(*groups, user).agg(F.count(F.lit(1)).alias("_events"))
    )
    return per_user.groupBy(*groups).agg(
        F.sum("_events").alias("events"), F.count(user).alias("users"))


def hourly_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Page views and unique visitors per event-time hour."""
    pv = behavior_log(spark, root).where(F.col("behavior") == F.lit("pv")).select(
        _hour().alias("_h"), "user_id", "seq")
    counts = events_and_users(pv, ["_h"], "seq", "user_id")
    return counts.select(F.timestamp_seconds("_h").alias("hour_start"),
                         F.col("events").alias("pv"), F.col("users").alias("uv"))


HOURLY_TRAFFIC_REPORT_SQL = """
WITH b AS (SELECT DISTINCT * FROM behavior_log WHERE behavior = 'pv')
SELECT to_timestamp(ts - ts % 3600) AS hour_start, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM b GROUP BY ts - ts % 3600
"""


def hourly_unique_visitors_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct page-viewing users per hour.

    Sketches merge across partitions, so no distinct set is ever built;
    ``rsd`` 0.01 keeps the estimate well inside 5% for every hour.
    """
    pv = behavior_log(spark, root).where(F.col("behavior") == F.lit("pv"))
    return pv.groupBy(_hour().alias("_h")).agg(
        F.approx_count_distinct("user_id", rsd).alias("uv_approx")
    ).select(F.timestamp_seconds("_h").alias("hour_start"), "uv_approx")


def category_daily_behavior_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct users per UTC day, item category and raw behaviour."""
    b = behavior_log(spark, root).where(F.col("category_id").isNotNull()).select(
        F.to_date(F.timestamp_seconds("ts")).alias("day"), "category_id", "behavior",
        "user_id", "seq")
    return events_and_users(b, ["day", "category_id", "behavior"], "seq", "user_id")


CATEGORY_DAILY_BEHAVIOR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT * FROM behavior_log WHERE category_id IS NOT NULL)
SELECT CAST(to_timestamp(ts) AS DATE) AS day, category_id, behavior,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM b GROUP BY 1, 2, 3
"""


# --- running counts in arrival order ----------------------------------------------

def page_view_running_count(spark: SparkSession, root: str,
                            slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Running count of page views over all users, per page view, in arrival order."""
    pv = behavior_log(spark, root).where(F.col("behavior") == F.lit("pv"))
    sliced = _arrival_sliced(pv, [], slice_rows)
    return row_number_in(sliced, keys=[], order=ARRIVAL, out="pv_count").select(
        "seq", "user_id", "pv_count")


PAGE_VIEW_RUNNING_COUNT_SQL = """
WITH b AS (SELECT DISTINCT * FROM behavior_log WHERE behavior = 'pv')
SELECT seq, user_id, row_number() OVER (ORDER BY ingest_ts, seq) AS pv_count FROM b
"""


def unique_visitor_running_count(spark: SparkSession, root: str,
                                 slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Running distinct page-viewing users, emitted when a new user first appears.

    A user's first page view is found with a grouped ``min`` (partial per
    partition, so the crawler costs one row per partition); only those first
    visits are then counted in arrival order.
    """
    pv = behavior_log(spark, root).where(
        (F.col("behavior") == F.lit("pv")) & F.col("user_id").isNotNull())
    first = pv.groupBy("user_id").agg(F.min(F.struct(*ARRIVAL)).alias("_f")).select(
        "user_id", F.col("_f.ingest_ts").alias("ingest_ts"), F.col("_f.seq").alias("seq"))
    pos = micros_of("ingest_ts", "timestamp")
    sliced = add_slices(first, pos, slice_rows)
    return row_number_in(sliced, keys=[], order=ARRIVAL, out="uv_count").select(
        "seq", "user_id", "uv_count")


UNIQUE_VISITOR_RUNNING_COUNT_SQL = """
WITH f AS (SELECT user_id, min((ingest_ts, seq)) AS k FROM behavior_log
           WHERE behavior = 'pv' AND user_id IS NOT NULL GROUP BY user_id)
SELECT k[2] AS seq, user_id, row_number() OVER (ORDER BY k) AS uv_count FROM f
"""


def channel_behavior_running_counts(spark: SparkSession, root: str,
                                    slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Running count per (channel, behaviour) for each event, in arrival order."""
    b = behavior_log(spark, root).where(
        F.col("channel").isNotNull() & F.col("behavior").isNotNull())
    keys = ["channel", "behavior"]
    sliced = _arrival_sliced(b, keys, slice_rows)
    return row_number_in(sliced, keys=keys, order=ARRIVAL, out="cnt").select(
        "seq", "channel", "behavior",
        dash_label(F.col("channel"), F.col("behavior")).alias("label"), "cnt")


CHANNEL_BEHAVIOR_RUNNING_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT * FROM behavior_log WHERE channel IS NOT NULL AND behavior IS NOT NULL)
SELECT seq, channel, behavior, channel || '-' || behavior AS label,
       row_number() OVER (PARTITION BY channel, behavior ORDER BY ingest_ts, seq) AS cnt
FROM b
"""


def keyed_running_count(spark: SparkSession, root: str,
                        slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per-user running event counter, in arrival order."""
    b = behavior_log(spark, root).where(F.col("user_id").isNotNull())
    sliced = _arrival_sliced(b, ["user_id"], slice_rows)
    return row_number_in(sliced, keys=["user_id"], order=ARRIVAL, out="n").select(
        "seq", "user_id", "n")


KEYED_RUNNING_COUNT_SQL = """
WITH b AS (SELECT DISTINCT * FROM behavior_log WHERE user_id IS NOT NULL)
SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY ingest_ts, seq) AS n FROM b
"""


# --- per-user profile and sessions ----------------------------------------------

def last_k_per_key(df: DataFrame, *, keys: list[str], order: list[str], value: str, k: int,
                   slice_col: str = "_slice") -> DataFrame:
    """The ``value`` of each key's last ``k`` rows along ``order``, oldest first.

    Two rounds of top-k: within each ``(key, slice)`` keep the last k rows,
    then pick the last k of those per key.  A key meets in one task with at
    most ``k`` rows per slice, never with all of its rows.
    """
    w1 = Window.partitionBy(*keys, slice_col).orderBy(*[F.col(o).desc() for o in order])
    local = df.withColumn("_rk", F.row_number().over(w1)).where(F.col("_rk") <= k)
    rank = F.struct(*order, value)
    ordered = F.array_sort(F.collect_list(rank))
    start = F.greatest(F.size(ordered) - F.lit(k - 1), F.lit(1))
    return gathered(local, keys, slice_col).groupBy(*keys).agg(
        F.slice(ordered, start, F.lit(k)).alias("_last")
    ).select(*keys, F.transform("_last", lambda x: x[value]).alias(f"recent_{value}s"))


def user_activity_profile(spark: SparkSession, root: str,
                          slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Final per-user profile: counts, last behaviour, recent items, time range."""
    b = behavior_log(spark, root).where(F.col("user_id").isNotNull())
    sliced = _arrival_sliced(b, ["user_id"], slice_rows)
    per_slice = sliced.groupBy("user_id", SLICE).agg(
        F.count(F.lit(1)).alias("events"),
        F.max(F.struct(*ARRIVAL, "behavior")).alias("last"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    basics = gathered(per_slice, ["user_id"]).groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.max("last")["behavior"].alias("last_behavior"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    recent = last_k_per_key(
        sliced.where(F.col("item_id").isNotNull()),
        keys=["user_id"], order=ARRIVAL, value="item_id", k=3,
    ).withColumnRenamed("recent_item_ids", "recent_items")
    counts = sliced.where(F.col("behavior").isNotNull()).groupBy("user_id", SLICE, "behavior").agg(
        F.count(F.lit(1)).alias("_n"))
    by_behavior = (
        gathered(counts, ["user_id"])
        .groupBy("user_id", "behavior").agg(F.sum("_n").alias("_n"))
        .groupBy("user_id").agg(
            F.map_from_entries(F.collect_list(F.struct("behavior", "_n"))).alias("behavior_counts"))
    )
    empty_map = F.create_map().cast("map<string,bigint>")
    return (
        basics.join(recent, "user_id", "left")
        .join(by_behavior, "user_id", "left")
        .select(
            "user_id", "events", "last_behavior",
            F.coalesce("recent_items", F.array().cast("array<bigint>")).alias("recent_items"),
            F.coalesce("behavior_counts", empty_map).alias("behavior_counts"),
            "first_ts", "last_ts",
        )
    )


USER_ACTIVITY_PROFILE_SQL = """
WITH b AS (SELECT DISTINCT * FROM behavior_log WHERE user_id IS NOT NULL),
basics AS (SELECT user_id, count(*) AS events, first(behavior ORDER BY ingest_ts DESC, seq DESC) AS last_behavior,
                  min(ts) AS first_ts, max(ts) AS last_ts FROM b GROUP BY user_id),
items AS (SELECT user_id, item_id, ingest_ts, seq,
                 row_number() OVER (PARTITION BY user_id ORDER BY ingest_ts DESC, seq DESC) AS rk
          FROM b WHERE item_id IS NOT NULL),
recent AS (SELECT user_id, list(item_id ORDER BY ingest_ts, seq) AS recent_items
           FROM items WHERE rk <= 3 GROUP BY user_id),
bc AS (SELECT user_id, behavior, count(*) AS n FROM b WHERE behavior IS NOT NULL GROUP BY 1, 2),
bm AS (SELECT user_id, map_from_entries(list((behavior, n))) AS behavior_counts FROM bc GROUP BY 1)
SELECT basics.user_id, events, last_behavior, coalesce(recent_items, []::BIGINT[]) AS recent_items,
       coalesce(behavior_counts, MAP{}::MAP(VARCHAR, BIGINT)) AS behavior_counts, first_ts, last_ts
FROM basics LEFT JOIN recent USING (user_id) LEFT JOIN bm USING (user_id)
"""


def _session_events(spark: SparkSession, root: str, gap_s: int, slice_rows: int,
                    cut: str | None = None, task_rows: int | None = None) -> DataFrame:
    b = behavior_log(spark, root).where(F.col("user_id").isNotNull())
    sliced = sliced_once(b, F.col("ts"), ["user_id"], "seq", slice_rows, task_rows)
    return sessions(sliced, keys=["user_id"], time="ts", tiebreak="seq", gap=gap_s, cut=cut)


def user_activity_sessions(spark: SparkSession, root: str, gap_s: int = 5,
                           slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Per-user event-time gap sessions, with event and page-view counts."""
    labelled = _session_events(spark, root, gap_s, slice_rows)
    session = ["user_id", "session_start"]
    per_slice = labelled.groupBy(*session, SLICE).agg(
        F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("behavior") == F.lit("pv"), F.lit(1))).alias("page_views"),
    )
    return gathered(per_slice, session).groupBy(*session).agg(
        F.max("_last").alias("_last"), F.sum("events").alias("events"), F.sum("page_views").alias("page_views"),
    ).select(
        "user_id",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds(F.col("_last") + F.lit(gap_s)).alias("session_end"),
        "events", "page_views",
    )


USER_ACTIVITY_SESSIONS_SQL = """
WITH b AS (SELECT DISTINCT * FROM behavior_log WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) <= 5
                     THEN 0 ELSE 1 END AS brk FROM b),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts, seq) AS sid FROM g)
SELECT user_id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts) + 5) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS page_views
FROM s GROUP BY user_id, sid
"""


def _item_steps(events: DataFrame, session: list[str]) -> DataFrame:
    """Mark the one event at which an item of a session counts as viewed, in the cart or bought."""
    of_item = Window.partitionBy(*session, "item_id")
    at, behavior, known = F.struct("ts", "seq"), F.col("behavior"), F.col("item_id").isNotNull()
    return events.withColumn("_pv", F.min(F.when(behavior == "pv", at)).over(of_item)).withColumns({
        "_cart": F.min(F.when((behavior == "cart") & (at > F.col("_pv")), at)).over(of_item),
        "_buy": F.max(F.when(behavior == "buy", at)).over(of_item),
    }).select(
        "user_id", "session_start", (known & (at == F.col("_pv"))).alias("viewed"),
        (known & (at == F.col("_cart"))).alias("carted"),
        (known & (at == F.col("_buy")) & (at > F.col("_cart"))).alias("bought"))


def session_pageview_funnel(spark: SparkSession, root: str, gap_s: int = 5,
                            slice_rows: int = SLICE_ROWS) -> DataFrame:
    """How many items each session viewed, then put in the cart, then bought.

    Nearly every session lies in one slice, where its events are already together.  Only
    the events of sessions cut by a slice's edge are gathered by item.
    """
    events = _session_events(spark, root, gap_s, slice_rows, "_cut", FUNNEL_TASK_ROWS)
    whole = _item_steps(events.where(~F.col("_cut")), ["user_id", SLICE, "session_start"])
    steps = whole.unionByName(_item_steps(events.where(F.col("_cut")), ["user_id", "session_start"]))
    return steps.groupBy("user_id", "session_start").agg(
        F.count_if("viewed").alias("viewed_items"), F.count_if("carted").alias("carted_items"),
        F.count_if("bought").alias("bought_items"),
    ).select("user_id", F.timestamp_seconds("session_start").alias("session_start"), "viewed_items",
             "carted_items", "bought_items", (F.col("bought_items") > 0).alias("completed"))


SESSION_PAGEVIEW_FUNNEL_SQL = """
WITH b AS (SELECT DISTINCT * FROM behavior_log WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) <= 5
                     THEN 0 ELSE 1 END AS brk FROM b),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts, seq) AS sid FROM g),
v AS (SELECT user_id, sid, item_id, min((ts, seq)) AS k FROM s
      WHERE behavior = 'pv' AND item_id IS NOT NULL GROUP BY ALL),
c AS (SELECT s.user_id, s.sid, s.item_id, min((s.ts, s.seq)) AS k FROM s JOIN v USING (user_id, sid, item_id)
      WHERE behavior = 'cart' AND (s.ts, s.seq) > v.k GROUP BY ALL),
p AS (SELECT DISTINCT s.user_id, s.sid, s.item_id FROM s JOIN c USING (user_id, sid, item_id)
      WHERE behavior = 'buy' AND (s.ts, s.seq) > c.k),
n AS (SELECT user_id, sid, to_timestamp(min(ts)) AS session_start FROM s GROUP BY ALL)
SELECT n.user_id, session_start, count(v.item_id) AS viewed_items, count(c.item_id) AS carted_items,
       count(p.item_id) AS bought_items, count(p.item_id) > 0 AS completed
FROM n LEFT JOIN v USING (user_id, sid) LEFT JOIN c USING (user_id, sid, item_id)
       LEFT JOIN p USING (user_id, sid, item_id)
GROUP BY n.user_id, n.sid, session_start
"""


# --- most viewed items ------------------------------------------------------------

def hot_items_sliding_top(spark: SparkSession, root: str, size_s: int = 3600, slide_s: int = 300,
                          top: int = 10) -> DataFrame:
    """The most viewed items of the past hour, renewed every five minutes.

    Views are counted once per item and slide; each window adds up its slides.
    """
    views = behavior_log(spark, root).where(
        (F.col("behavior") == F.lit("pv")) & F.col("item_id").isNotNull())
    slides = views.select("seq", "item_id", (F.col("ts") - F.pmod("ts", F.lit(slide_s))).alias("_slide")) \
        .distinct().groupBy("_slide", "item_id").agg(F.count(F.lit(1)).alias("_views"))
    starts = F.sequence(F.col("_slide") - F.lit(size_s - slide_s), F.col("_slide"), F.lit(slide_s).cast("long"))
    counted = slides.select(F.explode(starts).alias("_start"), "item_id", "_views").groupBy(
        "_start", "item_id").agg(F.sum("_views").alias("views"))
    place = F.row_number().over(Window.partitionBy("_start").orderBy(F.desc("views"), "item_id"))
    return counted.withColumn("place", place).where(F.col("place") <= F.lit(top)).select(
        F.timestamp_seconds("_start").alias("window_start"), "place", "item_id", "views")


HOT_ITEMS_SLIDING_TOP_SQL = """
WITH v AS (SELECT DISTINCT seq, ts, item_id FROM behavior_log WHERE behavior = 'pv' AND item_id IS NOT NULL),
w AS (SELECT unnest(range(ts - ts % 300 - 3300, ts - ts % 300 + 1, 300)) AS s, item_id FROM v),
c AS (SELECT s, item_id, count(*) AS views FROM w GROUP BY ALL)
SELECT to_timestamp(s) AS window_start,
       row_number() OVER (PARTITION BY s ORDER BY views DESC, item_id)::INT AS place, item_id, views
FROM c QUALIFY place <= 10
"""


# --- window cascade ---------------------------------------------------------------

def window_cascade_counts(spark: SparkSession, root: str, inner_s: int = 1000,
                          outer_s: int = 120) -> DataFrame:
    """Per-user 1000 s counts, each placed in the unkeyed 2-minute window of its stamp.

    A stage-1 result is stamped with its window's last instant (end minus
    1 ms); stage 2 gathers stamps in epoch-aligned tumbling windows.
    """
    b = behavior_log(spark, root).where(F.col("user_id").isNotNull())
    inner = (
        b.select("user_id", (F.col("ts") - F.pmod("ts", F.lit(inner_s))).alias("_is"), "seq")
        .distinct()
        .groupBy("user_id", "_is").agg(F.count(F.lit(1)).alias("events"))
    )
    stamp_ms = (F.col("_is") + F.lit(inner_s)) * F.lit(1000) - F.lit(1)
    outer_ms = stamp_ms - F.pmod(stamp_ms, F.lit(outer_s * 1000))
    return inner.select(
        "user_id",
        F.timestamp_seconds("_is").alias("inner_start"),
        F.timestamp_seconds(F.col("_is") + F.lit(inner_s)).alias("inner_end"),
        "events",
        F.timestamp_millis(outer_ms).alias("outer_start"),
        F.timestamp_millis(outer_ms + F.lit(outer_s * 1000)).alias("outer_end"),
    )


WINDOW_CASCADE_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT * FROM behavior_log WHERE user_id IS NOT NULL),
i AS (SELECT user_id, ts - ts % 1000 AS s, count(*) AS events FROM b GROUP BY 1, 2),
st AS (SELECT *, (s + 1000) * 1000 - 1 AS stamp FROM i)
SELECT user_id, to_timestamp(s) AS inner_start, to_timestamp(s + 1000) AS inner_end, events,
       make_timestamp((stamp - stamp % 120000) * 1000)::TIMESTAMPTZ AS outer_start,
       make_timestamp((stamp - stamp % 120000 + 120000) * 1000)::TIMESTAMPTZ AS outer_end
FROM st
"""


# --- layout -------------------------------------------------------------------------

def user_bucket(user: str, n: int):
    """Bucket in ``[0, n)`` from a 64-bit hash of the user id; nulls share one bucket."""
    return F.pmod(F.xxhash64(F.col(user)), F.lit(n)).cast("int")


def with_user_buckets(spark: SparkSession, root: str, n: int = 16) -> DataFrame:
    return behavior_log(spark, root).withColumn("bucket", user_bucket("user_id", n))


def write_user_buckets(df: DataFrame, path: str) -> None:
    """Write rows into one folder per bucket, one file group per bucket."""
    df.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(path)


def bucket_layout_by_user(spark: SparkSession, root: str, n: int = 16,
                          out: str | None = None) -> DataFrame:
    """Lay the log out in ``n`` user buckets and read the layout back."""
    from eddy.session import fresh_dir
    from eddy.sources.tables import SCHEMAS

    path = out or fresh_dir(spark, "bucket_layout_by_user")
    write_user_buckets(with_user_buckets(spark, root, n), path)
    cols = [f.name for f in SCHEMAS["behavior_log"].fields]
    schema = T.StructType([*SCHEMAS["behavior_log"].fields, T.StructField("bucket", T.IntegerType())])
    return spark.read.schema(schema).parquet(path).select(*cols, "bucket")


# --- iteration ----------------------------------------------------------------------

def coarsen_once(counts: DataFrame) -> DataFrame:
    """One round: merge each pair of adjacent buckets into one twice as wide."""
    return counts.groupBy(
        (F.col("bucket_start") - F.pmod("bucket_start", F.col("width_s") * 2)).alias("bucket_start"),
        (F.col("width_s") * 2).alias("width_s"),
    ).agg(F.sum("pv").alias("pv"))


def iterate_table(spark: SparkSession, root: str, rounds: int = 6, base_s: int = 60,
                  step=coarsen_once) -> DataFrame:
    """Apply a table-to-table ``step`` ``rounds`` times, feeding each output to the next.

    The default step turns per-minute page-view counts into counts of
    ``base_s * 2**rounds``-second buckets, one doubling per round.  Each
    round's result is checkpointed to the shared checkpoint folder so the
    plan does not grow with the number of rounds.
    """
    from eddy.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    pv = behavior_log(spark, root).where(F.col("behavior") == F.lit("pv")).dropDuplicates(["seq"])
    table = pv.groupBy((F.col("ts") - F.pmod("ts", F.lit(base_s))).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("pv")).withColumn("width_s", F.lit(base_s).cast("long"))
    table = table.select("bucket_start", "width_s", "pv")
    for _ in range(rounds):
        table = step(table).select("bucket_start", "width_s", "pv").checkpoint(eager=True)
    return table


ITERATE_TABLE_SQL = """
WITH b AS (SELECT DISTINCT * FROM behavior_log WHERE behavior = 'pv')
SELECT ts - ts % 3840 AS bucket_start, 3840::BIGINT AS width_s, count(*) AS pv
FROM b GROUP BY 1
"""
