"""Jobs over the broker topics in ``topic_messages`` (batch replay forms).

Messages are decoded with :mod:`eddy.sources.messages`; the same decoders
run on a streaming read (see :mod:`eddy.streaming.jobs`).  Arrival order is
``(arrival_ts, msg_id)``, and token order within a message is ``pos``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import trimmed_comma_tokens
from eddy.operators.changelog import as_retractions
from eddy.operators.ordered import add_slices, micros_of, neighbor, row_number_in
from eddy.operators.windows import time_windows
from eddy.session import use_utc
from eddy.sources.messages import (
    VALID,
    decode_clicks,
    decode_keyed_clicks,
    decode_people,
    first_two_fields,
    topic,
)
from eddy.sources.tables import read_table

SLICE_ROWS = 1_000_000
TOKEN_ORDER = ["arrival_ts", "msg_id", "pos"]


def messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "topic_messages")


def valid_clicks(spark: SparkSession, root: str) -> DataFrame:
    return decode_clicks(messages(spark, root)).where(F.col(VALID))


def valid_keyed_clicks(spark: SparkSession, root: str) -> DataFrame:
    return decode_keyed_clicks(messages(spark, root)).where(F.col(VALID))


_CLICKS_SQL = """
c AS (SELECT msg_id, arrival_ts, payload FROM topic_messages
      WHERE topic = 'user_clicks' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
        AND json_type(payload, '$.user_id') = 'VARCHAR'
        AND json_type(payload, '$.ts') IN ('BIGINT', 'UBIGINT')
        AND coalesce(json_type(payload, '$.product_id'), 'NULL') IN ('VARCHAR', 'NULL')),
vc AS (SELECT msg_id, arrival_ts, json_extract_string(payload, '$.user_id') AS user_id,
              json_extract_string(payload, '$.product_id') AS product_id,
              CASE WHEN json_type(payload, '$.click_count') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(json_extract(payload, '$.click_count') AS INTEGER)
                   WHEN json_type(payload, '$.click_count') = 'VARCHAR'
                        AND regexp_full_match(json_extract_string(payload, '$.click_count'), '[0-9]+')
                   THEN TRY_CAST(json_extract_string(payload, '$.click_count') AS INTEGER) END
                AS click_count,
              CAST(json_extract(payload, '$.ts') AS BIGINT) AS ts
       FROM c)
"""

_KEYED_SQL = """
k AS (SELECT msg_id, arrival_ts, payload FROM topic_messages
      WHERE topic = 'user_clicks_keyed' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
        AND json_type(payload, '$.row_key') = 'VARCHAR'
        AND coalesce(json_type(payload, '$.user_id'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(payload, '$.product_id'), 'NULL') IN ('VARCHAR', 'NULL')),
vk AS (SELECT msg_id, arrival_ts, json_extract_string(payload, '$.row_key') AS row_key,
              json_extract_string(payload, '$.user_id') AS user_id,
              json_extract_string(payload, '$.product_id') AS product_id,
              CASE WHEN json_type(payload, '$.click_count') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(json_extract(payload, '$.click_count') AS INTEGER)
                   WHEN json_type(payload, '$.click_count') = 'VARCHAR'
                        AND regexp_full_match(json_extract_string(payload, '$.click_count'), '[0-9]+')
                   THEN TRY_CAST(json_extract_string(payload, '$.click_count') AS INTEGER) END
                AS click_count
       FROM k)
"""


def click_rows(spark: SparkSession, root: str) -> DataFrame:
    """The valid click messages with their partition labels (batch form)."""
    return valid_clicks(spark, root).select(
        "msg_id", "user_id", "product_id", "click_count", "dt", "hr")


CLICK_ROWS_SQL = "WITH " + _CLICKS_SQL + """
SELECT msg_id, user_id, product_id, click_count,
       strftime(to_timestamp(ts) AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt,
       strftime(to_timestamp(ts) AT TIME ZONE 'UTC', '%H') AS hr
FROM vc
"""


def hourly_product_totals(clicks: DataFrame) -> DataFrame:
    """Messages and click totals per (dt, hr, product_id) of decoded click rows."""
    return clicks.where(F.col("product_id").isNotNull()).groupBy("dt", "hr", "product_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.col("click_count").cast("long")), F.lit(0).cast("long")).alias("clicks"),
    )


CLICK_HOURLY_PRODUCT_TOTALS_SQL = "WITH " + _CLICKS_SQL + """
SELECT strftime(to_timestamp(ts) AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt,
       strftime(to_timestamp(ts) AT TIME ZONE 'UTC', '%H') AS hr, product_id,
       count(*) AS messages, coalesce(sum(click_count), 0)::BIGINT AS clicks
FROM vc WHERE product_id IS NOT NULL GROUP BY 1, 2, 3
"""


def keyed_click_winners(spark: SparkSession, root: str) -> DataFrame:
    """The last keyed-click message per row_key in arrival order ``(arrival_ts, msg_id)``.

    The batch form of the upsert stores.  ``max_by`` is a partial aggregate,
    so even the hottest row keys reduce to one row per partition before the
    shuffle.
    """
    rank = F.struct("arrival_ts", "msg_id")
    return valid_keyed_clicks(spark, root).groupBy("row_key").agg(
        F.max_by(F.struct("user_id", "product_id", "click_count"), rank).alias("_w")
    ).select("row_key", "_w.user_id", "_w.product_id", "_w.click_count")


KEYED_CLICK_WINNERS_SQL = "WITH " + _KEYED_SQL + """
SELECT row_key, arg_max(user_id, (arrival_ts, msg_id)) AS user_id,
       arg_max(product_id, (arrival_ts, msg_id)) AS product_id,
       arg_max(click_count, (arrival_ts, msg_id)) AS click_count
FROM vk GROUP BY row_key
"""


def raw_lines_first_two_fields(spark: SparkSession, root: str) -> DataFrame:
    """The first two comma-separated fields of every raw-lines message."""
    return first_two_fields(messages(spark, root))


RAW_LINES_FIRST_TWO_FIELDS_SQL = """
SELECT msg_id, split_part(payload, ',', 1) AS f0,
       CASE WHEN contains(payload, ',') THEN split_part(payload, ',', 2) END AS f1
FROM topic_messages WHERE topic = 'raw_lines'
"""


def co_map(left: DataFrame, right: DataFrame, add: int = 10) -> DataFrame:
    """Two inputs into one output: ``add`` to the left counts, the right unchanged."""
    l = left.select("msg_id", F.lit("left").alias("source"), "product_id",
                    (F.col("click_count") + F.lit(add)).cast("int").alias("click_count"))
    r = right.select("msg_id", F.lit("right").alias("source"), "product_id", "click_count")
    return l.unionByName(r)


def co_map_click_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plain and keyed click streams connected into one output."""
    return co_map(valid_clicks(spark, root), valid_keyed_clicks(spark, root))


CO_MAP_CLICK_COUNTS_SQL = "WITH " + _CLICKS_SQL + "," + _KEYED_SQL + """
SELECT msg_id, 'left' AS source, product_id, click_count + 10 AS click_count FROM vc
UNION ALL
SELECT msg_id, 'right', product_id, click_count FROM vk
"""


def people_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid people records as typed rows."""
    return decode_people(messages(spark, root)).where(F.col(VALID)).select(
        "msg_id", "user_id", "user_name", "age")


def people_profile_history(spark: SparkSession, root: str,
                           slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Versions of each user's name and age, each valid until the user's next change."""
    return profile_versions(decode_people(messages(spark, root)).where(F.col(VALID)), slice_rows)


def profile_versions(people: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Versions in decoded people messages; one that repeats the user's last changes nothing."""
    order = ["arrival_ts", "msg_id"]
    people = people.select(*order, "user_id", "user_name", "age")
    sliced = add_slices(people, micros_of("arrival_ts", "timestamp"), slice_rows)
    before = neighbor(sliced, keys=["user_id"], order=order, fields=["user_name", "age"], out="_before")
    changed = before.where(~F.col("_before").eqNullSafe(F.struct("user_name", "age"))).drop("_before")
    after = neighbor(changed, keys=["user_id"], order=order, fields=["arrival_ts"], out="_after",
                     direction="next")
    return after.select("user_id", "msg_id", "user_name", "age", F.col("arrival_ts").alias("valid_from"),
                        F.col("_after.arrival_ts").alias("valid_to"))


# --- running counts over merged token streams -----------------------------------

def _raw_tokens(msgs: DataFrame) -> DataFrame:
    return topic(msgs, "raw_lines").select(
        "msg_id", "arrival_ts",
        F.posexplode(trimmed_comma_tokens(F.col("payload"))).alias("pos", "word"),
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def _running_word_counts(tokens: DataFrame, slice_rows: int, like: DataFrame | None = None) -> DataFrame:
    pos = micros_of("arrival_ts", "timestamp")
    sliced = add_slices(tokens, pos, slice_rows, like=like)
    return row_number_in(sliced, keys=["word"], order=TOKEN_ORDER, out="cnt")


def union_streams_running_counts(spark: SparkSession, root: str, dropped: str = "p_00001",
                                 slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Raw-line words and clicked product ids merged, one word dropped, counted as they come."""
    msgs = messages(spark, root)
    a = _raw_tokens(msgs)
    b = decode_clicks(msgs).where(F.col(VALID) & F.col("product_id").isNotNull()).select(
        "msg_id", "arrival_ts", F.lit(1).alias("pos"), F.col("product_id").alias("word"))
    merged = a.unionByName(b).where(F.col("word") != F.lit(dropped))
    # A click has one word at most, so slices can be cut without decoding any.
    arrivals = a.select("arrival_ts").unionByName(topic(msgs, "user_clicks").select("arrival_ts"))
    return _running_word_counts(merged, slice_rows, arrivals).select("msg_id", "pos", "word", "cnt")


_RAW_TOKENS_SQL = """
rl AS (SELECT msg_id, arrival_ts,
              list_filter(list_transform(string_split(payload, ','), lambda x: trim(x, ' ')),
                          lambda x: x <> '') AS toks
       FROM topic_messages WHERE topic = 'raw_lines'),
rt AS (SELECT msg_id, arrival_ts, unnest(generate_series(1, len(toks)))::INT AS pos, toks FROM rl),
tok AS (SELECT msg_id, arrival_ts, pos, toks[pos] AS word FROM rt)
"""

UNION_STREAMS_RUNNING_COUNTS_SQL = "WITH " + _CLICKS_SQL + "," + _RAW_TOKENS_SQL + """,
m AS (SELECT msg_id, arrival_ts, pos, word FROM tok
      UNION ALL SELECT msg_id, arrival_ts, 1, product_id FROM vc WHERE product_id IS NOT NULL)
SELECT msg_id, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY arrival_ts, msg_id, pos) AS cnt
FROM m WHERE word <> 'p_00001'
"""


def word_count_retract_changelog(spark: SparkSession, root: str,
                                 slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Running word counts as a retract changelog.

    For each token, a word seen before first withdraws its old count
    (``is_add`` false), then the new count is added (``is_add`` true).
    """
    counted = _running_word_counts(_raw_tokens(messages(spark, root)), slice_rows)
    return as_retractions(counted)


WORD_COUNT_RETRACT_CHANGELOG_SQL = "WITH " + _RAW_TOKENS_SQL + """,
n AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY arrival_ts, msg_id, pos) AS cnt FROM tok)
SELECT msg_id, pos, false AS is_add, word, cnt - 1 AS cnt FROM n WHERE cnt > 1
UNION ALL
SELECT msg_id, pos, true, word, cnt FROM n
"""


def word_count_arrival_windows(spark: SparkSession, root: str, size_s: int = 5) -> DataFrame:
    """Word counts per five-second window of the recorded arrival time."""
    tokens = _raw_tokens(messages(spark, root))
    return time_windows(tokens, keys=["word"], time=F.col("arrival_ts"), size_s=size_s,
                        aggs={"count": F.count(F.lit(1))}).select(
        "window_start", "window_end", "word", "count")


WORD_COUNT_ARRIVAL_WINDOWS_SQL = "WITH " + _RAW_TOKENS_SQL + """,
b AS (SELECT *, epoch_us(arrival_ts) - epoch_us(arrival_ts) % 5000000 AS ws FROM tok)
SELECT (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws)) AS window_start,
       (TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(ws + 5000000)) AS window_end,
       word, count(*) AS count
FROM b GROUP BY ws, word
"""


KEYED_CLICK_FAMILIES_SQL = "WITH " + _KEYED_SQL + """
SELECT row_key, {'user_id': arg_max(user_id, (arrival_ts, msg_id)),
                 'product_id': arg_max(product_id, (arrival_ts, msg_id)),
                 'click_count': arg_max(click_count, (arrival_ts, msg_id))} AS cf
FROM vk GROUP BY row_key
"""

CLICK_EVENTS_SQL = "WITH " + _CLICKS_SQL + """
SELECT msg_id, user_id, product_id, click_count, ts FROM vc
"""

CLICK_MESSAGES_SQL = "WITH " + _CLICKS_SQL + """
SELECT msg_id, user_id, product_id, click_count FROM vc
"""
