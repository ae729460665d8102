"""Decoders for broker messages (``topic_messages``) and text-file lines.

Every decoder works on batch and streaming DataFrames alike: it is a
projection with built-in expressions, returning the decoded columns and a
validity flag so callers can route rejects to their own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions import json as J
from eddy.functions.text import INT32_TEXT, int32_or_null, strip_one_cr
from eddy.functions.time import day_label, hour_label

VALID = "_valid"


def topic(messages: DataFrame, name: str) -> DataFrame:
    return messages.where(F.col("topic") == F.lit(name))


def decode_clicks(messages: DataFrame) -> DataFrame:
    """``user_clicks`` JSON payloads: user_id, product_id, click_count, ts, dt, hr.

    Valid: one complete JSON object, ``user_id`` a string, ``ts`` an
    integer, ``product_id`` a string or null.  ``click_count`` is a JSON
    integer or a digit string, otherwise null (the row is kept).
    """
    obj = F.col("_object")
    valid = (
        obj.isNotNull()
        & J.is_string(obj, "user_id")
        & J.is_integer(obj, "ts")
        & J.is_string_or_null(obj, "product_id")
    )
    event_time = F.timestamp_seconds(J.long_field(obj, "ts"))
    parsed = J.with_object(topic(messages, "user_clicks"), "payload", "_object")
    return parsed.select(
        "msg_id", "arrival_ts", "payload",
        J.string_field(obj, "user_id").alias("user_id"),
        J.string_field(obj, "product_id").alias("product_id"),
        J.int_or_digit_string(obj, "click_count").alias("click_count"),
        J.long_field(obj, "ts").alias("ts"),
        day_label(event_time).alias("dt"),
        hour_label(event_time).alias("hr"),
        F.coalesce(valid, F.lit(False)).alias(VALID),
    )


def decode_keyed_clicks(messages: DataFrame) -> DataFrame:
    """``user_clicks_keyed`` JSON payloads keyed by a non-null string ``row_key``."""
    obj = F.col("_object")
    valid = (
        obj.isNotNull()
        & J.is_string(obj, "row_key")
        & J.is_string_or_null(obj, "user_id")
        & J.is_string_or_null(obj, "product_id")
    )
    parsed = J.with_object(topic(messages, "user_clicks_keyed"), "payload", "_object")
    return parsed.select(
        "msg_id", "arrival_ts", "payload",
        J.string_field(obj, "row_key").alias("row_key"),
        J.string_field(obj, "user_id").alias("user_id"),
        J.string_field(obj, "product_id").alias("product_id"),
        J.int_or_digit_string(obj, "click_count").alias("click_count"),
        F.coalesce(valid, F.lit(False)).alias(VALID),
    )


def decode_people(messages: DataFrame) -> DataFrame:
    """``people`` CSV payloads ``user_id,user_name,age``.

    Double-quoted fields may hold commas; quotes are removed; no trimming.
    Valid: exactly three fields, the third empty or a 32-bit integer.  The
    CSV parser reads empty fields as null and ignores extra fields, so the
    field count comes from the commas outside quoted text.
    """
    parsed = F.from_csv(F.col("payload"), "f0 STRING, f1 STRING, f2 STRING",
                        {"sep": ",", "quote": '"', "mode": "PERMISSIVE"})
    unquoted = F.regexp_replace(F.col("payload"), r'"[^"]*"', "")
    fields = F.size(F.split(unquoted, ",", -1))
    age_text = F.coalesce(parsed["f2"], F.lit(""))
    valid = (fields == 3) & ((age_text == F.lit("")) | int32_or_null(age_text).isNotNull())
    return topic(messages, "people").select(
        "msg_id", "arrival_ts", "payload",
        F.coalesce(parsed["f0"], F.lit("")).alias("user_id"),
        F.coalesce(parsed["f1"], F.lit("")).alias("user_name"),
        F.when(age_text != F.lit(""), int32_or_null(age_text)).alias("age"),
        F.coalesce(valid, F.lit(False)).alias(VALID),
    )


def first_two_fields(messages: DataFrame) -> DataFrame:
    """``raw_lines``: the text before the first comma and between the first two."""
    parts = F.split(F.col("payload"), ",", 3)
    return topic(messages, "raw_lines").select(
        "msg_id",
        F.element_at(parts, 1).alias("f0"),
        F.try_element_at(parts, F.lit(2)).alias("f1"),
    )


# --- text-file lines ----------------------------------------------------------------

def files_ending(lines: DataFrame, suffix: str) -> DataFrame:
    return lines.where(F.col("file_name").endswith(suffix))


def decode_csv_words(lines: DataFrame) -> DataFrame:
    """Headerless ``word,count,tag`` lines (one trailing CR removed).

    Valid: exactly three comma-separated fields, the first non-empty, the
    second and third 32-bit base-10 integers without spaces.
    """
    text = strip_one_cr(F.col("line"))
    fields = F.split(text, ",", -1)
    count = int32_or_null(F.element_at(fields, 2), INT32_TEXT)
    tag = int32_or_null(F.element_at(fields, 3), INT32_TEXT)
    valid = (F.size(fields) == 3) & (F.element_at(fields, 1) != F.lit("")) & count.isNotNull() \
        & tag.isNotNull()
    three = F.size(fields) == 3
    return files_ending(lines, ".csv").select(
        "file_name", "line_no", "line",
        F.when(three, F.element_at(fields, 1)).alias("word"),
        F.when(three, count).alias("count"),
        F.when(three, tag).alias("tag"),
        F.coalesce(valid, F.lit(False)).alias(VALID),
    )


def decode_json_words(lines: DataFrame) -> DataFrame:
    """JSON-lines ``{"word", "count"}`` objects; a quoted count is read as its number.

    Valid: one complete object, ``word`` a string, ``count`` a 32-bit JSON
    integer or a string of base-10 digits within 32 bits.
    """
    obj = F.col("_object")
    count = J.int_or_digit_string(obj, "count")
    valid = obj.isNotNull() & J.is_string(obj, "word") & count.isNotNull()
    return J.with_object(lines, "line", "_object").select(
        *lines.columns,
        J.string_field(obj, "word").alias("word"),
        count.alias("count"),
        F.coalesce(valid, F.lit(False)).alias(VALID),
    )
