"""Jobs built on callers' own Python functions (see :mod:`eddy.operators.udf`)."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.udf import Aggregate, fold_groups, map_partitions, scalar_with_setup, \
    table_function
from eddy.sources.tables import read_table


# --- whole partitions -----------------------------------------------------------------

LINE_STATS_SCHEMA = "line_id BIGINT, file_name STRING, tokens INT, chars INT, longest STRING"


def _line_stats_fn():
    """Set up once per partition: the compiled token pattern."""
    pattern = re.compile(r"[^ \t\r\n]+")

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        found = pdf["line"].map(pattern.findall)
        return pd.DataFrame({
            "line_id": pdf["line_id"],
            "file_name": pdf["file_name"],
            "tokens": found.map(len).astype("int32"),
            "chars": pdf["line"].str.len().astype("int32"),
            "longest": found.map(lambda ts: max(ts, key=len) if ts else None),
        })

    return fn


def map_partitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-line token statistics computed a whole partition at a time."""
    lines = read_table(spark, root, "text_lines")
    return map_partitions(lines, _line_stats_fn, LINE_STATS_SCHEMA)


# --- per-row function with setup -------------------------------------------------------

def _name_key_fn():
    """Set up once per task: the whitespace pattern and the key normaliser."""
    spaces = re.compile(r"\s+")

    def fn(names: pd.Series) -> pd.Series:
        return names.map(lambda n: None if n is None else spaces.sub(" ", n.strip()).casefold())

    return fn


def user_scalar_function(spark: SparkSession, root: str) -> DataFrame:
    """Staff with a normalised name key (trimmed, single-spaced, case-folded).

    The key function is a caller's per-row function with a one-time setup;
    rows whose key comes out empty are filtered away.
    """
    name_key = scalar_with_setup(_name_key_fn, "string")
    staff = read_table(spark, root, "staff")
    keyed = staff.select("staff_id", "name", name_key(F.col("name")).alias("name_key"))
    return keyed.where(F.length("name_key") > 0)


# --- table function --------------------------------------------------------------------

class SpaceTokens:
    """Yield ``(pos, word)`` for each space-separated token of a line."""

    def eval(self, line: str):
        if line is None:
            return
        parts = line.rstrip(" ").split(" ") if line.strip(" ") else []
        for i, word in enumerate(parts, start=1):
            yield i, word


def user_table_function(spark: SparkSession, root: str,
                        name: str = "space_tokens") -> DataFrame:
    """Prose lines expanded into one row per token by a table function, joined laterally."""
    table_function(spark, name, SpaceTokens, "pos INT, word STRING")
    read_table(spark, root, "text_lines").where(
        F.col("file_name").endswith(".txt")).createOrReplaceTempView("prose_lines")
    return spark.sql(
        f"SELECT l.line_id, t.pos, t.word FROM prose_lines l, LATERAL {name}(l.line) t")


# --- mergeable aggregate ---------------------------------------------------------------

class BuyRate(Aggregate):
    """Events, purchases and the purchase share of a group."""

    def create(self):
        return [0, 0]

    def add(self, acc, rows: pd.DataFrame):
        return [acc[0] + len(rows), acc[1] + int((rows["behavior"] == "buy").sum())]

    def merge(self, a, b):
        return [a[0] + b[0], a[1] + b[1]]

    def result(self, acc) -> dict:
        return {"events": acc[0], "buys": acc[1],
                "buy_rate": (acc[1] / acc[0]) if acc[0] else None}


def user_aggregate_function(spark: SparkSession, root: str) -> DataFrame:
    """Per item category: distinct events, purchases and purchase share, by a caller's aggregate."""
    log = read_table(spark, root, "behavior_log").where(F.col("category_id").isNotNull())
    events = log.dropDuplicates(["seq"]).select("category_id", "behavior")
    return fold_groups(events, ["category_id"], BuyRate(),
                       "events BIGINT, buys BIGINT, buy_rate DOUBLE")


USER_AGGREGATE_FUNCTION_SQL = """
WITH b AS (SELECT DISTINCT * FROM behavior_log WHERE category_id IS NOT NULL)
SELECT category_id, count(*) AS events, count(*) FILTER (WHERE behavior = 'buy') AS buys,
       (count(*) FILTER (WHERE behavior = 'buy'))::DOUBLE / count(*) AS buy_rate
FROM b GROUP BY category_id
"""

USER_TABLE_FUNCTION_SQL = """
WITH l AS (SELECT line_id, regexp_replace(line, ' +$', '') AS s FROM text_lines
           WHERE file_name LIKE '%.txt'),
p AS (SELECT line_id, string_split(s, ' ') AS toks FROM l WHERE s <> ''),
e AS (SELECT line_id, toks, unnest(generate_series(1, len(toks)))::INT AS pos FROM p)
SELECT line_id, pos, toks[pos] AS word FROM e
"""
