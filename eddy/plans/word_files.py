"""Totals of every word over a folder of text, CSV and JSON-lines files.

Each kind is read in its own format: prose is split into words, while CSV lines
(``word,count,tag``) and JSON lines (``{"word", "count"}``) bring counts.  Counts are added up
per kind before kinds meet, so a common word costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import INT32_TEXT, int32_or_null, space_tokens, strip_one_cr
from eddy.sources.files import matching, scan_csv, scan_text
from eddy.sources.messages import VALID, decode_json_words

KINDS = ("text", "csv", "json")


def text_words(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Each word of prose lines, counting one."""
    return scan_text(spark, paths).select(F.explode(space_tokens(F.col("value"))).alias("word"), F.lit(1).alias("count"))


def csv_words(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Words and counts of CSV lines; ``line`` holds the text of an invalid one."""
    rows = scan_csv(spark, paths, "word STRING, count STRING, tag STRING, line STRING", "line")
    count, tag = (int32_or_null(c, INT32_TEXT) for c in (F.col("count"), strip_one_cr(F.col("tag"))))
    valid = F.col("line").isNull() & F.col("word").isNotNull() & count.isNotNull() & tag.isNotNull()
    fields = F.array_join(F.array("word", "count", "tag"), ",", "")
    return rows.select(F.when(valid, F.col("word")).alias("word"), F.when(valid, count).alias("count"),
                       F.when(~valid, F.coalesce("line", fields)).alias("line"))


def json_words(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Words and counts of JSON lines; ``line`` holds the text of an invalid one."""
    rows = decode_json_words(scan_text(spark, paths).withColumnRenamed("value", "line"))
    valid = F.col(VALID)
    return rows.select(F.when(valid, F.col("word")).alias("word"), F.when(valid, F.col("count")).alias("count"),
                       F.when(~valid, F.col("line")).alias("line"))


def folder_word_totals(spark: SparkSession, folder: str, rejects: str) -> DataFrame:
    """Count every word over the ``.txt``, ``.csv`` and ``.json`` files of a folder.

    A name may also be a folder of part files, as Spark writes them.  Invalid CSV and JSON
    lines go to ``rejects`` as text, in one folder per kind.  Other files are left out.
    """
    counted = []
    for kind, ending, read in zip(KINDS, ("txt", "csv", "json"), (text_words, csv_words, json_words), strict=True):
        paths = matching(spark, f"{folder}/*.{ending}")
        if not paths:
            continue
        words = read(spark, paths)
        if "line" in words.columns:
            words.where("line IS NOT NULL").select("line").write.text(f"{rejects}/{kind}")
            words = words.where("line IS NULL")
        counted.append(words.groupBy("word").agg(F.sum(F.col("count").cast("long")).alias("n")).withColumn("kind", F.lit(kind)))
    if not counted:
        return spark.createDataFrame([], ", ".join(["word STRING", *(f"{k}_count LONG" for k in KINDS), "total LONG"]))
    both = counted[0]
    for more in counted[1:]:
        both = both.union(more)
    return both.groupBy("word").agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(f"{k}_count") for k in KINDS),
        F.sum("n").alias("total"))
