"""Turns raw documents into packed training sequences.

Each stage takes the documents that the one before it kept, and all but the last
return documents again.  ``run`` writes every stage's result as Parquet and reads
it back, so a stage is computed once and a lost executor costs no earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import language, packing, personal_data, repeated_passages, simhash
from eddy.llm.shared import stored
from eddy.session import fresh_dir


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` (if there) brought in line with a changed text."""
    length = F.length("text").cast("long")
    return docs.select(*(length.alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in columns))


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language: null texts and those without a letter."""
    found = language.identify(docs, language.learn(docs))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*(F.col(f"`{c}`") for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id, or any if none has one.

    Ids may be null or repeated, so rows are grouped by a number of their own.  It
    is stored with them, since Spark may number them otherwise when it reads again.
    """
    folder = fresh_dir(spark, "without_near_duplicates")
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), f"{folder}/rows")
    found = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), f"{folder}/groups")
    named = found.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; other texts keep their white space."""
    found = repeated_passages.remove_repeated(docs, fresh_dir(spark, "without_repeated_passages"))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return with_text(found.withColumn("text", text), docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return with_text(personal_data.mask_personal_data(docs), docs.columns)


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, fresh_dir(spark, "as_sequences"), tokenizer)


STAGES = [
    ("language", in_a_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("personal data", without_personal_data),
    ("packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
