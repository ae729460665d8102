"""Corpus jobs: each applies one operation to a whole table.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns one DataFrame.  The tokenizers' folder is named
by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import backoff, language, neighbours, packing, personal_data, quality, repeated_passages, sentence_pieces, shards, simhash, warc
from eddy.llm.shared import stored
from eddy.session import fresh_dir

END_OF_DOCUMENT = 2


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards and read every one back by its key."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = fresh_dir(spark, "token_shards")
    shards.write_shards(docs, target, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), END_OF_DOCUMENT)
    return shards.read_documents(spark, target, docs).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and read every record back, chunk by chunk."""
    target = fresh_dir(spark, "page_archives")
    warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return warc.read_archives(spark, target).where("last").select(
        "page_id", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"),
        "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in training sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, fresh_dir(spark, "packed_documents"), tokenizer).drop("ids")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).select("doc_id", "spans")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    kinds = ("email", "ip", "card", "phone")
    basic = F.filter("spans", lambda s: s["rank"] < len(kinds))
    return found.select(
        "doc_id",
        *map(number, kinds),
        F.sha2(joined(basic), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document the passages of 13 words or more that an earlier one has."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = repeated_passages.remove_repeated(docs, fresh_dir(spark, "unrepeated_documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the near-duplicate group of every document by SimHash."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = simhash.near_duplicates(docs, fresh_dir(spark, "near_duplicate_documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from the other two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    model = language.learn(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    found = neighbours.nearest(vectors.where("vec_id % 50 = 0"), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and judge it by fixed limits, then by learned rules."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    measured = stored(quality.add_statistics(docs).drop("text"), fresh_dir(spark, "document_quality"))
    rules = quality.learn_from_labels(measured, spark.read.parquet(f"{folder}/labels.parquet"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality.verdict(rules)).alias("kept"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document as SentencePiece ids and tell whether they decode to its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs, model), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model of six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = backoff.score_texts(docs, ~held_out, fresh_dir(spark, "model_scores"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
