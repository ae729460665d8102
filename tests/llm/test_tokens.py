"""Token files, packing and piece encoding against direct use of the tokenizers."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eddy.llm import packing, sentence_pieces, shards
from eddy.llm.packing_plan import plan

DOCS = "doc_id long, text string, ids string, start string"
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Texts with odd white space, special strings, other scripts and one very long word.
TEXTS = ["plain words here", "  two  spaces\n\n and lines \t", None, "", "   ", "it's <|endoftext|> x  y z\x1c q",
         "你好 café é \U00013000", "ab" * 3000, "one two " * 900, "plain words here"]
ROWS = [(i * 7 - 20, text, "clash", None) for i, text in enumerate(TEXTS)]


def direct(path, text, end):
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4")


def test_shards_give_each_document_back_by_key(spark, tmp_path):
    repeated = [(5, "again", "", ""), (5, "again", "", ""), (None, "no key", "", "")]
    docs = spark.createDataFrame(random.Random(1).sample(ROWS + repeated, len(ROWS) + 3), DOCS)
    folder = f"file://{tmp_path}"
    shards.write_shards(docs, folder, BYTES, 2)
    keys = docs.select("doc_id").union(spark.createDataFrame([(10**12,), (-999,), (6,)], "doc_id long"))
    found = shards.read_documents(spark, folder, keys).orderBy("doc_id", "copy").collect()
    expected, start = [], 0
    for doc_id, text, *_ in sorted((r for r in ROWS + repeated if r[0] is not None), key=lambda r: r[0]):
        ids = direct(BYTES, text, 2)
        expected.append((doc_id, start, ids.tobytes()))
        start += len(ids)
    assert [(r["doc_id"], r["start"], bytes(r["ids"])) for r in found] == expected
    assert [r["copy"] for r in found if r["doc_id"] == 5] == [0, 1]


def test_shards_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    assert shards.write_shards(docs, f"file://{tmp_path}", BYTES, 2).count() == 0
    assert shards.read_documents(spark, f"file://{tmp_path}", docs).count() == 0


def test_perfect_hash_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(3).integers(-(2**62), 2**62, 5000))
    assert sorted(shards.PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))
    index = shards.Index(stored=shards.Index(keys, np.ones(len(keys), int)).stored())
    assert (index.find(keys)[0] == np.arange(len(keys))).all()
    assert not index.find(keys + 1)[1][~np.isin(keys + 1, keys)].any()


def test_packed_pieces_are_the_documents_and_fill_sequences_without_gaps(spark, tmp_path):
    docs = spark.createDataFrame([*ROWS, ROWS[0], (None, "no key", "", "")], DOCS).repartition(3)
    placed = packing.pack(docs, f"file://{tmp_path}", WORDS, capacity=64).collect()
    pieces = []
    for doc_id, text, *_ in [*ROWS, ROWS[0], (None, "no key")]:
        ids = direct(WORDS, text, 0)
        pieces += [(str(doc_id), s // 64, s, ids[s : s + 64].tobytes()) for s in range(0, len(ids), 64)]
    assert sorted((str(r["doc_id"]), r["piece"], r["start"], bytes(r["ids"])) for r in placed) == sorted(pieces)
    assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) for r in placed)
    ends = {}
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64
    assert packing.pack(spark.createDataFrame([], DOCS), f"file://{tmp_path}/none", WORDS).count() == 0


def test_packing_does_not_shuffle_token_ids(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame(ROWS, DOCS).repartition(3)
    placed = packing.pack(docs, f"file://{tmp_path}/few", WORDS, capacity=64)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)  # as for a table that Spark finds too large
    try:
        assert "SortMergeJoin" not in placed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    # Where there are too many tasks to tell each of them about all others, the places are the same.
    monkeypatch.setattr(packing, "BROADCAST_ROWS", 0)
    shuffled = packing.pack(docs, f"file://{tmp_path}/many", WORDS, capacity=64)
    assert sorted(map(str, placed.collect())) == sorted(map(str, shuffled.collect()))


@pytest.mark.parametrize(("number", "capacity"), [(0, 8), (1, 8), (400, 50), (3000, 512)])
def test_plans_place_all_pieces_in_few_sequences(number, capacity):
    lengths = np.random.default_rng(number).integers(1, capacity + 1, number)
    counts = np.bincount(lengths, minlength=capacity + 1)
    made = plan(counts)
    assert (made.placed == counts).all()
    assert -(-lengths.sum() // capacity) <= made.sequences
    # Best-fit decreasing alone stays within 11/9 of the best; this must be well below.
    best_possible = max(-(-lengths.sum() // capacity), (lengths > capacity / 2).sum())
    assert made.sequences <= 1.05 * best_possible + 1


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(5)
    made_up = ["".join(rng.choices("theinrs -.\n", k=400)) for _ in range(20)]
    # Some pieces hold a mark and the carriage return behind it.
    made_up += ["Dear all,\r\nhello.\r\n", "é;\r\n{\r\n  x();\r\n}\r\n\r\n",
                *("".join(rng.choices("then ,.;:(){}\"'*/\r\n", k=400)) for _ in range(20))]
    docs = spark.createDataFrame([*ROWS, *((i, t, "", "") for i, t in enumerate([*made_up, "▁ a", "aaaa" * 200]))], DOCS)
    model = SentencePieceProcessor(model_file=PIECES)
    coded = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs, PIECES), PIECES)
    for row in coded.collect():
        assert row["ids"] == model.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").replace("▁", " ")


def test_new_words_of_known_parts_are_not_searched_again():
    encoder = sentence_pieces.PieceEncoder(PIECES)
    # No piece holds "zq", "qh" or "qo".
    encoder.encode(pa.array(["thezqhe", "manzqon"]))
    parts = set(encoder.known)
    encoder.encode(pa.array(["thezqon", "manzqhe"]))
    assert parts == set(encoder.known) == {" thez", " manz", "q", "he", "on"}


def test_pieces_of_a_null_column_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, None, "", "")], DOCS)
    assert sentence_pieces.encode_pieces(docs, PIECES).select(F.size("ids")).first()[0] == 0
    assert sentence_pieces.encode_pieces(docs.limit(0), PIECES).count() == 0
