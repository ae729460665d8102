"""Language-model scores, dataset manifests and conversation repair against plain calculations."""

import hashlib
import heapq
import math
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from eddy.llm import backoff, conversations, manifest

TEXTS = [
    (1, "the cat sat on the mat", True), (2, "The cat ate the rat\tand sat", True), (3, None, True), (4, "", False),
    (5, "a dog sat on the new mat", False), (6, "the cat sat on the mat", True), (6, "the cat sat on the mat", True),
    (None, "the rat Été the cat", True), (8, "the " * 40, True), (9, "unseen words only", False),
]


def plain_scores(rows):
    """Every text's score by the definition of the model."""
    texts = [([*(t or "").lower().replace("\t", " ").split(" "), None], k) for _, t, k in rows]
    texts = [([w for w in words if w != ""], k) for words, k in texts]
    words, pairs = Counter(), Counter()
    for text, learn in texts:
        if learn:
            words.update(text)
            pairs.update(zip([None, *text], text))

    def kept(count, all_counts):
        often = Counter(all_counts.values())
        n = [often[r] for r in range(1, 7)]
        if all(n) and 6 * n[5] < n[0]:
            rest = 6 * n[5] / n[0]
            shares = [((r + 1) * n[r] / n[r - 1] / r - rest) / (1 - rest) for r in range(1, 6)]
            if all(0 < s < 1 for s in shares):
                return count * (shares[count - 1] if count <= 5 else 1)
        return count - 0.5 if count <= 5 else count

    total = sum(words.values())
    new = 1 - sum(kept(c, words) for c in words.values()) / total
    after = defaultdict(dict)
    for (a, b), c in pairs.items():
        after[a][b] = c

    def word(w):
        return kept(words[w], words) / total if w in words else new

    def pair(a, b):
        follow = after.get(a)
        if not follow:
            return word(b)
        whole = sum(follow.values()) + (min(follow.values()) > 5)
        if b in follow:
            return kept(follow[b], pairs) / whole
        left = 1 - sum(kept(c, pairs) for c in follow.values()) / whole
        return left * word(b) / (1 - sum(map(word, follow)))

    for a in [*words, "never"]:
        assert sum(pair(a, b) for b in [*words, "never"]) == pytest.approx(1)
    return [sum(math.log10(pair(a, b)) for a, b in zip([None, *text], text)) for text, _ in texts]


@pytest.mark.parametrize("common", [backoff.COMMON, 3])
def test_scores_equal_the_definition(spark, tmp_path, common):
    docs = spark.createDataFrame([(*r, "x") for r in TEXTS], "doc_id long, text string, chosen boolean, learn string").repartition(3)
    found = backoff.score_texts(docs, F.col("chosen"), f"{tmp_path}/scores", common).collect()
    got = sorted((r["doc_id"] or 0, round(r["score"], 6)) for r in found)
    assert got == sorted((d or 0, round(s, 6)) for (d, *_), s in zip(TEXTS, plain_scores(TEXTS), strict=True))
    assert {r["n_tokens"] for r in found if r["doc_id"] in (3, 4)} == {1}


def test_scores_without_rows_or_training_texts(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert backoff.score_texts(docs.limit(0), F.lit(True), f"{tmp_path}/none").count() == 0
    row = backoff.score_texts(docs, F.lit(False), f"{tmp_path}/untrained").first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["score"]) == (3, 0, 0, 0.0)


# --- manifests ------------------------------------------------------------------------

def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


def test_every_row_leads_to_the_root_and_a_changed_one_does_not(spark, tmp_path):
    rows = [(i, None if i % 7 == 0 else "aé"[i % 2] if i < 330 else f"s{i}", None, i, f"Text {i}") for i in range(350)]
    rows += [(5, "é", "en", None, None)] * 20 + [(None, "", "en", 0, "")]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    docs = spark.createDataFrame(rows, schema).withColumns({"tree": F.lit(1), "rank": F.lit(2)})
    found = manifest.prove(docs, f"{tmp_path}/manifest").select(
        "*", manifest.fold(F.col("leaf"), F.col("proof")).alias("folded"),
        manifest.fold(F.lit(sha("other")), F.col("proof")).alias("changed")).collect()
    by_source = defaultdict(list)
    for r in rows:
        by_source[r[1]].append((r[0] is not None, r[0] or 0, sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    root = plain_root([plain_root([leaf for *_, leaf in sorted(by_source[s])]) for s in order])
    assert Counter(r["leaf"] for r in found) == Counter(leaf for leaves in by_source.values() for *_, leaf in leaves)
    assert {r["root"] for r in found} == {r["folded"] for r in found} == {root}
    assert root not in {r["changed"] for r in found}


def test_manifest_of_no_rows_and_of_one(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x")], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.prove(docs.limit(0), f"{tmp_path}/none").count() == 0
    row = manifest.prove(docs, f"{tmp_path}/one").first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []


# --- conversations --------------------------------------------------------------------

def cheapest(rows):
    """Audit and result by trying edits in order of their cost."""
    follows = {"": "user", "s": "user", "u": "assistant", "a": "user"}
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, done = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, done
        if (audit, at, last) in seen:
            continue
        seen.add((audit, at, last))
        heapq.heappush(heap, (cost + 5, audit + "I", at, follows[last][0], (*done, (follows[last], ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last, done))
            if text.strip() and (role, text) not in rows[:at]:
                extra = 0 if text.rstrip()[-1] in ".!?" else 5
                if role == follows[last] or role == "system" and not last:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role[0], (*done, (role, text))))
                heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, follows[last][0], (*done, (follows[last], text))))


@pytest.mark.parametrize("least", [conversations.CHUNK_ROWS, 1, 2])
def test_repairs_are_the_cheapest(spark, tmp_path, least):
    # Made-up chat turns: every order of roles, with blank, repeated and cut-off texts.
    talks = {n: [(r, f"{r} {i}.") for i, r in enumerate(roles)]
             for n, roles in enumerate(product(("system", "user", "assistant", "tool"), repeat=3))}
    talks[100] = [("user", "Hi."), ("user", "Hi."), ("assistant", " \t"), ("assistant", "cut off"), ("user", "So? \n")]
    talks[101] = [("user", f"{i}.") for i in range(15)]
    talks[102] = [("user", "")] * 9
    rows = [(c, t, role, text, "x") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, chunk string").repartition(5)
    audits = conversations.assess(frame, f"{tmp_path}/talks", least)
    repaired = defaultdict(list)
    for r in sorted(conversations.repair(frame, audits).collect(), key=lambda r: (r["conv_id"], r["place"])):
        repaired[r["conv_id"]].append(r)
    found = {r["conv_id"]: r for r in audits.collect()}
    assert found.keys() == talks.keys()
    for c, talk in talks.items():
        cost, audit, done = cheapest(talk)
        assert (found[c]["cost"], found[c]["audit"]) == (cost, audit)
        assert tuple((r["role"], r["text"]) for r in repaired[c]) == done
        if done:
            assert repaired[c][-1]["sha256"] == sha("\n".join(f"{role}:{text}" for role, text in done))
    assert (found[100]["blank"], found[100]["duplicate"], found[100]["truncated"], found[100]["illegal"]) == (1, 1, 1, 2)


def test_null_values_and_no_rows(spark, tmp_path):
    schema = "conv_id long, turn long, role string, text string"
    rows = spark.createDataFrame([(None, None, None, "Yes."), (None, 3, "user", None), (1, 2, "user", "A."), (1, 5, "assistant", "B.")], schema)
    found = {r["conv_id"]: r for r in conversations.assess(rows, f"{tmp_path}/nulls").collect()}
    assert (found[1]["gaps"], found[1]["audit"], found[None]["gaps"], found[None]["blank"]) == (2, "KK", 0, 1)
    assert conversations.assess(rows.limit(0), f"{tmp_path}/none").count() == 0
