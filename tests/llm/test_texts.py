"""Text operations against brute force on small rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eddy.llm import components, language, personal_data, quality, repeated_passages, simhash

WORD = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, spans string, n_words string, score string"
#: Columns that clash with the operations' own names.
CLASH = ("clash", None, "clash")


def documents(spark, texts):
    return spark.createDataFrame([(i, t, *CLASH) for i, t in texts], DOCS)


def test_personal_data_is_found_where_plain_patterns_find_it(spark):
    # All personal data here is made up for the test.
    texts = ["write to a.b@mail.example.org.or x@y.com_d@e.fg now", "1.2.3.4.5.6.7.8 999.1.1.1 010.0.0.255", None, "",
             "card 4539 1488 0343 6467 and 4539 1488 0343 6468", "é\U0001f600 call +1 (555) 010-2030, or +12",
             "account GB82 WEST 1234 5698 7654 32 but GB83 WEST 1234 5698 7654 32", "phone 555-010-2030", "number 555-010-2030",
             "7" * 5000, "a" * 50000 + "@", "+1 555 010 2030 " * 300]
    found = personal_data.find_personal_data(documents(spark, enumerate(texts)))
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in found.collect()}

    def luhn(number):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(number))) % 10 == 0

    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for i, text in enumerate(texts):
        expected = []
        for kind, pattern in plain.items():
            for m in re.finditer(pattern, text or "") if len(text or "") < 10000 else ():
                digits = re.sub("[^0-9]", "", m[0])
                if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else True,
                        "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                    expected.append((kind, m.start(), m.end()))
        assert sorted(s for s in got[i] if s[0] in plain) == sorted(expected), text
    assert [s[0] for s in got[6]] == ["iban"]
    assert [s[0] for s in got[7]] == ["national_phone"]
    assert got[8] == []


def test_account_numbers_end_where_their_checksum_holds(spark):
    # All account numbers here are made up for the test or printed as examples in the standard.
    accounts = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "PL61109010140000071219812874", "GB82 WEST 1234 5698 7654 32",
                "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "NO93 8601 1117 947"]
    behind = ["", " BIC", " I paid", " USD", " 2024 PAID", " PAYMENT DUE", ", BIC", " BE68 5390 0754 7034"]
    before = ["", "to ", "REF ", "ID10 PAID FROM "]
    texts = [(b, a, e) for a in accounts for e in behind for b in before]
    docs = documents(spark, enumerate("".join(t) for t in texts))
    found = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == "iban"]
             for r in personal_data.find_personal_data(docs).collect()}
    for i, (b, a, e) in enumerate(texts):
        end = len(b + a)
        assert found[i] == [(len(b), end)] + [(end + 1, end + len(e))] * e.startswith(" BE68"), texts[i]
    docs = documents(spark, [(1, "pay ES91 2100 0418 4502 0005 1332 BIC X"), (2, "pay ES92 2100 0418 4502 0005 1332 BIC X")])
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1] == "pay [iban] BIC X"
    assert "[iban]" not in masked[2]


def test_long_texts_are_searched_whole(spark):
    # Made-up addresses and numbers, with and without places to cut between them.
    parts = [("é ", ""), ("Card 4539 1488 0343 6467 ", "card"), ("x" * 3000, ""), (" mail a.b@cd.ef,", "email"), ("CALL +44 2079 460958\n", "phone"),
             ("UPPER CASE ONLY " * 300, ""), ("phone: ", ""), ("555-123-4567 ", "national_phone")]
    text, want = "", []
    for part, kind in parts * 20:
        if kind:
            value = re.search(r"[a-z.]+@[a-z.]+|[+(]?[0-9][0-9 ()-]+[0-9]", part)
            want.append((len(text) + value.start(), len(text) + value.end(), kind))
        text += part
    docs = documents(spark, [(1, text)])
    row = personal_data.find_personal_data(docs, into="found").first()
    assert [(s["start"], s["end"], s["kind"]) for s in row["found"]] == want
    for start, end, kind in reversed(want):
        text = f"{text[:start]}[{kind}]{text[end:]}"
    assert personal_data.mask_personal_data(docs).first()["text"] == text


def test_masking_replaces_spans_only(spark):
    docs = documents(spark, [(1, "to a@b.cd and 4539 1488 0343 6467."), (2, None), (3, "clean  text")])
    rows = {r["doc_id"]: r for r in personal_data.mask_personal_data(docs).collect()}
    assert [rows[i]["text"] for i in (1, 2, 3)] == ["to [email] and [card].", None, "clean  text"]
    assert rows[1]["spans"] == "clash"
    assert list(rows[1].asDict()) == docs.columns


@pytest.mark.parametrize("width", [3, 13])
def test_repeated_windows_lose_exactly_their_words(spark, tmp_path, width):
    rng = random.Random(width)
    passages = [[rng.choice("abcdefgh") for _ in range(rng.randint(1, 40))] for _ in range(12)]
    texts = [(i, " ".join(w for _ in range(5) for w in rng.choice(passages))) for i in range(60)]
    texts += [(100, None), (101, ""), (102, "x \n y"), (103, texts[0][1]), (104, "long " * 20000)]
    docs = documents(spark, rng.sample(texts, len(texts))).repartition(4)
    first = {}
    for i, text in sorted(texts):
        words = re.findall(WORD, text or "")
        for k in range(len(words) - width + 1):
            first.setdefault(tuple(words[k : k + width]), i)
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeated(docs, f"file://{tmp_path}", width).collect()}
    for i, text in texts:
        words = re.findall(WORD, text or "")
        gone = {k + j for k in range(len(words) - width + 1) if first[tuple(words[k : k + width])] < i for j in range(width)}
        assert got[i]["kept_text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))


def test_repeated_windows_of_odd_tables(spark, tmp_path):
    text = " ".join("abcdefghijklmnop")
    docs = documents(spark, [(None, text), (7, text), (7, text)])
    assert {r["n_removed"] for r in repeated_passages.remove_repeated(docs, f"file://{tmp_path}/a").collect()} == {0}
    assert repeated_passages.remove_repeated(docs.limit(0), f"file://{tmp_path}/b").count() == 0


def test_texts_that_share_an_id_lose_only_what_is_repeated(spark, tmp_path):
    first = " ".join(f"a{i}" for i in range(20))
    other = " ".join(f"b{i}" for i in range(20))
    rows = [(1, first), (2, f"{first} {other}"), (2, f"{other} {first}"), (2, other), (None, first), (3, f"x {other} y")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_removed int").repartition(4)
    found = repeated_passages.remove_repeated(docs, f"file://{tmp_path}/shared").select("doc_id", "text", "kept_text").collect()
    kept = {1: {first}, 2: {other}, None: {first}, 3: {"x y"}}
    assert len(found) == len(rows) and all(r["kept_text"] in kept[r["doc_id"]] for r in found)


def test_anchors_find_all_links_between_fingerprints():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 40).astype(np.uint64)
    prints = [int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for c in centres for _ in range(30)]
    prints = np.unique(np.array(prints, np.uint64))
    reached = {int(p): int(p) for p in prints}

    def root(p):
        while reached[p] != p:
            p = reached[p]
        return p

    keys, of = [], []
    for half in (0, 1):
        at, words = simhash.anchors(prints >> np.uint64(32 * half))
        keys.append(words | np.uint64(half << 31))
        of.append(prints[at])
    for a, b in zip(*simhash.links_at_anchors(np.concatenate(keys), np.concatenate(of), 3), strict=True):
        assert (int(a) ^ int(b)).bit_count() <= 3
        reached[max(root(int(a)), root(int(b)))] = min(root(int(a)), root(int(b)))
    for p in prints.tolist():
        assert all(root(p) == root(q) for q in prints.tolist() if (p ^ q).bit_count() <= 3)


def test_near_duplicates_form_groups(spark, tmp_path):
    rng = random.Random(4)
    long = [" ".join(rng.choices([f"w{i}" for i in range(500)], k=400)) for _ in range(5)]
    texts = [(i, t) for i, t in enumerate(long)] + [(i + 10, t.upper() + " end") for i, t in enumerate(long)]
    texts += [(30, None), (31, ""), (32, " \n"), (33, "two words"), (34, "Two  words"), (None, long[0])]
    found = simhash.near_duplicates(documents(spark, texts), f"file://{tmp_path}").collect()
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in found}
    assert len(found) == len(texts)
    expected = {i: simhash.fingerprint(t, 3) for i, t in texts if i is not None}
    assert expected[30] == expected[32] == 0
    for i, own in expected.items():
        group, todo = {i}, [i]
        while todo:
            one = todo.pop()
            new = {j for j, p in expected.items() if (p ^ expected[one]).bit_count() <= 3} - group
            group |= new
            todo += new
        assert got[i] == (own, min(group))


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(8)
    copied, nameless, other, single = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(4))
    rows = [(7, copied), (7, copied), (9, copied), (None, copied), (None, nameless), (None, nameless),
            (9, other), (3, single), (3, other), (None, single)]
    docs = documents(spark, rows).repartition(3)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept.collect()) == sorted(
        [("7", copied), ("None", nameless), ("3", other), ("3", single)])


def test_components_of_paths_and_stars(spark, tmp_path):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7), (159, 200)]
    found = components.connected(spark.createDataFrame(links, "a long, b long"), f"file://{tmp_path}/a").collect()
    assert {r["node"]: r["root"] for r in found} == {i: 0 for i in range(1, 31)} | {i: 100 for i in [*range(101, 160), 200]}
    assert components.connected(spark.createDataFrame([], "a long, b long"), f"file://{tmp_path}/b").count() == 0


def test_statistics_of_odd_texts():
    rng = random.Random(6)
    for text in [None, "", " \n ", "a a a a", "x y $5\n\n\nx y $5", *("".join(rng.choices("ab \n#", k=80)) for _ in range(50))]:
        words = re.findall(WORD, text or "")
        times = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        hit = {k + j for k in range(len(words) - 2) if times[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        assert quality.statistics_of(text)[:5] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit))


def test_learned_rules_judge_unseen_rows(spark):
    rng = random.Random(8)

    def text(bad):  # bad texts repeat few words or are full of symbols
        words = rng.choices([f"w{i}" for i in range(400)], k=120) if rng.random() < 0.5 or not bad else ["spam", "buy"] * 60
        return " ".join(w + "#$" * (bad and words[0] != "spam") for w in words)

    rows = [(i, text(i % 3 == 0), *CLASH) for i in range(900)]
    measured = quality.add_statistics(spark.createDataFrame(rows, DOCS))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(None, 0), (5, None)], "doc_id long, quality int")
    rules = quality.learn_from_labels(measured, labels)
    kept = measured.where("doc_id >= 600").select("doc_id", quality.verdict(rules).alias("kept")).collect()
    assert sum(r["kept"] == (r["doc_id"] % 3 > 0) for r in kept) >= 0.97 * len(kept)
    assert quality.learn_from_labels(measured, labels.limit(0)) == []


def test_languages_are_told_on_unseen_texts(spark):
    rng = random.Random(9)
    parts = {"xx": ["ka", "lo", "mi"], "yy": ["the", "ing", "er"], "zz": ["ét", "ou", "ais"]}

    def text(lang):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))

    rows = [(i, text(lang), lang) for i, lang in enumerate(list(parts) * 30)]
    train = spark.createDataFrame([*rows[:60], (None, None, "xx"), (1, "no language", None)], "doc_id long, text string, lang string")
    tested = [(i, t, *CLASH) for i, t, _ in rows[60:]] + [(900, None, *CLASH), (901, "12 34 !", *CLASH), (902, "", *CLASH)]
    docs = spark.createDataFrame(tested, DOCS)
    got = {r["doc_id"]: r for r in language.identify(docs, language.learn(train)).collect()}
    assert all(got[i]["lang_pred"] == lang and 0.9 < got[i]["score"] <= 1 for i, _, lang in rows[60:])
    assert {got[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}
    nothing = language.learn(train.where(F.lit(False)))
    assert {r["lang_pred"] for r in language.identify(docs, nothing).collect()} == {"und"}


def test_code_lengths_are_those_of_the_context_tree():
    model = language.Model(np.array(["a", "a"]), np.array([0x202061, 0x206162]), np.array([3.0, 1.0]))
    chances = 2.0 ** -model.bits[:, 0].reshape((model.size,) * 3)
    assert (chances.sum(axis=-1) <= 1 + 1e-5).all() and (chances > 0).all()
