"""Scores texts with a word bigram model that backs off to single words (Katz).

Good-Turing discounts take some probability from words seen after a history.  The
history's backoff weight spreads it over all other words, in proportion to how often
they occur at all, so that the probabilities after each history add up to exactly one.
Words that the training texts lack share one place.

Counts may exceed any task's memory, so texts and counts meet by request:

1. Each task splits some megabytes of text into words, stores them as numbers in a
   file and asks for the counts of its distinct words.  Words are merged in parts.
2. Each file's distinct pairs go to the part of their first word, with the times that
   training texts have them.  The part adds up pairs and answers every file.
3. Each file's words are scored from the answers.

A pair thus crosses the network once per file and not once per occurrence.  The pairs of
very common first words are spread over all parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.exchange import FILE_BYTES, gathered, joined, load, packed, save, unpacked
from eddy.llm.shared import stored
from eddy.llm.words import Words

#: Bytes of text for each part of the counts.
PART_BYTES = 8 << 20
#: The pairs of a first word that occurs more often are spread over all parts.
COMMON = 4_000_000
#: Larger counts are reliable and not discounted.
DISCOUNTED = 5
#: Stands for the end of a text, before its first word too.
END = b""


def totals(codes: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of ``values`` for each code."""
    return np.rint(np.bincount(codes, values, size)).astype(np.int64)


# --- words ----------------------------------------------------------------------------

def number_words(docs: DataFrame, folder: str, parts: int) -> DataFrame:
    """Store texts as local word numbers; return each file's distinct words and training counts by part."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches):
            texts = pc.ascii_lower(table["text"].combine_chunks().cast(pa.string()).fill_null(""))
            words = Words(texts)
            codes, distinct = words.coded()
            names = [*distinct.to_pylist(), END]
            part = (pd.util.hash_array(np.array(names, object), categorize=False) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            place = np.empty(len(names), np.int32)
            place[order] = np.arange(len(names), dtype=np.int32)
            codes = place[np.insert(codes.astype(np.int64), words.first[1:], len(names) - 1)]
            ends = np.concatenate(([0], np.cumsum(words.counts + 1)))
            learnt = table["learn"].combine_chunks().fill_null(False)
            times = np.bincount(codes[np.repeat(learnt.to_numpy(zero_copy_only=False), np.diff(ends))], minlength=len(names))
            tokens = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(codes))
            file = save(pa.table({"doc_id": table["doc_id"], "learn": learnt, "tokens": tokens}), f"{folder}/texts")
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            held = np.flatnonzero(np.diff(bounds))
            cuts = np.append(bounds[held], len(names)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([file] * len(held)), pa.array(held.astype(np.int32)),
                 pa.ListArray.from_arrays(cuts, pa.array(names, pa.binary()).take(pa.array(order))),
                 pa.ListArray.from_arrays(cuts, pa.array(times))], ["file", "part", "words", "times"])

    return docs.mapInArrow(number, "file string, part int, words array<binary>, times array<long>")


def merge_words(asked: DataFrame, parts: int) -> DataFrame:
    """Answer each file with a number for each of its words and the word's count in all training texts.

    A row without ``file`` has the part's ``seen``: training words, distinct ones, and how many
    of those occur once, twice and so on.
    """

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by("file")
        codes = table["words"].combine_chunks().flatten().dictionary_encode()
        indices = codes.indices.to_numpy()
        total = totals(indices, table["times"].combine_chunks().flatten().to_numpy(), len(codes.dictionary))
        part = table["part"][0].as_py()
        ends = np.cumsum(pc.list_value_length(table["words"]).to_numpy())[:-1]
        answers = [(f, part, packed(i * parts + part), packed(total[i]), None)
                   for f, i in zip(table["file"].to_pylist(), np.split(indices, ends), strict=True)]
        seen = [int(total.sum()), int((total > 0).sum()), *np.bincount(total[total <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:].tolist()]
        return pa.Table.from_pylist(
            [dict(zip(WORD_ANSWER.names, a, strict=True)) for a in [*answers, (None, part, None, None, seen)]], WORD_ANSWER)

    return asked.repartition(parts, "part").groupBy("part").applyInArrow(
        merge, "file string, part int, numbers binary, counts binary, seen array<long>")


WORD_ANSWER = pa.schema([
    ("file", pa.string()), ("part", pa.int32()), ("numbers", pa.binary()), ("counts", pa.binary()), ("seen", pa.list_(pa.int64()))])


# --- pairs ----------------------------------------------------------------------------

class Pairs:
    """The distinct pairs of neighbours in a file, ordered by part and first word."""

    def __init__(self, answers: pa.Table, parts: int, common: int) -> None:
        answers = answers.sort_by("part")
        self.numbers, self.counts = joined(answers["numbers"]), joined(answers["counts"])
        self.texts = load(answers["file"][0].as_py())
        tokens = self.texts["tokens"].combine_chunks()
        self.tokens = tokens.flatten().to_numpy().astype(np.int64)
        self.lengths = pc.list_value_length(tokens).to_numpy()
        # Every text ends with END, so the word before a text's first one is END too.
        before = np.roll(self.tokens, 1)
        self.both = before * len(self.numbers) + self.tokens
        learnt = np.repeat(self.texts["learn"].to_numpy(), self.lengths)
        marked = np.sort(self.both * 2 + learnt)
        pair = marked >> 1
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        self.sorted = pair[first]
        times = np.add.reduceat(marked & 1, first)
        head, word = np.divmod(self.sorted, len(self.numbers))
        spread = np.where(self.counts[head] > common, self.numbers[word], 0)
        mixed = (self.numbers[head] + spread * 31).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        part = ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        self.order = np.argsort(part, kind="stable")
        self.part, self.head, self.word, self.times = (x[self.order] for x in (part, head, word, times))
        #: Where a new first word begins.
        self.heads = np.flatnonzero(np.diff(self.part * len(self.numbers) + self.head, prepend=-1))


def ask_pairs(answers: DataFrame, tasks: int, parts: int, common: int) -> DataFrame:
    """Each file's distinct pairs by part."""

    def ask(table: pa.Table) -> pa.Table:
        pairs, rows = Pairs(table, parts, common), []
        bounds = np.searchsorted(pairs.part, np.arange(parts + 1))
        sizes = np.diff(pairs.heads, append=len(pairs.part))
        for part in np.flatnonzero(np.diff(bounds)):
            inside = slice(bounds[part], bounds[part + 1])
            heads = slice(*np.searchsorted(pairs.heads, bounds[part : part + 2]))
            word, head = pairs.word[inside], pairs.head[pairs.heads[heads]]
            # Common first words are marked by a negative number.
            head = np.where(pairs.counts[head] > common, ~pairs.numbers[head], pairs.numbers[head])
            rows.append((table["file"][0].as_py(), part, *map(packed, (
                head, sizes[heads], pairs.numbers[word], pairs.counts[word], pairs.times[inside]))))
        names = ["file", "part", "heads", "sizes", "words", "counts", "times"]
        return pa.table({n: pa.array(c) for n, c in zip(names, zip(*rows, strict=True), strict=True)}).cast(
            pa.schema([(n, pa.string() if n == "file" else pa.int32() if n == "part" else pa.binary()) for n in names]))

    return answers.repartition(tasks, "file").groupBy("file").applyInArrow(
        ask, "file string, part int, heads binary, sizes binary, words binary, counts binary, times binary")


def classes(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """For each code: how many counts are 1, 2 and so on, and the sum of those too large to discount."""
    small = [np.bincount(codes[counts == r], minlength=size) for r in range(1, DISCOUNTED + 1)]
    large = counts > DISCOUNTED
    return np.stack([*small, totals(codes[large], counts[large], size)], 1)


def merge_pairs(asked: DataFrame, parts: int) -> DataFrame:
    """Answer each file with the count of each of its pairs and with what follows each first word.

    What follows is told by ``classes`` of the pairs' counts and of the second words' own.
    Rows without ``file`` have ``seen``, how many pairs occur once, twice and so on, and what
    follows ``common`` first words in this part.
    """

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by("file")
        heads, firsts = np.unique(joined(table["heads"]), return_inverse=True)
        head = np.repeat(firsts, joined(table["sizes"]))
        words, word = np.unique(joined(table["words"]), return_inverse=True)
        _, one, pair = np.unique(head * len(words) + word, return_index=True, return_inverse=True)
        total = totals(pair, joined(table["times"]), len(one))
        seen = total > 0
        after = np.hstack([classes(head[one[seen]], c, len(heads)) for c in (total[seen], joined(table["counts"])[one[seen]])])
        part, rows, at, at_head = table["part"][0].as_py(), [], 0, 0
        for file, sizes in zip(table["file"].to_pylist(), table["sizes"], strict=True):
            sizes = unpacked(sizes)
            asked_pairs, asked_heads = pair[at : at + sizes.sum()], firsts[at_head : at_head + len(sizes)]
            at, at_head = at + len(asked_pairs), at_head + len(asked_heads)
            rows.append((file, part, packed(total[asked_pairs]), packed(after[asked_heads].T.ravel()), None, None))
        often = np.bincount(total[seen & (total <= DISCOUNTED + 1)], minlength=DISCOUNTED + 2)[1:].tolist()
        common = [{"number": ~int(heads[i]), "after": after[i].tolist()} for i in np.flatnonzero(heads < 0)]
        rows.append((None, part, None, None, often, common))
        return pa.Table.from_pylist([dict(zip(PAIR_ANSWER.names, r, strict=True)) for r in rows], PAIR_ANSWER)

    return asked.repartition(parts, "part").groupBy("part").applyInArrow(
        merge, "file string, part int, times binary, after binary, seen array<long>, common array<struct<number:long,after:array<long>>>")


PAIR_ANSWER = pa.schema([
    ("file", pa.string()), ("part", pa.int32()), ("times", pa.binary()), ("after", pa.binary()), ("seen", pa.list_(pa.int64())),
    ("common", pa.list_(pa.struct([("number", pa.int64()), ("after", pa.list_(pa.int64()))])))])


# --- probabilities --------------------------------------------------------------------

SMALL = np.arange(1, DISCOUNTED + 1)


def discounts(often: list[int]) -> np.ndarray:
    """Share that each small count keeps, from how many things occur once, twice and so on.

    Good-Turing estimates need every such number and falling ones; where they don't
    hold, each count gives up a half.
    """
    n = np.array(often, float)
    if n.all():
        rest = (DISCOUNTED + 1) * n[-1] / n[0]
        kept = ((SMALL + 1) * n[1:] / n[:-1] / SMALL - rest) / (1 - rest) if rest < 1 else np.zeros(1)
        if ((kept > 0) & (kept < 1)).all():
            return kept
    return 1 - 0.5 / SMALL


class Level(NamedTuple):
    """Discounted counts; ``classes`` has the numbers of small counts and the sum of the others."""

    kept: np.ndarray

    def total(self, classes: np.ndarray) -> np.ndarray:
        """What probabilities are a share of; one more than was counted if nothing is discounted."""
        return classes[..., :-1] @ SMALL + classes[..., -1] + (classes[..., :-1].sum(-1) == 0)

    def mass(self, classes: np.ndarray) -> np.ndarray:
        """Sum of the discounted counts."""
        return classes[..., :-1] @ (self.kept * SMALL) + classes[..., -1]

    def of(self, counts: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return counts * np.concatenate(([0], self.kept, [1]))[np.minimum(counts, DISCOUNTED + 1)]


class Model(NamedTuple):
    """What scoring needs besides the answers to a file."""

    tokens: int  # of training texts
    distinct: int
    words: Level
    pairs: Level
    all_words: np.ndarray  # classes
    common: dict[int, np.ndarray]  # what follows common first words

    def word(self, counts: np.ndarray) -> np.ndarray:
        """Probabilities of words; that of a new word is shared by all new ones."""
        total = self.words.total(self.all_words)
        return np.where(counts > 0, self.words.of(counts), total - self.words.mass(self.all_words)) / total

    def pair(self, times: np.ndarray, after: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probabilities of words with ``counts`` after words that ``after`` describes."""
        seen, lower = np.hsplit(after, 2)
        total = self.pairs.total(seen)
        left = (total - self.pairs.mass(seen)) / total / (1 - self.words.mass(lower) / self.words.total(self.all_words))
        return np.where(times > 0, self.pairs.of(times) / total, left * self.word(counts))


def score_files(words: DataFrame, pairs: DataFrame, tasks: int, parts: int, common: int, model: Model,
                kind: str) -> DataFrame:
    """Score each file's texts from the answers to it."""

    def score(words: pa.Table, answers: pa.Table) -> pa.Table:
        asked, answers = Pairs(words, parts, common), answers.sort_by("part")
        after = np.vstack([unpacked(a).reshape(2 * DISCOUNTED + 2, -1).T for a in answers["after"]])
        first = asked.numbers[asked.head[asked.heads]]
        for i in np.flatnonzero(asked.counts[asked.head[asked.heads]] > common):
            after[i] = model.common[int(first[i])]
        each = np.repeat(np.arange(len(first)), np.diff(asked.heads, append=len(asked.head)))
        logs = np.empty(len(asked.order))
        logs[asked.order] = np.log10(model.pair(joined(answers["times"]), after[each], asked.counts[asked.word]))
        counts = asked.counts[asked.tokens]
        starts = np.cumsum(asked.lengths) - asked.lengths
        base = np.log10((asked.counts + 1) / (model.tokens + model.distinct + 1))
        return pa.table({
            "doc_id": asked.texts["doc_id"], "n_tokens": asked.lengths, "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(base[asked.tokens], starts),
            "score": np.add.reduceat(logs[np.searchsorted(asked.sorted, asked.both)], starts)})

    return words.repartition(tasks, "file").groupBy("file").cogroup(pairs.repartition(tasks, "file").groupBy("file")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


def summed(rows: DataFrame, size: int) -> list[int]:
    """Sums of the places of the arrays ``seen``."""
    return [n or 0 for n in rows.agg(*(F.sum(F.col("seen")[i]) for i in range(size))).first()]


def score_texts(docs: DataFrame, learn: Column, folder: str, common: int = COMMON) -> DataFrame:
    """Score every text by a model of those rows for which ``learn`` holds.

    A text's tokens are its words, with A-Z in lower case, and one end.  Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that training texts have), ``train_tokens``, ``score`` (log10 of
    the text's probability) and ``base_score``: the same by single words, each counted once
    more than it occurs.  A null text is empty.  Repeated rows are scored and counted each.
    Without any training text every token is certain to be a new word.  Pairs are
    compared by exact numbers.  ``folder`` takes texts and counts.  The pairs of a first word
    that occurs more than ``common`` times are counted in all parts.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), learn.alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, tasks = size // PART_BYTES + 16, size // FILE_BYTES * 2 + 16
    words = stored(merge_words(stored(number_words(rows, folder, parts), f"{folder}/asked"), parts), f"{folder}/words")
    asked = words.where("file IS NOT NULL")
    pairs = stored(merge_pairs(ask_pairs(asked, tasks, parts, common), parts), f"{folder}/pairs")
    tokens, distinct, *often = summed(words, DISCOUNTED + 3)
    small = np.array(often[:-1])
    after = F.col("c.after")
    spread = pairs.select(F.explode("common").alias("c")).groupBy("c.number").agg(
        F.array(*(F.sum(after[i]) for i in range(2 * DISCOUNTED + 2))).alias("after"))
    model = Model(tokens, distinct, Level(discounts(often)), Level(discounts(summed(pairs, DISCOUNTED + 1))),
                  np.append(small, tokens - small @ SMALL), {r["number"]: np.array(r["after"]) for r in spread.collect()})
    kind = docs.schema["doc_id"].dataType.simpleString()
    return score_files(asked, pairs.where("file IS NOT NULL"), tasks, parts, common, model, kind).withColumn("train_tokens", F.lit(tokens).cast("long"))
