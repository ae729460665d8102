"""Quality statistics of texts and decision lists that are learned from them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_distinct long, n_lines long, n_upper long, n_digits long, n_marks long"
#: What the learned rules look at: a statistic, or one as a share of another.
FEATURES = {
    "n_words": ("n_words", None), "word_length": ("word_chars", "n_words"), "symbols": ("n_symbols", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"), "repeat_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct", "n_words"), "upper": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"), "marks": ("n_marks", "n_words"),
}


def repeated_words(words: list[bytes]) -> int:
    """Words in windows of three that occur twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    hit = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(hit)] |= hit
    return int(covered.sum())


def statistics_of(text: str | None) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    codes = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return (len(words), len(text) - int(codes[[ord(c) for c in SPACES]].sum()), int(codes[[ord(c) for c in SYMBOLS]].sum()),
            len(lines) - len(set(lines)), repeated_words(words), len(set(words)), len(lines),
            int(codes[65:91].sum()), int(codes[48:58].sum()), int(codes[[ord(c) for c in "!?.,;:"]].sum()))


def add_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics of each whole ``text``; a null one has no words.

    ``n_words`` (runs of characters but spaces and tab to carriage return),
    ``word_chars`` (their code points), ``n_symbols`` (characters of ``SYMBOLS``),
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in 3-word windows that occur again), ``n_distinct``
    words, ``n_lines`` with a word, and A-Z, digits and punctuation marks.  All
    columns of ``docs`` stay, but for ones with these names.
    """
    names = [field.split()[0] for field in STATISTICS.split(", ")]

    @F.pandas_udf(STATISTICS)
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            yield pd.DataFrame([statistics_of(t) for t in series], columns=names)

    columns = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.withColumn("_statistics", measure(F.col("text").cast("string"))).select(*columns, "_statistics.*")


def feature(name: str) -> Column:
    """A feature of ``FEATURES`` as a column expression."""
    value, of = FEATURES[name]
    return F.col(value).cast("double") if of is None else F.col(value) / F.greatest(F.col(of), F.lit(1))


class Condition(tuple):
    """A threshold on a feature: name, whether it must be at least the threshold, threshold."""

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        name, least, threshold = self
        return (rows[name] >= threshold if least else rows[name] <= threshold).to_numpy()

    def expression(self) -> Column:
        name, least, threshold = self
        return feature(name) >= threshold if least else feature(name) <= threshold


Rule = list[Condition]


def covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    """Which rows meet all conditions."""
    return np.logical_and.reduce([np.ones(len(rows), bool), *(c.holds(rows) for c in rule)])


def grow(rows: pd.DataFrame, bad: np.ndarray, steps: int) -> Rule:
    """Add the condition with the greatest information gain until only bad rows are left."""
    rule: Rule = []
    inside = np.ones(len(rows), bool)
    while bad[inside].any() and not bad[inside].all():
        before, best = np.log2(bad[inside].mean()), (0.0, None)
        for name in FEATURES:
            values = rows[name].to_numpy()
            for threshold in np.unique(np.quantile(values[inside], np.linspace(0, 1, steps))):
                for least in (True, False):
                    now = inside & (values >= threshold if least else values <= threshold)
                    hits = (bad & now).sum()
                    gain = hits * (np.log2(hits / now.sum()) - before) if hits else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition((name, least, float(threshold))))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(rows)
    return rule


def prune(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Drop last conditions as long as that is no worse on rows that the rule wasn't grown from."""

    def worth(rule: Rule) -> float:
        inside = covers(rule, rows)
        hits = (bad & inside).sum()
        return (2 * hits - inside.sum()) / max(1, inside.sum())

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=[])


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, precision: float = 0.9, steps: int = 33, seed: int = 0) -> list[Rule]:
    """Rules for bad rows, in the order in which they were found, by sequential covering.

    Each rule is grown on two thirds of the rows that no earlier rule covers and
    pruned on the rest.  Learning ends with the first rule that is right on less
    than ``precision`` of the rest, or covers under five bad rows of it.
    """
    part = np.random.default_rng(seed).random(len(rows)) < 2 / 3
    left, rules = np.ones(len(rows), bool), []
    while bad[left & part].any():
        rule = prune(grow(rows[left & part], bad[left & part], steps), rows[left & ~part], bad[left & ~part])
        inside = covers(rule, rows) & left
        hits = (inside & bad & ~part).sum()
        if not rule or hits < 5 or hits < precision * (inside & ~part).sum():
            break
        rules.append(rule)
        left &= ~inside
    return rules


def verdict(rules: list[Rule]) -> Column:
    """False where a rule covers a row and true elsewhere, as one ordered conditional."""
    decision = F.when(F.lit(False), False)
    for rule in rules:
        held = F.lit(True)
        for condition in rule:
            held = held & condition.expression()
        decision = decision.when(held, False)
    return decision.otherwise(True)


def learn_from_labels(measured: DataFrame, labels: DataFrame, most: int = 20_000) -> list[Rule]:
    """Learn rules for rows of quality 0 from those with a label.

    Rules are fitted on at most ``most`` labelled rows, spread evenly by a hash of
    ``doc_id``; they then judge every row.  Rows without ``doc_id`` or label are not
    learned from, and a table without labels gives no rule.
    """
    labelled = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    rows = (chosen.join(measured, "doc_id").orderBy("doc_id")
            .select((F.col("quality") == 0).alias("bad"), *(feature(n).alias(n) for n in FEATURES)).toPandas())
    return learn_rules(rows, rows["bad"].to_numpy(bool))
