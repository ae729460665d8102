"""Language identification by prediction by partial matching.

Each language has a context tree: how often each byte followed the two bytes
before it, the one before it, and any.  A byte's code length is that in the
longest context that knows it; each shorter context costs the probability of an
escape, which is the share of distinct followers in the longer one (method C).
Bytes that a language has never seen cost eight more bits.  The language whose
tree gives a text the shortest code is the answer.

The statistics are frozen after training, so all code lengths are worked out
once, into a table over three bytes, and scoring a text is a lookup per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.words import by_size

UNKNOWN = "und"
LETTER = r"\p{L}"
#: Bytes that have a symbol of their own in the table of code lengths.
MOST_SYMBOLS = 191
#: Bytes scored at once.
BLOCK = 1 << 20


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the two before it as one number, and where each text begins.

    Upper-case A to Z count as lower case; a text begins after two spaces.
    """
    texts = pc.binary_join_element_wise(pa.scalar("  "), texts.cast(pa.string()).fill_null(""), "")
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(data, np.uint8)[: offsets[-1]]
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    grams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    inside = np.ones(len(grams), bool)  # not across the end of a text
    for back in (1, 2):
        inside[offsets[1:-1] - back] = False
    return grams[inside], offsets[:-1] - 2 * np.arange(len(texts))


def count_trigrams(docs: DataFrame) -> DataFrame:
    """How often each trigram occurs in the texts of each language (``lang``, ``gram``, ``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in by_size(batches, "text"):
            for lang in pc.unique(batch["lang"]).to_pylist():
                grams, _ = trigrams(batch["text"].filter(pc.equal(batch["lang"], lang)))
                found, n = np.unique(grams, return_counts=True)
                if lang in totals:
                    before, times = totals[lang]
                    found, of = np.unique(np.concatenate([before, found]), return_inverse=True)
                    n = np.bincount(of, np.concatenate([times, n])).astype(np.int64)
                totals[lang] = found, n
        for lang, (found, n) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(found.astype(np.int32)), pa.array(n)],
                                             ["lang", "gram", "n"])

    counted = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    return counted.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class Model:
    """Code lengths of three-byte strings in each learned language."""

    def __init__(self, langs: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> None:
        """From rows of language, trigram and count."""
        self.langs = sorted(set(langs))
        # Unknown bytes share one symbol with the rarest ones, which bounds the table.
        used = np.bincount(grams & 255, counts, 256)
        known = [byte for byte in np.argsort(-used)[:MOST_SYMBOLS] if used[byte] or byte == 32]
        self.symbol = np.full(256, len(known), np.uint32)
        self.symbol[known] = np.arange(len(known))
        self.size = size = len(known) + 1
        self.bits = np.zeros((size**3, len(self.langs)), np.float32)
        for i, lang in enumerate(self.langs):
            own = langs == lang
            counted = np.zeros((size, size, size))
            g = grams[own]
            np.add.at(counted, (self.symbol[g >> 16], self.symbol[g >> 8 & 255], self.symbol[g & 255]), counts[own])
            self.bits[:, i] = -np.log2(self.chances(counted)).ravel()

    @staticmethod
    def chances(counted: np.ndarray) -> np.ndarray:
        """The probability of the last byte after the first two, by escapes to shorter contexts."""
        chance = np.full(counted.shape[-1], 1 / 256)
        for context in (counted.sum(axis=(0, 1)), counted.sum(axis=0), counted):
            distinct = (context > 0).sum(axis=-1, keepdims=True)
            total = context.sum(axis=-1, keepdims=True) + distinct
            escape = np.where(total > 0, distinct / np.maximum(total, 1), 1.0)
            chance = np.where(context > 0, context / np.maximum(total, 1), escape * chance)
        return chance

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each text takes in each language."""
        grams, starts = trigrams(texts)
        size, out = np.uint32(self.size), np.zeros((len(texts), len(self.langs)))
        ends = np.append(starts[1:], len(grams))
        for begin in range(0, len(grams), BLOCK):
            part = grams[begin : begin + BLOCK]
            at = (self.symbol[part >> 16] * size + self.symbol[part >> 8 & 255]) * size + self.symbol[part & 255]
            first, last = np.searchsorted(ends, begin, "right"), np.searchsorted(starts, begin + len(part), "left")
            filled = np.arange(first, last)[ends[first:last] > starts[first:last]]
            bits = self.bits[at]
            out[filled] += np.add.reduceat(bits, np.maximum(starts[filled] - begin, 0), axis=0, dtype=np.float64)
        return out


def learn(docs: DataFrame) -> Model:
    """Learn every value of ``lang`` from all of its texts; rows without either are ignored.

    What reaches the driver is a count for each distinct trigram of a language,
    whose number has a fixed bound and doesn't follow the corpus.
    """
    counts = count_trigrams(docs).toPandas()
    return Model(counts["lang"].to_numpy(), counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(float))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add the language of each whole ``text`` (``lang_pred``) and its probability (``score``).

    ``score`` compares the learned languages by code length alone.  A text that is
    null or has no letter is ``und`` with score 0, as is any if nothing was learned.
    All columns of ``docs`` stay but for ones with these names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for series in texts:
            batch = pa.RecordBatch.from_arrays([pa.array(series, pa.string())], ["text"])
            bits = np.concatenate([model.code_lengths(part["text"]) for part in by_size(iter([batch]), "text")])
            if not model.langs:
                yield pd.DataFrame({"lang_pred": [UNKNOWN] * len(series), "score": 0.0})
                continue
            best = bits.argmin(axis=1)
            odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            yield pd.DataFrame({"lang_pred": np.array(model.langs, object)[best], "score": 1 / odds})

    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    text = F.col("text").cast("string")
    found = F.coalesce(text.rlike(LETTER), F.lit(False))
    return docs.withColumn("_language", predict(text)).select(
        *columns, F.when(found, F.col("_language.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(found, F.col("_language.score")).otherwise(0.0).alias("score"))
