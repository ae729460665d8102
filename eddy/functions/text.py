"""Text column expressions: tokenizers and labels.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Split on the single space U+0020, dropping empty tokens at the end.

    This is Java's ``String.split(" ")``: inner and leading empty tokens are
    kept as ``''``; tabs and carriage returns stay inside tokens.  A blank
    or all-space line gives an empty array.  ``\\z`` anchors at the true end
    of the text, so a trailing carriage return is not treated as a line end.
    """
    stripped = F.regexp_replace(line, r" +\z", "")
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ")
    )


def trimmed_comma_tokens(text: Column) -> Column:
    """Split on ',', trim spaces off each piece and drop empty pieces."""
    pieces = F.transform(F.split(text, ","), lambda p: F.btrim(p, F.lit(" ")))
    return F.filter(pieces, lambda p: p != F.lit(""))


def upper_words(tokens: Column) -> Column:
    """Upper-case every token (Unicode mapping; uncased scripts unchanged)."""
    return F.transform(tokens, lambda t: F.upper(t))


def pair_label(word: Column, count: Column) -> Column:
    """The text line ``(word,count)``."""
    return F.format_string("(%s,%d)", word, count)


def dash_label(*parts: Column) -> Column:
    """Join label parts with '-', as used for channel-behaviour keys."""
    return F.concat_ws("-", *parts)


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.regexp_replace(line, r"\r\z", "")


# \A and \z, since $ also matches before a final line break.
INT32_TEXT = r"\A[+-]?[0-9]+\z"
DIGITS_TEXT = r"\A[0-9]+\z"


def int32_or_null(text: Column, pattern: str = INT32_TEXT) -> Column:
    """The base-10 32-bit integer written exactly by ``text``, else null.

    Unlike a plain cast, surrounding spaces are not accepted; overflow gives
    null.
    """
    return F.when(text.rlike(pattern), text.try_cast("int"))
