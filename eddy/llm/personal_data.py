"""Finds personal data in texts with Spark's own functions.

Regular expressions propose spans.  Checksums then confirm them: Luhn for
payment cards and mod 97 for bank accounts (IBAN).  Each span gets a score from
0 to 1, which words like "phone" shortly before it raise; kinds that are
ambiguous on their own, such as national phone numbers, count only with such a
word.

Patterns are written so that a match is tried once per run of characters, which
keeps very long runs linear: it may start where no such run goes on, or right
where the last match ended (``\\G``).  Words behind an account number can look like
a part of it.  So its pattern takes only the first characters and looks ahead for
the rest; the country's length and the checksum then tell where it ends.

Long texts are searched in blocks, cut only where no pattern can reach across, so the time
grows with the text and not with the square of its matches.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_DIGITS = "[^0-9]"
#: Characters before a span in which its context words are looked for.
CONTEXT = 40
ACCEPTED = 0.5
RAISE = 0.4


class Kind(NamedTuple):
    """A kind of personal data: where to try, what must occur, and how sure a match is."""

    name: str
    pattern: str
    needs: str  # cheap condition without which there is no match
    score: float
    context: str
    taken: int = 0  # characters that a match takes, if the value (group 1) is looked ahead for


def digits(value: Column) -> Column:
    return F.regexp_replace(value, NOT_DIGITS, "")


#: In the order in which spans with equal starts are listed.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", 0.9, "mail|contact"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9])++", "", 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.7, "phone|tel|call|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)(?![A-Za-z0-9]))[A-Z]{2}[0-9]{2}",
         "", 0.8, "iban|account|bank", 4),
    Kind("national_phone", r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-]*[0-9])",
         "", 0.2, "phone|tel|call|mobile|fax"),
)
#: Countries by the length of their account numbers; those of other countries may have any.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH DE GB GE IE ME RS", 23: "AE GI IL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT",
    26: "IS TR", 27: "FR GR IT MC SM", 28: "AL AZ BY CY DO GT HU LB PL", 29: "BR PS QA UA", 30: "JO KW MU", 31: "MT",
}
#: Ends of blocks: behind a character that no pattern has, or a space after a small letter.
CUT = r"(?:(?<=[^A-Za-z0-9._%+@()\x20-])|(?<=[a-z]\x20)|\z)"
#: Up to 2000 characters, or as many as it takes to the next place to cut.
BLOCK = rf"(?s).{{1,2000}}{CUT}|.+?{CUT}"
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"


def characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("."), F.lit(0))


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    doubled = F.transform(characters(F.reverse(number)), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, n: total + n - F.when(n > 9, 9).otherwise(0)) % 10 == 0


def mod_97(account: Column) -> Column:
    """Remainder of an account number with its first four characters last and letters as 10 to 35."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    codes = F.transform(characters(moved), lambda c: F.ascii(c) - F.when(c < "A", 48).otherwise(55))
    return F.aggregate(codes, F.lit(0), lambda rest, n: (rest * F.when(n > 9, 100).otherwise(10) + n) % 97)


def is_account(value: Column) -> Column:
    """Whether an account number has its country's length and the right checksum."""
    length = F.length(F.regexp_replace(value, " ", ""))
    lengths = F.create_map(*(F.lit(x) for n, countries in ACCOUNT_LENGTHS.items() for c in countries.split() for x in (c, n)))
    expected = F.coalesce(lengths[F.substring(value, 1, 2)], length)
    return length.between(15, 34) & (length == expected) & (mod_97(value) == 1)


def account(found: Column) -> Column:
    """The longest account number that ``found`` starts with and that ends with a word; null if there is none."""
    words = F.split(found, " ")
    starts = F.transform(F.sequence(F.size(words), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(words, 1, n), " "))
    return F.get(F.filter(starts, is_account), F.lit(0))


def confirmed(kind: str, value: Column) -> Column:
    """Whether a proposed value holds up; null, after the last match, doesn't."""
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        number = digits(value)
        return F.length(number).between(14, 19) & passes_luhn(number)
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return value.isNotNull()


SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


def spans_of(rank: int, kind: Kind, block: Column) -> Column:
    """Confirmed spans of one kind in a block, from the start of the whole text."""
    text, lead = block["text"], F.length(block["before"])
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(int(kind.taken > 0)))
    # A match's position follows from the texts between matches.
    between = F.split(text, kind.pattern, -1)
    if kind.name == "iban":
        found = F.transform(found, account)
    pairs = F.arrays_zip(between.alias("before"), found.alias("value"))
    none = F.array().cast(f"array<{SPAN}>")
    whole = F.concat(block["before"], text)

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        ahead = start + lead
        context = F.lower(F.substring(whole, F.greatest(ahead - CONTEXT, F.lit(0)) + 1, F.least(ahead, F.lit(CONTEXT))))
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(context.rlike(kind.context), RAISE).otherwise(0.0))
        span = F.struct((block["start"] + start).alias("start"), F.lit(rank).alias("rank"), (block["start"] + end).alias("end"),
                        F.lit(kind.name).alias("kind"), score.alias("score"))
        kept = F.coalesce(confirmed(kind.name, pair["value"]), F.lit(False)) & (score >= ACCEPTED) & (start >= done["free"])
        return F.struct(F.coalesce(start + kind.taken if kind.taken else end, done["at"]).alias("at"),
                        F.when(kept, end).otherwise(done["free"]).alias("free"),
                        F.when(kept, F.concat(done["spans"], F.array(span).cast(f"array<{SPAN}>")))
                        .otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("free"), none.alias("spans"))
    return F.when(F.contains(text, F.lit(kind.needs)) & text.rlike(kind.pattern), F.aggregate(pairs, start, add, lambda done: done["spans"])).otherwise(none)


def in_blocks(text: Column) -> Column:
    """The text as blocks with their ``start``, the characters ``before`` them that may give context, and their ``spans``."""
    kind = "array<struct<start:int,before:string,text:string>>"

    def place(done: Column, block: Column) -> Column:
        return F.struct(
            (done["at"] + F.length(block)).alias("at"), F.right(F.concat(done["before"], block), F.lit(CONTEXT)).alias("before"),
            F.concat(done["blocks"], F.array(F.struct(done["at"].alias("start"), done["before"], block.alias("text"))).cast(kind)).alias("blocks"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(kind).alias("blocks"))
    placed = F.aggregate(F.regexp_extract_all(text, F.lit(BLOCK), F.lit(0)), start, place, lambda done: done["blocks"])
    return F.transform(placed, lambda b: F.struct(
        b["start"].alias("start"), b["text"].alias("text"),
        F.array_sort(F.concat(*(spans_of(rank, k, b) for rank, k in enumerate(KINDS)))).alias("spans")))


def find_personal_data(docs: DataFrame, column: str = "text", into: str = "spans") -> DataFrame:
    """Add the array of all personal data in ``column``, ordered by start and kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``,
    ``rank`` (place of the kind in ``KINDS``) and ``score``.  Spans of one kind
    don't overlap; those of different kinds may.  A null or empty text has none.
    All columns of ``docs`` stay; one named like ``into`` is replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c != into]
    blocks = in_blocks(F.coalesce(F.col(column).cast("string"), F.lit("")))
    return docs.select(*columns, F.flatten(F.transform(blocks, lambda b: b["spans"])).alias(into))


def mask_personal_data(docs: DataFrame, column: str = "text") -> DataFrame:
    """Replace each span of personal data in ``column`` by its kind, like ``[email]``.

    Spans that overlap become one, named for the first.  Texts without any, null
    ones included, stay as they are, as do all other columns.
    """

    def mask(block: Column) -> Column:
        text = block["text"]

        def replace(done: Column, span: Column) -> Column:
            start, end = span["start"] - block["start"], span["end"] - block["start"]
            gap = F.substring(text, done["at"] + 1, start - done["at"])
            return F.struct(
                F.greatest(done["at"], end).alias("at"),
                F.when(start >= done["at"], F.concat(done["text"], gap, F.lit("["), span["kind"], F.lit("]")))
                .otherwise(done["text"]).alias("text"))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
        masked = F.aggregate(block["spans"], start, replace, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
        return F.when(F.size(block["spans"]) > 0, masked).otherwise(text)

    text = F.array_join(F.transform(in_blocks(F.col(f"`{column}`").cast("string")), mask), "")
    return docs.select(*(text.alias(c) if c == column else F.col(f"`{c}`") for c in docs.columns))
