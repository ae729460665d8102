"""Finds damage in conversations and repairs it with the fewest edits.

A repaired conversation takes turns: perhaps a system row, then user and assistant
in pairs.  Each row can be kept, given another role or deleted, and empty rows can
be inserted.  The cheapest edits are a shortest path through four states (what the
last kept row was), found from the end to the start.

A long conversation is cut into chunks that are worked on at once.  Every chunk but
the last starts from a guessed vector of the four states' costs.  Fix-up passes then
hand each chunk the vector that its successor found, and it runs again, only until
its costs differ from the earlier run by a constant; from there on the earlier run
holds.  This is the rank convergence of dynamic programs.  With all costs known, the
edits are traced from the start, the alphabetically least of equal ones first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.ranks import ranked
from eddy.llm.shared import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: States: nothing yet, after a system row, after a user row, after an assistant row.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a user or assistant row leads to from each state; only one of the two may follow.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Empty rows that complete a conversation which ends in each state.
MISSING = (0, 2, 1, 0)
END = tuple(INSERT * n for n in MISSING)
GUESS = (0, 0, 0, 0)

#: Rows of a chunk at least, and chunks of a conversation at most.
CHUNK_ROWS = 256
MOST_CHUNKS = 64

#: A row's code is one letter: initial of its role (s, u, a, other), then its fault.
SOUND, GONE, CUT_OFF = range(3)
CODES = {chr(97 + 3 * role + fault): (role, fault) for role in range(4) for fault in range(3)}
ROLE_STATES = (SYSTEM, USER, ASSISTANT, -1)
SPACE = " \t\n\x0b\x0c\r"

Costs = tuple[int, ...]


@lru_cache(None)
def before(code: str, after: Costs) -> Costs:
    """Costs to the end before a row, by state, from those after it."""
    role, fault = CODES[code]
    extra = TRUNCATED if fault == CUT_OFF else 0
    costs = []
    for state, follows in enumerate(NEXT):
        cost = DELETE + after[state]
        if fault != GONE:
            kept = ROLE_STATES[role] == follows
            cost = min(cost, extra + after[follows] + (KEEP if kept else REROLE))
            if state == START and ROLE_STATES[role] == SYSTEM:
                cost = min(cost, extra + KEEP + after[SYSTEM])
        costs.append(cost)
    for _ in range(max(MISSING)):  # empty rows may come before this one
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


@lru_cache(None)
def level(costs: Costs) -> tuple[Costs, int]:
    """Costs less their least one, and that one."""
    return tuple(c - min(costs) for c in costs), min(costs)


@lru_cache(None)
def edits(code: str, after: Costs, state: int) -> tuple[str, int]:
    """The alphabetically least of the cheapest edits up to and with a row, and the state behind it."""
    role, fault = CODES[code]
    costs, done = before(code, after), ""
    extra = TRUNCATED if fault == CUT_OFF else 0
    while True:
        follows = NEXT[state]
        if costs[state] == DELETE + after[state]:
            return done + "D", state
        if costs[state] == INSERT + costs[follows]:
            done, state = done + "I", follows
            continue
        if state == START and ROLE_STATES[role] == SYSTEM and costs[state] == extra + KEEP + after[SYSTEM]:
            return done + "K", SYSTEM
        return done + ("K" if ROLE_STATES[role] == follows else "R"), follows


def run_back(codes: str, after: Costs) -> tuple[Costs, int]:
    """Costs before a chunk, level, and what was taken off, from the level costs after it."""
    total = 0
    for code in reversed(codes):
        after, least = level(before(code, after))
        total += least
    return after, total


def fix_up(codes: str, guessed: Costs, found: tuple[Costs, int], after: Costs) -> tuple[Costs, int]:
    """``run_back`` from ``after``, given what it ``found`` from ``guessed``."""
    ahead = 0
    for code in reversed(codes):
        if after == guessed:
            return found[0], found[1] + ahead
        (after, new), (guessed, old) = level(before(code, after)), level(before(code, guessed))
        ahead += new - old
    return after, found[1] + ahead


def trace(codes: str, after: Costs, state: int) -> tuple[str, int]:
    """The edits of a chunk that is entered in ``state``, and the state behind it."""
    vectors = [after]
    for code in reversed(codes[1:]):
        vectors.append(level(before(code, vectors[-1]))[0])
    done = []
    for code, costs in zip(codes, reversed(vectors), strict=True):
        letters, state = edits(code, costs, state)
        done.append(letters)
    return "".join(done), state


VECTOR = "costs array<int>, total long"


def run_back_all(codes: pd.Series, after: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([run_back(c, tuple(a)) for c, a in zip(codes, after, strict=True)], columns=["costs", "total"])


def fix_up_all(codes: pd.Series, after: pd.Series, costs: pd.Series, total: pd.Series, wanted: pd.Series) -> pd.DataFrame:
    runs = zip(codes, after, costs, total, wanted, strict=True)
    return pd.DataFrame([fix_up(c, tuple(a), (tuple(v), t), tuple(w)) for c, a, v, t, w in runs], columns=["costs", "total"])


def trace_all(codes: pd.Series, after: pd.Series) -> pd.Series:
    """What the chunk gives when it is entered in each state."""
    return pd.Series([[dict(zip(("edits", "state"), trace(c, tuple(a), s), strict=True)) for s in range(4)]
                      for c, a in zip(codes, after, strict=True)])


def illegal_pairs(codes: pd.Series) -> pd.Series:
    """Neighbours that no sound conversation has."""
    legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    roles = {code: ROLE_STATES[role] for code, (role, _) in CODES.items()}
    return codes.map(lambda c: sum((roles[a], roles[b]) not in legal for a, b in zip(c, c[1:])))


def id_key(column: str) -> Column:
    """A conversation's id as text that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def key_id(rows: DataFrame) -> Column:
    """The id that a ``key`` stands for, in the type that ``rows`` have."""
    return F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).cast(rows.schema["conv_id"].dataType)


def with_facts(rows: DataFrame) -> DataFrame:
    """Rows with nulls read as a space, a key for the conversation, and what orders rows of one turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    plain = rows.select(id_key("conv_id").alias("key"), "turn", role.alias("role"), text.alias("text"))
    return plain.withColumns({
        "opening": F.substring("text", 1, 64),
        "said": F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))})


ORDER = ["turn", "role", "opening", "said"]
FAULTS = ("blank", "duplicate", "truncated")


def chunks_of(rows: DataFrame, folder: str, least: int) -> DataFrame:
    """Each conversation's rows as codes, in chunks, with the number of each fault."""
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    facts = rows.select("key", *ORDER, last.alias("end"))
    placed = stored(ranked(facts, "key", ORDER, f"{folder}/sorted").drop("opening"), f"{folder}/placed")
    said = placed.where("end != ''").groupBy("key", "said").agg(F.min("rank").alias("rank"))
    blank, repeated = F.col("end") == "", F.col("first").isNull()
    cut_off = ~blank & ~repeated & ~F.col("end").isin(".", "!", "?")
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(blank | repeated, GONE).when(cut_off, CUT_OFF).otherwise(SOUND)
    size = F.greatest(F.lit(least), F.ceil(F.col("group_rows") / MOST_CHUNKS))
    return stored(
        placed.join(said.select("key", "rank", F.lit(True).alias("first")), ["key", "rank"], "left")
        .select("key", "rank", F.char(97 + 3 * role + fault).alias("code"), blank.alias("blank"),
                (~blank & repeated).alias("duplicate"), cut_off.alias("truncated"),
                F.floor(F.col("rank") / size).alias("chunk"), F.floor((F.col("group_rows") - 1) / size).alias("final"))
        .groupBy("key", "chunk", "final").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "code"))), lambda r: r["code"]), "").alias("codes"),
            *(F.count_if(c).alias(c) for c in FAULTS)), f"{folder}/chunks")


def with_costs(chunks: DataFrame, folder: str) -> DataFrame:
    """Add the costs ``after`` each chunk and those it ``found`` before itself."""
    end, guess = (F.array(*map(F.lit, costs)) for costs in (END, GUESS))
    runs = chunks.withColumn("after", F.when(F.col("chunk") == F.col("final"), end).otherwise(guess))
    runs = stored(runs.withColumn("found", F.pandas_udf(run_back_all, VECTOR)("codes", "after")), f"{folder}/runs")
    number = 0
    while True:
        behind = runs.where("chunk > 0").select("key", (F.col("chunk") - 1).alias("chunk"), F.col("found.costs").alias("wanted"))
        handed = runs.join(behind, ["key", "chunk"], "left").withColumn("wanted", F.coalesce("wanted", "after"))
        if handed.where("wanted != after").isEmpty():
            return runs
        number += 1
        again = F.pandas_udf(fix_up_all, VECTOR)("codes", "after", "found.costs", "found.total", "wanted")
        runs = stored(handed.withColumn("found", again).drop("after").withColumnRenamed("wanted", "after")
                      .select(*runs.columns), f"{folder}/runs-{number}")


def assess(rows: DataFrame, folder: str, least: int = CHUNK_ROWS) -> DataFrame:
    """Count each conversation's faults and find its cheapest repair.

    ``rows`` have ``conv_id``, ``turn``, ``role`` and ``text``; nulls in the last two read as
    a space.  Rows are taken by turn, null first, and within a turn by role and text.
    A row is blank, else a duplicate of an earlier one, else truncated (its last
    visible character ends no sentence), or sound.  Returns ``conv_id``, ``gaps`` (turns
    missing between the first and last), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours that don't take turns), ``cost`` and ``audit``: the edits in order, as K(eep),
    R(erole), D(elete) and I(nsert).  Rows without ``conv_id`` are one conversation.  An
    empty table gives no rows.  A chunk has ``least`` rows or more.
    """
    facts = with_facts(rows)
    runs = with_costs(chunks_of(facts, folder, least), folder)
    start = F.struct(F.lit("").alias("edits"), F.lit(START).alias("state"))
    traced = F.pandas_udf(trace_all, "array<struct<edits:string,state:int>>")
    whole = runs.withColumn("traced", traced("codes", "after")).groupBy("key").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "codes", "traced"))).alias("chunks"),
        F.sum("found.total").alias("total"), F.max(F.when(F.col("chunk") == 0, F.col("found.costs")[START])).alias("first"),
        *(F.sum(c).alias(c) for c in FAULTS))

    def enter(done: Column, chunk: Column) -> Column:
        entered = F.get(chunk["traced"], done["state"])
        return F.struct(F.concat(done["edits"], entered["edits"]).alias("edits"), entered["state"].alias("state"))

    missing = F.get(F.array(*map(F.lit, MISSING)), F.col("traced.state"))
    turns = facts.groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return whole.withColumn("traced", F.aggregate("chunks", start, enter)).join(turns, "key").select(
        key_id(rows).alias("conv_id"), "gaps", *FAULTS,
        F.pandas_udf(illegal_pairs, "long")(F.array_join("chunks.codes", "")).alias("illegal"), (F.col("total") + F.col("first")).alias("cost"),
        F.concat("traced.edits", F.repeat(F.lit("I"), missing)).alias("audit"))


def edited(rows: Iterable[tuple[str, str | None, str, str]]) -> Iterator[tuple[str, str, str]]:
    """Key, role and text after the edits; each conversation's audit comes before its rows."""
    for key, group in groupby(rows, itemgetter(0)):
        state = START
        for letter in next(group)[1]:
            if letter == "I":
                state = NEXT[state]
                yield key, ROLES[state], ""
                continue
            _, _, role, text = next(group)
            if letter == "D":
                continue
            state = SYSTEM if letter == "K" and role.startswith("s") else NEXT[state]
            yield key, ROLES[state] if letter == "R" else role, text


def digested(rows: Iterable[tuple[str, str, str]]) -> Iterator[tuple[str, int, str, str, str | None]]:
    """Add each row's place, and to the last of a conversation the digest of all."""
    for key, group in groupby(rows, itemgetter(0)):
        digest, held = hashlib.sha256(), None
        for place, (_, role, text) in enumerate(group):
            if held:
                yield *held, None
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
            held = key, place, role, text
        yield *held, digest.hexdigest()


def in_batches(rows: Iterable[tuple], schema: pa.Schema, column: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about a million characters in ``column``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[column])
        if size > 1_000_000:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held, strict=True), schema.types)), schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held, strict=True), schema.types)), schema=schema)


def repair(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """Apply each conversation's ``audit``, as ``assess`` gave it for the same ``rows``.

    Returns ``conv_id``, ``place`` (from 0), ``role`` and ``text`` of the repaired rows, and on a
    conversation's last row ``sha256``: the digest of all its ``role:text``, joined by
    line feeds.  A conversation that keeps no row has none here.  Rows stream through a
    task in order, so a very long conversation takes time there but no memory.
    """
    lead = audits.select(id_key("conv_id").alias("key"), "audit")
    both = lead.unionByName(with_facts(rows), allowMissingColumns=True)
    ordered = both.repartition("key").sortWithinPartitions("key", F.col("audit").isNull(), *ORDER)
    schema = pa.schema([("key", pa.string()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("sha256", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
        return in_batches(digested(edited(lines)), schema, 3)

    repaired = ordered.select("key", "audit", "role", "text").mapInArrow(apply, "key string, place long, role string, text string, sha256 string")
    return repaired.select(key_id(rows).alias("conv_id"), "place", "role", "text", "sha256")
