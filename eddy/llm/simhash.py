"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint has the majority bits of its shingles' hashes, so
similar texts differ in few bits.  Fingerprints that differ in at most three
are found by anchor points.  Of two such fingerprints, one half differs in at
most one bit.  The anchors are the code words of the Hamming code over 31 bits of
a half: every value is within one bit of an anchor (the covering radius).  A
fingerprint goes to each anchor within two bits, radius plus threshold, of either
half: 32 at most.  The anchor next to one fingerprint therefore also gets the
other, and comparing the fingerprints of each anchor finds every link.

Equal fingerprints are compared once, however many documents have them.  The
comparison at an anchor gives a tree of links for each cluster instead of all
its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.components import connected
from eddy.llm.shared import stored
from eddy.llm.words import by_size

SEED = 42
#: The anchors of one bit per half cover links of at most this many bits.
MOST_BITS = 3
#: Anchors with more fingerprints are compared cluster by cluster.
SMALL = 16


def fingerprint(text: str | None, width: int) -> int:
    """The fingerprint of a text's shingles of ``width`` words, A-Z taken as a-z; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(width, len(words))
    spans = zip((ends - lengths).tolist(), ends[width - 1 :].tolist(), strict=False)
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the 64 bits) of each row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            found = np.array([fingerprint(t.as_py(), width) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``half`` and the code words within two bits of the low 31 bits there."""
    value = half & np.uint64(0x7FFFFFFF)
    # The syndrome is the position (1 to 31) of the one bit that is off, or 0.
    syndrome = np.zeros(len(half), np.uint64)
    for bit in range(5):
        mask = sum(1 << (p - 1) for p in range(1, 32) if p >> bit & 1)
        syndrome |= (np.bitwise_count(value & np.uint64(mask)) & 1).astype(np.uint64) << np.uint64(bit)
    flip = np.array([0, *(1 << (p - 1) for p in range(1, 32))], np.uint64)
    own = np.flatnonzero(syndrome == 0)
    of, words = [own], [value[own]]
    for p in range(32):
        q = syndrome ^ np.uint64(p)
        at = np.flatnonzero(p < q)
        of.append(at)
        words.append(value[at] ^ flip[p] ^ flip[q[at]])
    return np.concatenate(of), np.concatenate(words)


def links_at_anchors(anchor: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of linked fingerprints that join all that are linked at an anchor."""
    order = np.lexsort((prints, anchor))
    anchor, prints = anchor[order], prints[order]
    left, right = [prints[:0]], [prints[:0]]

    def link(a: np.ndarray, b: np.ndarray) -> None:
        left.append(a)
        right.append(b)

    starts = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] + 1))
    sizes = np.diff(starts, append=len(anchor))
    size = np.repeat(sizes, sizes)
    for apart in range(1, SMALL):
        at = np.flatnonzero((anchor[apart:] == anchor[:-apart]) & (size[apart:] <= SMALL))
        at = at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= most_bits]
        link(prints[at], prints[at + apart])
    for start, n in zip(starts[sizes > SMALL], sizes[sizes > SMALL], strict=True):
        # What is reached leaves the rest, so a dense cluster is soon done.
        rest = prints[start : start + n]
        while len(rest) > 1:
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                one = reached.pop()
                near = np.bitwise_count(rest ^ one) <= most_bits
                link(np.full(near.sum(), one), rest[near])
                reached.extend(rest[near])
                rest = rest[~near]
    return np.concatenate(left), np.concatenate(right)


def linked(prints: DataFrame, most_bits: int, groups: int) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) of at most ``most_bits`` bits."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch["fingerprint"].to_numpy().view(np.uint64)
            for number in (0, 1):
                of, words = anchors(held >> np.uint64(32 * number))
                anchor = (words | np.uint64(number << 31)).astype(np.int64)
                group = (anchor * 0x9E3779B1 >> 16) % groups
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group.astype(np.int32)), pa.array(anchor), pa.array(held[of].view(np.int64))],
                    ["group", "anchor", "fingerprint"])

    def compare(table: pa.Table) -> pa.Table:
        a, b = links_at_anchors(table["anchor"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64), most_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = prints.select("fingerprint").mapInArrow(deal, "group int, anchor long, fingerprint long")
    return dealt.groupBy("group").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, folder: str, width: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` of every row of ``docs``.

    Rows are linked if their fingerprints differ in at most ``most_bits`` (up to 3)
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to.  A text
    with fewer than ``width`` words is one shingle.  Null and empty texts have
    fingerprint 0 and are linked like any other.  A null ``doc_id`` never names a
    component.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")
    rows = stored(fingerprints(docs, width), f"{folder}/fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{folder}/distinct")
    # About 100,000 rows a group, 32 for each fingerprint.
    links = linked(prints, most_bits, max(256, prints.count() // 3000))
    roots = connected(links, f"{folder}/components")
    rooted = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), f"{folder}/named")
    names = stored(rooted.join(named, "root").select("fingerprint", "component_id"), f"{folder}/names")
    return rows.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")
