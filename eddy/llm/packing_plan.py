"""Plans how pieces of known lengths fill as few sequences as they can.

Pieces of one length are interchangeable, so a plan needs only how many there
are of each: a histogram with no more entries than a sequence has tokens.  Its
size, and that of the plan, doesn't grow with the corpus.

The plan follows the linear grouping scheme for bin packing.  Large pieces,
sorted by length, are cut into groups of equal cardinality and each is rounded
up to the longest of its group.  That leaves few sizes, for which a linear
program finds the best mix of configurations (multisets of sizes that fit a
sequence) by column generation.  The actual pieces then take the places of the
rounded ones.  What is left over, and all small pieces, go by decreasing length
to the sequence with the least room that is enough.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

#: The share of a sequence that large pieces exceed, and the number of their
#: groups.  All are tried and the plan with the fewest sequences holds.
SCHEMES = ((1 / 3, 32), (1 / 3, 128), (1 / 4, 32), (1 / 4, 128))
TOLERANCE = 5e-4


def best_configuration(values: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put in one sequence for the greatest total value."""
    best = np.zeros(capacity + 1)
    chosen = []
    for _ in range(capacity // int(sizes.min())):
        options = np.full((len(sizes), capacity + 1), -np.inf)
        for i, size in enumerate(sizes):
            options[i, size:] = best[: capacity + 1 - size] + values[i]
        pick = options.argmax(axis=0)
        more = options[pick, np.arange(capacity + 1)]
        pick = np.where(more > best + 1e-12, pick, -1)
        chosen.append(pick)
        best = np.maximum(best, more)
    counts, room = np.zeros(len(sizes), np.int64), capacity
    for pick in reversed(chosen):
        if pick[room] >= 0:
            counts[pick[room]] += 1
            room -= sizes[pick[room]]
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how often to use each, rounded down to whole sequences."""
    n = len(sizes)
    columns = np.diag(capacity // sizes).astype(float)
    inverse, costs = np.diag(1 / np.diag(columns)), np.ones(n)
    for _ in range(10 * n):
        worth = costs @ inverse
        if worth.min() < -1e-9:  # fewer of a size would do: a surplus column enters
            entering, cost = np.where(np.arange(n) == worth.argmin(), -1.0, 0.0), 0.0
        else:
            entering, cost = best_configuration(worth, sizes, capacity).astype(float), 1.0
            if entering @ worth <= 1 + TOLERANCE:  # then no mix is better by more than this share
                break
        step, amounts = inverse @ entering, inverse @ demand
        ratios = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        leaving = int(ratios.argmin())
        columns[:, leaving], costs[leaving] = entering, cost
        pivot = inverse[leaving] / step[leaving]
        inverse -= np.outer(step, pivot)
        inverse[leaving] = pivot
    amounts = inverse @ demand
    return [(columns[:, i].astype(np.int64), int(amounts[i] + 1e-6)) for i in range(n)
            if costs[i] and amounts[i] >= 1 - 1e-6]


class Plan:
    """Where the k-th piece of each length goes, as runs of equal placements.

    A run says that pieces of ``length`` from number ``rank`` on go ``each`` to a
    sequence, from sequence ``first`` on, at ``offset`` and behind each other.
    """

    def __init__(self, counts: np.ndarray, large: float, groups: int) -> None:
        """``counts[n]`` is the number of pieces of length n, up to the capacity."""
        self.capacity, self.sequences = len(counts) - 1, 0
        self.left, self.placed = counts.copy(), np.zeros_like(counts)
        self.runs: list[tuple[int, int, int, int, int]] = []
        #: Started sequences by the room that they have left: (first, how many).
        self.free: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.group(large, groups)
        self.fit()

    def put(self, length: int, number: int, first: int, each: int, room: int) -> None:
        self.runs.append((length, int(self.placed[length]), first, each, self.capacity - room))
        self.placed[length] += number
        self.left[length] -= number

    def group(self, share_of_large: float, groups: int) -> None:
        """Place large pieces by configurations of rounded sizes."""
        large = np.arange(self.capacity, int(self.capacity * share_of_large), -1)
        ends = np.cumsum(self.left[large])
        if not len(large) or not ends[-1]:
            return
        bounds = np.unique(np.linspace(0, ends[-1], groups + 1).astype(np.int64))
        # Within a group: how many pieces there are of each length, longest first.
        members = []
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            share = np.minimum(ends, high) - np.maximum(ends - self.left[large], low)
            members.append([[int(large[i]), int(share[i])] for i in np.flatnonzero(share > 0)])
        sizes = np.array([m[0][0] for m in members])
        distinct, of = np.unique(sizes, return_inverse=True)
        pools = [[run for m, o in zip(members, of, strict=True) if o == k for run in m] for k in range(len(distinct))]
        demand = np.array([sum(n for _, n in pool) for pool in pools], float)
        for counts, copies in configurations(distinct, demand, self.capacity):
            parts = [(self.sequences, copies, self.capacity)]
            self.sequences += copies
            for size in np.repeat(np.arange(len(distinct)), counts)[::-1]:
                parts = self.fill(parts, pools[size])
            for first, number, room in parts:
                self.free[room].append((first, number))

    def fill(self, parts: list[tuple[int, int, int]], pool: list[list[int]]) -> list[tuple[int, int, int]]:
        """Add a piece from ``pool`` to each sequence, while there are any."""
        after = []
        for first, number, room in parts:
            while number and pool:
                length, there = pool[0]
                n = min(number, there)
                self.put(length, n, first, 1, room)
                after.append((first, n, room - length))
                first, number = first + n, number - n
                pool[0][1] -= n
                if not pool[0][1]:
                    pool.pop(0)
            if number:
                after.append((first, number, room))
        return after

    def fit(self) -> None:
        """Place all pieces that are left where the least room is enough."""
        for length in range(self.capacity, 0, -1):
            while left := int(self.left[length]):
                room = min((r for r, held in self.free.items() if r >= length and held), default=None)
                if room is None:
                    room, first = self.capacity, self.sequences
                    number = -(-left // (room // length))
                    self.sequences += number
                else:
                    first, number = self.free[room].pop()
                each = room // length
                full, rest = divmod(min(left, number * each), each)
                self.put(length, full * each + rest, first, each, room)
                for start, n, used in ((first, full, each), (first + full, int(rest > 0), rest),
                                       (first + full + (rest > 0), number - full - (rest > 0), 0)):
                    if n:
                        self.free[room - used * length].append((start, n))

    def table(self) -> np.ndarray:
        """The runs as rows, ordered by length and rank."""
        return np.array(sorted(self.runs), np.int64).reshape(-1, 5)


def plan(counts: np.ndarray) -> Plan:
    """The best plan for ``counts[n]`` pieces of each length n."""
    return min((Plan(counts, large, groups) for large, groups in SCHEMES), key=lambda p: p.sequences)
