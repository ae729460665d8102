"""Fixed-length event patterns with a time bound, matched per key.

A pattern of ``n`` steps that must finish within a bound ``B`` only ever
involves rows less than ``B`` apart.  The matcher therefore looks at each
row's next (or previous) ``n - 1`` rows through
:func:`eddy.operators.ordered.with_following`, which works on time slices of
at least ``B``: a hot key or a key space of only a few racks is spread over
many tasks, and overlapping matches all come out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.ordered import slice_bounds, with_following


def followed_by(
    df: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    tiebreak: str,
    bound: int,
    steps: int,
    fields: Sequence[str],
    slice_rows: int = 1_000_000,
) -> DataFrame:
    """Each row with its next ``steps`` rows of the same key (``next1`` ...).

    Rows must already be reduced to the events the pattern is about (for
    a "repeated" pattern, other events may come between and are skipped).
    A neighbour may be null when it lies more than ``bound`` away, as such a
    row cannot complete a match that ends within ``bound``.
    """
    return with_following(
        df, keys=keys, order=[time, tiebreak], bound=bound,
        bounds=slice_bounds(df, F.col(time), slice_rows, bound),
        fields=fields, steps=steps, prefix="next", direction="next",
    )


def preceded_by(
    df: DataFrame,
    *,
    keys: Sequence[str],
    time: str,
    tiebreak: str,
    bound: int,
    fields: Sequence[str],
    slice_rows: int = 1_000_000,
) -> DataFrame:
    """Each row with the directly preceding row of its key as ``prev1``."""
    return with_following(
        df, keys=keys, order=[time, tiebreak], bound=bound,
        bounds=slice_bounds(df, F.col(time), slice_rows, bound),
        fields=fields, steps=1, prefix="prev", direction="prev",
    )
