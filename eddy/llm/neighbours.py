"""Nearest neighbours by cosine, as a block matrix join.

Queries and candidates are cut into blocks, and each task multiplies one block
of either: a tile.  The product is taken on vectors rounded to 8-bit integers.
Rounding errors are known exactly per vector, so each product comes with a bound
on how far it may be off.  Only pairs that the bound leaves a chance are computed
again from the original vectors in double precision.  Each tile keeps a heap of
the nearest per query, and the heaps of a query's tiles are merged.  The result
is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors of a block: what a task holds, and how often each side is sent.
BLOCK = 8192
#: Pairs computed again at once.
PAIRS = 1 << 16


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors in steps of 1/127 of their largest component, the steps, and the norms of the errors.

    Products of such integers are exact in single precision up to about 1,000
    components, where fast matrix routines exist.
    """
    step = np.abs(vectors).max(axis=1) / 127
    rounded = np.rint(vectors / step[:, None]).astype(np.int8)
    error = np.linalg.norm(vectors - rounded * step[:, None], axis=1)
    return rounded.astype(np.float32), step, error


def tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
         k: int) -> list[tuple[int, int, float]]:
    """The k nearest of ``vectors`` to each query, but for the one with its own id."""
    query_norms, norms = (np.sqrt((v * v).sum(axis=1)) for v in (queries, vectors))
    a, step_a, error_a = quantised(queries / query_norms[:, None])
    b, step_b, error_b = quantised(vectors / norms[:, None])
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    rows = max(1, (1 << 22) // len(ids))
    for top in range(0, len(query_ids), rows):
        part = slice(top, top + rows)
        rough = (a[part] @ b.T) * step_a[part, None] * step_b
        # |xy - x'y'| <= |x - x'| |y| + |x'| |y - y'|, with |y| = 1 and |x'| <= 1 + |x - x'|
        slack = error_a[part, None] + (1 + error_a[part, None]) * error_b + 1e-5
        rough[query_ids[part, None] == ids] = -np.inf
        n = min(k, len(ids))
        sure = np.partition(rough - slack, len(ids) - n, axis=1)[:, len(ids) - n]
        at, of = np.nonzero((rough + slack >= sure[:, None]) & (rough > -np.inf))
        for first in range(0, len(at), PAIRS):
            q, c = at[first : first + PAIRS] + top, of[first : first + PAIRS]
            scores = (queries[q] * vectors[c]).sum(axis=1) / (query_norms[q] * norms[c])
            order = np.lexsort((ids[c], -scores, q))
            q, c, scores = q[order], c[order], scores[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            for i, score, other in zip(q[best].tolist(), scores[best].tolist(), ids[c[best]].tolist(), strict=True):
                held = heaps[i]
                (heapq.heappush if len(held) < k else heapq.heappushpop)(held, (score, -other))
    return [(int(query_ids[i]), -other, score) for i, held in enumerate(heaps) for score, other in held]


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block, in double precision."""
    ids = table["id"].to_numpy()
    flat = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return ids, flat.reshape(len(ids), -1) if len(ids) else flat.reshape(0, 1)


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``k`` candidates with the largest cosine to each query.

    Both tables have an id and a vector as their first two columns.  Gives
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``, nearest first and
    smaller ids first among equals; fewer rows if there are fewer candidates.  A
    query's own id is no candidate.  Rows with a null id, and vectors that are null,
    empty or zero or that hold null or non-finite components, take no part; nor do
    candidates of another length than the query.  Of rows that share an id, each
    counts on its own as a candidate, and the first as a query.
    """

    def usable(frame: DataFrame) -> DataFrame:
        key, vector = (F.col(f"`{c}`") for c in frame.columns[:2])
        rows = frame.select(key.cast("long").alias("id"), vector.cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn(
            "length", F.size("vector"))

    asked, given = usable(queries).dropDuplicates(["id"]), usable(candidates)
    n_asked, n_given = asked.count(), given.count()
    tasks = queries.sparkSession.sparkContext.defaultParallelism
    across = max(1, -(-n_asked // block))
    # Whole blocks, or smaller ones if that would leave cores without work.
    down = max(1, -(-n_given // block), min(4 * tasks, n_given // 512))

    def dealt(frame: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Rows in their own block, once for each block of the other side."""
        return frame.select("id", "vector", "length", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            found = tile(*matrix(left), *matrix(right), k)
        query, other, score = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "id": pa.array(other, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    def merge(table: pa.Table) -> pa.Table:
        rows = zip(table["score"].to_pylist(), table["id"].to_pylist(), strict=True)
        best = heapq.nsmallest(k, ((-score, other) for score, other in rows))
        return pa.table({"query_id": table["query_id"][: len(best)], "rank": pa.array(range(1, len(best) + 1), pa.int32()),
                         "id": pa.array([other for _, other in best], pa.int64()),
                         "score": pa.array([-score for score, _ in best], pa.float64())})

    cell = ["across", "down", "length"]
    tiles = dealt(asked, "across", across, "down", down).groupBy(*cell).cogroup(
        dealt(given, "down", down, "across", across).groupBy(*cell)).applyInArrow(compare, "query_id long, id long, score double")
    return tiles.groupBy("query_id").applyInArrow(merge, "query_id long, rank int, id long, score double")
