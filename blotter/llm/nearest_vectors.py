"""Exact nearest neighbours of many query vectors by blocks.

Queries and candidates are dealt into groups, and each pair of groups is one
task's work.  Vectors are rounded to 8-bit integers, whose products a matrix
multiplication gives quickly and exactly.  What rounding can change at most is
known for each pair, so most candidates are ruled out; only those that may still
be among the nearest are measured on the original vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_GROUP = 2_000
CANDIDATE_GROUP = 20_000
TILE = 4_096
FOUND = "query_id long, vec_id long, score double"


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    flat = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(table.num_rows, -1)


class _Rounded:
    """Vectors as whole numbers from -127 to 127 times a step each."""

    def __init__(self, vectors: np.ndarray):
        self.step = np.abs(vectors).max(axis=1) / 127
        whole = np.rint(vectors / self.step[:, None])
        # Sums of products of whole numbers this small are exact in float32
        # up to 1,000 dimensions.
        self.whole = whole.astype(np.float32 if vectors.shape[1] <= 1_000 else np.float64)
        self.near = np.sqrt(((whole * self.step[:, None]) ** 2).sum(axis=1))
        self.error = np.sqrt(((vectors - whole * self.step[:, None]) ** 2).sum(axis=1))
        self.norm = np.sqrt((vectors ** 2).sum(axis=1))


def tile_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> list[list[tuple[float, int]]]:
    """For each query its k nearest (distance, id), ties to the smaller id."""
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    q = _Rounded(queries)
    for start in range(0, len(ids), TILE):
        own, held = ids[start:start + TILE], vectors[start:start + TILE]
        c = _Rounded(held)
        product = (q.whole @ c.whole.T) * (q.step[:, None] * c.step)
        slack = q.error[:, None] * c.norm + q.near[:, None] * c.error
        square = q.norm[:, None] ** 2 + c.norm ** 2 - 2 * product
        slack = 2 * slack + 1e-9 * (1 + q.norm[:, None] ** 2 + c.norm ** 2)
        square[query_ids[:, None] == own] = np.inf
        high = square + slack
        bound = np.partition(high, k - 1, axis=1)[:, k - 1] if len(own) > k else np.full(len(query_ids), np.inf)
        worst = np.array([b[-1][0] ** 2 * (1 + 1e-9) if len(b) == k else np.inf for b in best])
        row, col = np.nonzero((square - slack <= np.minimum(bound, worst)[:, None]) & np.isfinite(square))
        for a in range(0, len(row), 1 << 16):
            r, s = row[a:a + (1 << 16)], col[a:a + (1 << 16)]
            distance = np.sqrt(((queries[r] - held[s]) ** 2).sum(axis=1))
            order = np.lexsort((own[s], distance, r))
            r, s, distance = r[order], s[order], distance[order]
            begins = np.flatnonzero(np.append(True, r[1:] != r[:-1]))
            for i, j in zip(begins, [*begins[1:], len(r)]):
                new = zip(distance[i:min(j, i + k)].tolist(), own[s[i:min(j, i + k)]].tolist())
                best[r[i]] = list(islice(heapq.merge(best[r[i]], new), k))
    return best


def nearest_vectors(vectors: DataFrame, is_query: F.Column, k: int = 10) -> DataFrame:
    """The k nearest other rows by Euclidean distance for each query row of
    vectors (vec_id, embedding): query_id, rank from 1, vec_id and score.

    Null or zero vectors and those with null or non-finite components take no
    part, and only vectors of one length are compared.  With fewer than k
    candidates, all are returned; ties go to the smaller vec_id."""
    usable = vectors.where(
        "vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x)"
        " AND abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)")
    usable = usable.select("vec_id", "embedding", F.size("embedding").alias("_size"), is_query.alias("_query"))
    n, asked = usable.agg(F.count("*"), F.count_if("_query")).first()
    candidate_groups, query_groups = -(-n // CANDIDATE_GROUP) or 1, -(-asked // QUERY_GROUP) or 1

    def dealt(rows: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
        """Put each row in its own group, once for every group it meets."""
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(groups)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    keys = ["_size", "_q", "_c"]
    queries = dealt(usable.where("_query"), "_q", query_groups, "_c", candidate_groups)
    candidates = dealt(usable, "_c", candidate_groups, "_q", query_groups)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            ids = left.column("vec_id").to_numpy()
            best = tile_neighbours(ids, _matrix(left, "embedding"), right.column("vec_id").to_numpy(),
                                   _matrix(right, "embedding"), k)
            rows = [(q, i, d) for q, found in zip(ids.tolist(), best) for d, i in found]
        columns = list(zip(*rows)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"])

    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(compare, FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
