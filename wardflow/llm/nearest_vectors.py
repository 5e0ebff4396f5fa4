"""Exact nearest neighbours of a set of query vectors, by a block matrix join.

Queries and candidates are dealt into groups of bounded size, and every group of queries
meets every group of candidates in one task. There, vectors are rounded to 8-bit numbers
and multiplied tile by tile. A rounded distance and a bound of its rounding error show
which pairs cannot be among a query's nearest; the others are computed again from the
original vectors in double precision and kept in one bounded heap per query. The groups'
heaps are merged by a ranking that Spark cuts off early.

Vectors that are null, zero, or hold null or non-finite components take no part, nor do
rows without an id. Vectors of different length are never compared. Of several rows with
one id, the vector that comes first in order counts.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.exact_duplicates import named

# Vectors in a group at most, and components in all of them: two groups lie in a task's memory.
GROUP, GROUP_COMPONENTS = 8192, 1 << 22
TILE_QUERIES, TILE_CANDIDATES = 512, 2048
RESULT = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})
LEVELS = 127


class Rounded:
    """Vectors in 8-bit multiples of a step of their own, with the lengths of the vectors and of what rounding left."""

    def __init__(self, vectors: np.ndarray):
        self.step = np.abs(vectors).max(axis=1) / LEVELS
        self.levels = np.rint(vectors / self.step[:, None]).astype(np.int8)
        rest = vectors - self.levels * self.step[:, None]
        self.length = np.sqrt((vectors**2).sum(axis=1))
        self.rest = np.sqrt((rest**2).sum(axis=1))

    def distances(self, rows: slice, other: Rounded, columns: slice) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible squared distance of each pair of a tile."""
        # Products of 8-bit numbers are whole numbers that single precision holds up to 1,040 components.
        kind = np.float32 if self.levels.shape[1] <= 1040 else np.float64
        product = self.levels[rows].astype(kind) @ other.levels[columns].astype(kind).T
        inner = product * self.step[rows, None] * other.step[columns]
        a, b, rest_a, rest_b = self.length[rows, None], other.length[columns], self.rest[rows, None], other.rest[columns]
        # What the rounded inner product can miss, and the rounding of these sums themselves.
        error = 2 * (rest_a * b + (a + rest_a) * rest_b) + 1e-9 * (a + b) ** 2
        middle = a**2 + b**2 - 2 * inner
        return middle - error, middle + error


def nearest_in_group(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[list[tuple[float, int]]]:
    """For each query, its k nearest vectors but those of its own id, as a heap of negated distance and id."""
    near: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    a, b = Rounded(queries), Rounded(vectors)
    for start in range(0, len(queries), TILE_QUERIES):
        rows = slice(start, start + TILE_QUERIES)
        limit = np.full(len(query_ids[rows]), np.inf)
        for at in range(0, len(vectors), TILE_CANDIDATES):
            columns = slice(at, at + TILE_CANDIDATES)
            least, greatest = a.distances(rows, b, columns)
            least[query_ids[rows, None] == ids[columns]] = np.inf
            if greatest.shape[1] > k:
                # One of k + 1 may be the query itself; the others are no further away than this.
                limit = np.minimum(limit, np.partition(greatest, k, axis=1)[:, k])
            row, column = np.nonzero((least <= limit[:, None]) & (least < np.inf))
            apart = np.sqrt(((queries[start + row] - vectors[at + column]) ** 2).sum(axis=1))
            for q, distance, other in zip((start + row).tolist(), apart.tolist(), ids[at + column].tolist()):
                entry, heap = (-distance, -other), near[q]
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)
            full = [(heap[0][0] ** 2 if len(heap) == k else np.inf) for heap in near[rows]]
            # A little more than the distance, as its square is rounded.
            limit = np.minimum(limit, np.array(full) * (1 + 1e-12))
    return near


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a group, each id once and, of equal vectors, in order of ids."""
    ids = table.column("id").to_numpy()
    values = table.column("vector").combine_chunks()
    vectors = values.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.append(True, ids[order][1:] != ids[order][:-1])]
        ids, vectors = ids[order], vectors[order]
    return ids, vectors


def _fewest(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Without what cannot be chosen: of equal vectors, only the k + 1 smallest ids can be among a query's nearest."""
    rows = np.ascontiguousarray(vectors + 0.0).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    _, same = np.unique(rows, return_inverse=True)
    order = np.lexsort((ids, same))
    first = np.flatnonzero(np.append(True, np.diff(same[order]) > 0))
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    kept = order[place <= k]
    return ids[kept], vectors[kept]


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group: int = GROUP,
) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the k nearest other rows of every row that `is_query` marks.

    Equal distances are ordered by id. A query has fewer rows if there are fewer candidates.
    """
    finite = F.forall("vector", lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)))
    usable = F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0)
    rows = vectors.select(
        named(id_column).cast("long").alias("id"), named(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks")
    ).where(usable)
    n, asking, longest = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector"))).first()
    group = max(1, min(group, GROUP_COMPONENTS // (longest or 1)))
    parts, query_parts = max(1, math.ceil(n / group)), max(1, math.ceil(asking / group))

    # Each row goes to one group of candidates, once for every group of queries, and the other way round.
    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        by_id = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(own)
        each = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return rows.select("id", "vector", F.size("vector").alias("width"), by_id, each)

    candidates = dealt(rows, "part", parts, "query_part", query_parts)
    queries = dealt(rows.where("asks"), "query_part", query_parts, "part", parts)
    keys = ["width", "part", "query_part"]

    def compare(asked: pa.Table, given: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if asked.num_rows and given.num_rows:
            query_ids, query_vectors = _vectors(asked)
            near = nearest_in_group(query_ids, query_vectors, *_fewest(*_vectors(given), k), k)
            found = [(q, -other, -distance) for q, heap in zip(query_ids.tolist(), near) for distance, other in heap]
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, t) for c, t in zip(columns, RESULT.types)], schema=RESULT)

    pairs = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
