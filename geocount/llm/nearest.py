"""Exact search of the vectors with the largest inner products.

Candidates are grouped into buckets of similar length.  For a query and a
bucket, the score to beat gives a local cosine threshold: above 1, the bucket
and all shorter ones are skipped; if it is high, only vectors whose coordinate
along the query's largest one lies in a feasible range are verified; else all
that are long enough.  Queries are sent to the candidates in blocks of a fixed
size, one block after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocount.llm.rows import settle

QUERY_BLOCK = 8192  # queries in a task
CANDIDATE_BLOCK = 65536  # candidates in a task
LEAST_BLOCKS = 8  # of candidates, so that small tables keep several cores busy
BUCKET = 1024
COORDINATE_COSINE = 0.8  # local threshold from which coordinates prune more than lengths


def whole_numbers(vector: str, scale: float) -> Column:
    """``floor(scale * x)`` of each component; null if a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; in floating point where that is exact."""
    exact = a.size == 0 or b.size == 0 or float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if exact else a @ b.T


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.empty((0, 0), np.int64)


def _keep_best(query, score, vec, k) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((vec, -score, query))
    query, score, vec = query[order], score[order], vec[order]
    first = np.searchsorted(query, query)
    best = np.arange(len(query)) - first < k
    return query[best], score[best], vec[best]


class _Block:
    """A block of queries and the scores they have to beat."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.least = np.full(len(ids), -np.inf)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``query row, score, id`` of what may be among the k best."""
        # of equal vectors, only the k + 1 smallest ids can be among the best
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)])[: len(ids)]
        rank = np.arange(len(ids)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        ids, vectors = ids[rank <= self.k], vectors[rank <= self.k]
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        ids, vectors, lengths = ids[order], vectors[order], lengths[order]
        least = self.least.copy()
        best = tuple(np.empty(0, np.int64) for _ in range(3))
        for begin in range(0, len(ids), BUCKET):
            part = slice(begin, begin + BUCKET)
            most = self.lengths * lengths[begin]
            live = np.flatnonzero(least <= most * (1 + 1e-9))
            if not len(live):
                break
            cosine = np.where(most[live] > 0, least[live] / np.maximum(most[live], 1e-300), -1)
            narrow = cosine >= COORDINATE_COSINE
            found = [self._by_length(live[~narrow], least, ids[part], vectors[part], lengths[part])]
            if narrow.any():
                found.append(self._by_coordinate(live[narrow], cosine[narrow], least, ids[part], vectors[part], lengths[part]))
            found = [np.concatenate(x) for x in zip(best, *found, strict=True)]
            if len(found[0]) > len(best[0]):
                best = _keep_best(*found, self.k)
                query, count = np.unique(best[0], return_counts=True)
                last = np.cumsum(count) - 1
                full = count == self.k
                least[query[full]] = np.maximum(least[query[full]], best[1][last[full]])
        return best

    def _by_length(self, live, least, ids, vectors, lengths):
        floor = np.min(least[live] / np.maximum(self.lengths[live], 1e-300), initial=np.inf)
        n = int((lengths >= floor * (1 - 1e-9)).sum()) if floor > 0 else len(ids)
        scores = _products(self.vectors[live], vectors[:n])
        query, at = np.nonzero((scores >= least[live][:, None]) & (ids[None, :n] != self.ids[live][:, None]))
        return live[query], scores[query, at], ids[at]

    def _by_coordinate(self, live, cosine, least, ids, vectors, lengths):
        unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        order = np.argsort(unit, axis=0)
        ranges = np.take_along_axis(unit, order, axis=0)
        own = self.vectors[live] / self.lengths[live][:, None]
        focus = np.argmax(np.abs(own), axis=1)
        angle = np.arccos(np.clip(own[np.arange(len(live)), focus], -1, 1))
        slack = np.arccos(np.clip(cosine, -1, 1)) + 1e-6
        low, high = np.cos(np.minimum(angle + slack, np.pi)), np.cos(np.maximum(angle - slack, 0))
        found = []
        for i, q in enumerate(live):
            column = ranges[:, focus[i]]
            a, b = np.searchsorted(column, low[i] - 1e-9), np.searchsorted(column, high[i] + 1e-9, side="right")
            at = order[a:b, focus[i]]
            scores = _products(self.vectors[q : q + 1], vectors[at])[0]
            hit = (scores >= least[q]) & (ids[at] != self.ids[q])
            found.append((np.full(hit.sum(), q), scores[hit], ids[at][hit]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _search_block(k: int):
    def run(asked: pa.Table, pool: pa.Table) -> pa.Table:
        found = (np.empty(0, np.int64),) * 3
        if len(asked) and len(pool):
            ids = asked["vec_id"].to_numpy()
            query, score, vec = _Block(ids, _matrix(asked["vector"].combine_chunks()), k).search(pool["vec_id"].to_numpy(), _matrix(pool["vector"].combine_chunks()))
            found = ids[query], vec, score
        return pa.table([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    return run


def largest_products(candidates: DataFrame, queries: DataFrame, k: int = 20, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` candidates with the largest inner products for each query.

    Both tables hold ``vec_id long, vector array<long>``.  A query is never
    its own candidate.  Returns ``query_id, rank, vec_id, score``; equal
    scores go by the smaller id, and fewer than ``k`` rows are returned if
    there are fewer candidates.  Rows with a null id, a null vector or an empty
    one take no part, repeated rows count once, and only vectors with the same
    number of components are compared.
    """
    usable = "vec_id is not null and size(vector) > 0"
    pool, asked = (settle(table.where(usable).select("vec_id", "vector", F.size("vector").alias("width")).distinct()) for table in (candidates, queries))
    query_blocks = max(1, -(-asked.count() // query_block))
    pool_blocks = max(LEAST_BLOCKS, -(-pool.count() // CANDIDATE_BLOCK))

    def placed(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """The table's rows in their block, once for each block of the other table."""
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        return table.select("*", block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    keys = ["width", "query_block", "pool_block"]
    found = (
        placed(asked, "query_block", query_blocks, "pool_block", pool_blocks).groupBy(*keys)
        .cogroup(placed(pool, "pool_block", pool_blocks, "query_block", query_blocks).groupBy(*keys))
        .applyInArrow(_search_block(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
