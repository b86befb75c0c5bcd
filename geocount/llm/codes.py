"""Compress vectors to short codes, one entry number for each of their parts.

Vectors are cut into equal parts, and each part position has a codebook of a
few entries, found by repeated assignment and averaging in whole numbers, so
that results are exact and don't depend on how rows are spread over tasks.

The nearest entry is found as Orchard does it.  Every entry has a list of the
others, sorted by their distance from it.  A search walks the list of the best
entry so far and marks each entry that it compares.  When one is nearer, the
search jumps to that one's list.  It ends where the list goes beyond twice the
best distance, since nothing from there on can be nearer.  All parts of a block
of vectors take their steps together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTS = 8
ENTRIES = 16
ROUNDS = 6
LIMIT = 1 << 26  # components beyond it are cut to it, so that distances and sums stay exact in 64 bits
BLOCK = 8192  # vectors coded at once


def whole_numbers(vector: str, scale: float) -> Column:
    """``floor(scale * x)`` of each component, cut to ``LIMIT``; null if a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limit = F.lit(float(LIMIT))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.greatest(-limit, F.least(limit, F.lit(float(scale)) * x.cast("double"))))))


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest entry; of equally near ones, the first."""
    between = ((book[:, None] - book[None]) ** 2).sum(axis=2)
    order = np.argsort(between, axis=1, kind="stable")
    ranked = np.take_along_axis(between, order, axis=1)
    best = np.zeros(len(parts), np.int64)
    distance = ((parts - book[0]) ** 2).sum(axis=1)
    marked = np.zeros((len(parts), len(book)), bool)
    marked[:, 0] = True
    step, live = np.zeros(len(parts), np.int64), np.arange(len(parts))
    while len(live):
        # squared distances: twice as far is four times as much
        live = live[step[live] < len(book)]
        live = live[ranked[best[live], step[live]] <= 4 * distance[live]]
        entry = order[best[live], step[live]]
        step[live] += 1
        new = ~marked[live, entry]
        rows, entry = live[new], entry[new]
        marked[rows, entry] = True
        found = ((parts[rows] - book[entry]) ** 2).sum(axis=1)
        nearer = (found < distance[rows]) | ((found == distance[rows]) & (entry < best[rows]))
        rows = rows[nearer]
        best[rows], distance[rows], step[rows] = entry[nearer], found[nearer], 0
    return best, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components; short ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(sizes) and (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    out[rows, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


@dataclass
class Codebooks:
    """``entries[part, entry]`` are the components of an entry."""

    entries: np.ndarray

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of vectors, by part, with their codes and squared distances."""
        count, _, size = self.entries.shape
        for first in range(0, len(column), BLOCK):
            parts = _matrix(column.slice(first, BLOCK), self.width).reshape(-1, count, size)
            found = [nearest_entries(parts[:, i], book) for i, book in enumerate(self.entries)]
            yield parts, np.stack([code for code, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)


def _sum_parts(books: Codebooks):
    """Sums and counts of the parts assigned to each entry."""
    shape = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((shape[0] * shape[1], shape[2]), np.int64), np.zeros(shape[0] * shape[1], np.int64)
        for batch in batches:
            for parts, codes, _ in books.encode(batch["vector"]):
                at = (codes + np.arange(shape[0]) * shape[1]).ravel()
                counts += np.bincount(at, minlength=len(counts))
                np.add.at(sums, at, parts.reshape(-1, shape[2]))
        entry, component = np.divmod(np.arange(sums.size), max(shape[2], 1))
        columns = entry, component, sums.ravel(), counts[entry]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["entry", "component", "total", "count"])

    return run


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Find codebooks for ``vectors`` (``vec_id long, vector array<long>``).

    The parts of the vectors with the smallest ids are the first entries.
    In each of the ``rounds``, all parts are assigned to their nearest entries, and
    each entry becomes the mean of its parts, rounded down; one without parts
    stays.  Each round reads the vectors once and brings only the sums to the
    driver.  Null vectors take no part, and vectors shorter than the longest
    count as filled up with zeros.  Repeated rows count each time.
    """
    vectors = vectors.where("vector is not null").select("vec_id", "vector")
    widest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-widest // parts) * parts
    first = vectors.orderBy("vec_id", "vector").limit(entries).toArrow()["vector"].combine_chunks()
    if not len(first):
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    books = Codebooks(np.ascontiguousarray(_matrix(first, width).reshape(len(first), parts, -1).swapaxes(0, 1)))
    for _ in range(rounds):
        found = (
            vectors.select("vector").mapInArrow(_sum_parts(books), "entry long, component long, total long, count long")
            .groupBy("entry", "component").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).where("count > 0").toArrow()
        )
        entry, component, total, count = (found[c].to_numpy() for c in ("entry", "component", "total", "count"))
        entries_now = books.entries.reshape(-1, books.entries.shape[2]).copy()
        entries_now[entry, component] = total // count
        books = Codebooks(entries_now.reshape(books.entries.shape))
    return books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``code`` (entry numbers by part) and ``error`` (squared distance) of each vector, with the row's other columns.

    ``vectors`` needs ``vector array<long>``, not longer than those that the
    codebooks were fitted to.  Null vectors are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(codes, distances.sum(axis=1)) for _, codes, distances in books.encode(batch["vector"])]
            codes = pa.array([row for block, _ in found for row in block.tolist()], pa.list_(pa.int32()))
            error = pa.array(np.concatenate([errors for _, errors in found] or [np.empty(0, np.int64)]))
            yield pa.RecordBatch.from_arrays([batch["rest"], codes, error], names=["rest", "code", "error"])

    rest = [c for c in vectors.columns if c.lower() != "vector"]
    rows = vectors.where("vector is not null").select(F.struct(*(F.col(f"`{c}`") for c in rest)).alias("rest"), "vector")
    schema = StructType([rows.schema["rest"], *StructType.fromDDL("code array<int>, error long").fields])
    return rows.mapInArrow(run, schema)
