"""Approximate frequencies of hashed items in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geocount.llm.words import EXACT, Words, pack, unpack, words_of

SEGMENTS = 128


def class_of(count: float) -> int:
    """The class of a frequency; classes are quarters of a power of two."""
    return int(min(4 * np.log2(1 + count), 255))


def frequency_classes(docs: DataFrame, hashes: Callable[[Words], np.ndarray], bits: int, table: np.ndarray = EXACT) -> np.ndarray:
    """Frequency class (a byte) of every item of ``docs.text`` by the first ``bits`` of its hash.

    ``hashes`` gives the items of a block of documents.  Items that share an
    entry are counted together, so a class is never too low.  The table has
    the same size for any corpus.
    """
    size = 1 << bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.uint32)
        for batch in batches:
            for words in words_of(batch["text"], table):
                np.add(counts, np.bincount(hashes(words) >> np.uint64(64 - bits), minlength=size), out=counts, casting="unsafe")
        parts = [pack(x) for x in np.split(counts, SEGMENTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SEGMENTS), pa.int32()), pa.array(parts, pa.binary())], names=["segment", "counts"])

    def classify(part: pa.Table) -> pa.Table:
        total = np.zeros(size // SEGMENTS)
        for counts in part["counts"].to_pylist():
            total += unpack(counts, np.uint32)
        classes = np.minimum(4 * np.log2(1 + total), 255).astype(np.uint8)
        return pa.table({"segment": part["segment"][:1], "classes": pa.array([classes.tobytes()], pa.binary())})

    rows = (
        docs.select("text").mapInArrow(count, "segment int, counts binary")
        .groupBy("segment").applyInArrow(classify, "segment int, classes binary").collect()
    )
    found = np.zeros((SEGMENTS, size // SEGMENTS), np.uint8)
    for row in rows:
        found[row.segment] = np.frombuffer(row.classes, np.uint8)
    return found.reshape(-1)
