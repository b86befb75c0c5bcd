"""Remove passages that already occur earlier in the corpus.

Every window of a fixed number of words gets a Rabin-Karp hash.  Equal hashes
meet in one shuffle partition, where all but the earliest start of a window
are marked; marked windows of a document merge into maximal intervals of
words, and those are cut.  "Earlier" means a smaller document id, or the same
document and a smaller start.

Windows travel as packed arrays, and each task keeps only its own earliest
start of a window, so a passage that a third of all documents share costs one
entry per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.llm.rows import row_key, with_key
from geocount.llm.words import mix, pack, rolling, unpack, window_starts, words_of

WINDOW_WORDS = 20
TASK_WINDOWS = 3_000_000  # windows that a task sorts at once

# A row holds either windows (firsts, hashes, places) or found repeats (counts, starts) of several documents.
_COLUMNS = ["docs", "signs", "firsts", "hashes", "places", "counts", "starts"]
_PARTS = "bucket int, " + ", ".join(f"{c} binary" for c in _COLUMNS)
_TYPES = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in _COLUMNS)])


def _found_rows(ids: np.ndarray, signs: np.ndarray, starts: np.ndarray, buckets: int) -> list[tuple]:
    """Rows of repeated windows, one for each bucket of documents."""
    where = mix(ids.view(np.uint64)) % np.uint64(buckets)
    order = np.lexsort((starts, signs, ids, where))
    ids, signs, starts, where = ids[order], signs[order], starts[order], where[order]
    edges, rows = np.searchsorted(where, np.arange(buckets + 1)), []
    for bucket in np.unique(where).astype(int).tolist():
        own = slice(edges[bucket], edges[bucket + 1])
        first, counts = _runs(ids[own], signs[own])
        parts = ids[own][first], signs[own][first], counts.astype(np.uint32), starts[own].astype(np.uint32)
        docs, sign, count, start = map(pack, parts)
        rows.append((bucket, docs, sign, None, None, None, count, start))
    return rows


def _runs(ids: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of each run of equal documents."""
    first = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (signs[1:] != signs[:-1])]))
    return first, np.diff(np.append(first, len(ids)))


def _batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(rows), 1000):
        columns = zip(*rows[k : k + 1000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES.types, strict=True)], schema=_TYPES)


def _sort_windows(held: list, buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows of a task's windows by bucket, and of those that repeat within the task."""
    ids, signs, counts = (np.concatenate([h[k] for h in held]) for k in range(3))
    hashes = np.concatenate([h[3] for h in held])
    held.clear()
    order = np.lexsort((signs, ids))
    begin = (np.cumsum(counts) - counts)[order]
    ids, signs, counts = ids[order], signs[order], counts[order]
    again = np.concatenate([[False], (ids[1:] == ids[:-1]) & (signs[1:] == signs[:-1])])
    counts = np.where(again, 0, counts)  # a repeated row adds nothing
    firsts = np.cumsum(counts) - counts
    total = int(counts.sum())
    hashes = hashes[np.repeat(begin - firsts, counts) + np.arange(total)]
    order = np.argsort(hashes, kind="stable").astype(np.uint32)
    hashes = hashes[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])[:total]
    repeated = np.sort(order[~new])
    hashes, places = hashes[new], order[new]
    owner = np.searchsorted(firsts, repeated, side="right") - 1
    rows = _found_rows(ids[owner], signs[owner], repeated - firsts[owner], buckets)
    edges = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
    for bucket, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if a < b:
            docs = np.unique(np.searchsorted(firsts, places[a:b], side="right") - 1)
            parts = (ids[docs], signs[docs], firsts[docs].astype(np.uint32), hashes[a:b], places[a:b])
            rows.append((bucket, *map(pack, parts), None, None))
    yield from _batches(rows)


def _hash_windows(width: int, buckets: int, task_windows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            ids, signs = batch["id"].to_numpy(), batch["sign"].to_numpy()
            for words in words_of(batch["text"]):
                at = window_starts(words.bounds, width)
                rows = slice(words.row, words.row + len(words))
                counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
                held.append((ids[rows], signs[rows], counts, rolling(words.hashes, width)[at] if len(at) else np.empty(0, np.uint64)))
                n += len(at)
                if n >= task_windows:
                    yield from _sort_windows(held, buckets)
                    n = 0
        if held:
            yield from _sort_windows(held, buckets)

    return run


def _mark_repeats(buckets: int):
    """Starts of a bucket's windows that occur earlier, by bucket of documents."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [tuple(r.values()) for r in rows if r["starts"] is not None]
        out += _later_windows([r for r in rows if r["hashes"] is not None], buckets)
        return pa.Table.from_batches(_batches(out), _TYPES)

    return run


def _later_windows(packed: list[dict], buckets: int) -> list[tuple]:
    if len(packed) > 1:
        hashes = np.concatenate([unpack(r["hashes"], np.uint64) for r in packed])
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        shared = np.zeros(len(hashes), dtype=bool)
        shared[order[1:][same]] = True
        shared[order[:-1][same]] = True
        ids, signs, starts, begin = [], [], [], 0
        for r in packed:
            places = unpack(r["places"], np.uint32)
            places = places[shared[begin : begin + len(places)]]
            begin += len(r["places"]) // 4
            firsts = unpack(r["firsts"], np.uint32)
            doc = np.searchsorted(firsts, places, side="right") - 1
            ids.append(unpack(r["docs"], np.int64)[doc])
            signs.append(unpack(r["signs"], np.int32)[doc])
            starts.append(places - firsts[doc])
        hashes, ids, signs, starts = hashes[shared], *map(np.concatenate, (ids, signs, starts))
        order = np.lexsort((starts, signs, ids, hashes))
        hashes, ids, signs, starts = (x[order] for x in (hashes, ids, signs, starts))
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
        head = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = np.flatnonzero((ids != ids[head]) | (signs != signs[head]) | (starts != starts[head]))
        return _found_rows(ids[later], signs[later], starts[later], buckets)
    return []


def _gather(table: pa.Table) -> pa.Table:
    """One row per document with all its repeated starts."""
    rows = table.select(["docs", "signs", "counts", "starts"]).to_pylist()
    counts = np.concatenate([unpack(r["counts"], np.uint32) for r in rows])
    ids = np.repeat(np.concatenate([unpack(r["docs"], np.int64) for r in rows]), counts)
    signs = np.repeat(np.concatenate([unpack(r["signs"], np.int32) for r in rows]), counts)
    starts = np.concatenate([unpack(r["starts"], np.uint32) for r in rows])
    order = np.lexsort((starts, signs, ids))
    ids, signs, starts = ids[order], signs[order], starts[order]
    first, counts = _runs(ids, signs)
    packed = [pack(starts[a : a + n]) for a, n in zip(first, counts, strict=True)]
    return pa.table({"id": ids[first], "sign": signs[first], "starts": pa.array(packed, pa.binary())})


def repeated_starts(docs: DataFrame, width: int = WINDOW_WORDS, task_windows: int = TASK_WINDOWS) -> DataFrame:
    """Starts of each document's windows that occur earlier in the corpus.

    Returns ``id, sign, starts``: the row's key (see ``with_key``) and their
    packed word positions.  Documents without such windows have no row.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        with_key(docs, "text").mapInArrow(_hash_windows(width, buckets, task_windows), _PARTS)
        .groupBy("bucket").applyInArrow(_mark_repeats(buckets), _PARTS)
        .groupBy("bucket").applyInArrow(_gather, "id long, sign int, starts binary")
    )


def _cut(width: int, kind: pa.DataType):
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = batch["starts"].to_pylist(), batch["text"].to_pylist()
            n_words, n_removed, removed = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), [[] for _ in texts]
            for words in words_of(batch["text"]):
                n_words[words.row : words.row + len(words)] = np.diff(words.bounds)
                for i in range(len(words)):
                    if not found[words.row + i]:
                        continue
                    starts = unpack(found[words.row + i], np.uint32).astype(np.int64)
                    breaks = np.flatnonzero(starts[1:] > starts[:-1] + width)
                    begins, ends = starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)] + width
                    first, last = words.bounds[i], words.bounds[i + 1]
                    at = np.append(words.starts[first:last], words.offsets[i + 1])
                    left = np.append(words.offsets[i], at[ends])
                    right = np.append(at[begins], words.offsets[i + 1])
                    texts[words.row + i] = b"".join(words.data[a:b].tobytes() for a, b in zip(left, right, strict=True)).decode()
                    n_removed[words.row + i] = (ends - begins).sum()
                    removed[words.row + i] = [{"start": a, "end": b} for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["rest"], pa.array(texts, kind), pa.array(n_words), pa.array(n_removed), pa.array(removed, span)],
                names=["rest", "text", "n_words", "n_removed", "removed"],
            )

    return run


def remove_repeats(docs: DataFrame, width: int = WINDOW_WORDS, task_windows: int = TASK_WINDOWS) -> DataFrame:
    """Cut every window of ``width`` words that occurs earlier in the corpus.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc`` (the row's columns, the text without the cut words), ``n_words``
    and ``n_removed`` (words before, and words cut) and ``removed`` (the cut
    intervals as ``start, end`` word positions).  Windows are judged on the
    input, not on what is left of it.

    A null or empty text has no words and stays as it is, and so does a text
    shorter than ``width``.  A null id comes before all others.  Rows that are
    equal in id and text are one document and are cut alike; rows that share
    only the id are separate documents.
    """
    found = repeated_starts(docs, width, task_windows)
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "text"]
    keyed = docs.select(F.struct(*rest).alias("rest"), F.col("text"), *row_key())
    frame = keyed.join(found, ["id", "sign"], "left").select("rest", "text", "starts")
    rest_type = frame.schema["rest"].dataType.simpleString()
    cut = frame.mapInArrow(
        _cut(width, pa.string()),
        f"rest {rest_type}, text string, n_words long, n_removed long, removed array<struct<start:bigint,end:bigint>>",
    )
    columns = [F.col("text") if c.lower() == "text" else F.col(f"rest.`{c}`") for c in docs.columns]
    return cut.select(F.struct(*columns).alias("doc"), "n_words", "n_removed", "removed")
