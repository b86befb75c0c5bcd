"""Words of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes that are not ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return).  The functions work on
whole Arrow columns inside ``mapInArrow``, so no Python code runs per word.
Equal words have equal hashes; two different words share one with
probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Byte maps applied before words are cut.
EXACT = np.arange(256, dtype=np.uint8)
LOWER = EXACT.copy()
LOWER[65:91] += 32
#: Lower case, with ASCII punctuation and control characters as white space.
LETTERS = LOWER.copy()
LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 32

_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive documents: document ``i`` owns ``bounds[i]:bounds[i + 1]``."""

    row: int  # the column's row of the first document
    data: np.ndarray  # mapped bytes of the documents
    offsets: np.ndarray  # byte offset of each document in data
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and document offsets; a null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def _hash(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(data) + 1,), np.dtype("<u8"), padded, strides=(1,))
    out = mix(lengths.astype(np.uint64) * _BASE)
    out = mix(out ^ (lanes[starts] & _TAIL[np.minimum(lengths, 8)]))
    live, done = np.flatnonzero(lengths > 8), 8
    while len(live):
        left = lengths[live] - done
        out[live] = mix((out[live] + _BASE) ^ (lanes[starts[live] + done] & _TAIL[np.minimum(left, 8)]))
        live, done = live[left > 8], done + 8
    return out


def words_of(column: pa.Array, table: np.ndarray = EXACT, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The column's words in blocks of whole documents of about ``block_bytes``."""
    data, offsets = text_bytes(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        own = offsets[first : last + 1] - offsets[first]
        part = table[data[offsets[first] : offsets[last]]]
        inside = ~_SPACE[part]
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        after = np.zeros_like(inside)
        after[:-1] = inside[1:]
        filled = own[:-1][own[1:] > own[:-1]]
        before[filled] = False
        after[filled[1:] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        yield Words(first, part, own, starts, ends, _hash(part, starts, ends - starts), np.searchsorted(starts, own))
        first = last


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of all windows of ``width`` words, by start.

    The polynomial of a window is put together from those of its halves, so a
    window of any width takes a logarithmic number of vector operations.
    """
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    base, step, size = int(_BASE), hashes, 1
    total, covered = None, 0
    while True:
        if width & size:
            if total is None:
                total = step
            else:
                n = len(hashes) - covered - size + 1
                total = total[:n] * np.uint64(pow(base, size, 1 << 64)) + step[covered : covered + n]
            covered += size
        if covered == width:
            return mix(total + np.uint64(width))
        n = len(step) - size
        step = step[:n] * np.uint64(pow(base, size, 1 << 64)) + step[size:]
        size *= 2


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Word positions at which a window of ``width`` words fits in its document."""
    n = int(bounds[-1])
    spans = np.zeros(n + 2, dtype=np.int64)
    np.add.at(spans, np.maximum(bounds[:-1], bounds[1:] - width + 1), 1)
    np.add.at(spans, bounds[1:], -1)
    return np.flatnonzero(np.cumsum(spans)[:n] == 0)


def shingles_of(words: Words, width: int, ranks: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Each document's distinct shingles of ``width`` words, sorted.

    A document with fewer words than ``width`` has its whole sequence as its
    one shingle; a document without words has none.  With ``ranks``, a table
    of 256 frequency classes by the leading bits of a word's hash, a shingle's
    first byte is the class of its rarest word, so that rare shingles come
    first; without it that byte is 0.
    """
    shift = np.uint64(64 - int(len(ranks)).bit_length() + 1) if ranks is not None else None
    classes = ranks[words.hashes >> shift] if ranks is not None else np.zeros(len(words.hashes), np.uint8)

    def keys(size: int) -> np.ndarray:
        hashes = rolling(words.hashes, size)
        rarest = classes[: len(hashes)]
        for k in range(1, size):
            rarest = np.minimum(rarest, classes[k : k + len(hashes)])
        return (hashes >> np.uint64(8)) | (rarest.astype(np.uint64) << np.uint64(56))

    by_size = {width: keys(width)}
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        size = min(width, last - first)
        if size and size not in by_size:
            by_size[size] = keys(size)
        own = np.sort(by_size[size][first : last - size + 1]) if size else np.empty(0, np.uint64)
        yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own


def pack(values: np.ndarray) -> bytes:
    """Bytes of an integer array, all first bytes first, then all second bytes.

    Sorted or small values have long runs in this order, which the codec of
    Spark's shuffle files then stores in little room.
    """
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).reshape(-1)
