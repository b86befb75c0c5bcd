"""Hashed counts of byte trigrams, as dense rows for small linear models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from geocount.llm.words import text_bytes

SIZE = 4096
ROWS = 256


def trigram_counts(column: pa.Array, table: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """First row and ``rows x SIZE`` counts for blocks of the column's texts.

    ``table`` maps bytes first.  Trigrams with two spaces in a row don't count.
    """
    data, offsets = text_bytes(column)
    for first in range(0, len(offsets) - 1, ROWS):
        own = offsets[first : first + ROWS + 1]
        n, counts = len(own) - 1, None
        part = table[data[own[0] : own[-1]]]
        rows = np.repeat(np.arange(n), np.diff(own))
        for begin in range(0, max(len(part) - 2, 1), 1 << 22):
            piece = part[begin : begin + (1 << 22) + 2].astype(np.uint32)
            a, b, c = piece[:-2], piece[1:-1], piece[2:]
            row, last = rows[begin : begin + len(c)], rows[begin + 2 : begin + 2 + len(c)]
            fits = (row == last) & ~((b == 32) & ((a == 32) | (c == 32)))
            key = ((a | (b << np.uint32(8)) | (c << np.uint32(16))) * np.uint32(0x9E3779B1)) >> np.uint32(20)
            found = np.bincount((row * SIZE + key)[fits], minlength=n * SIZE)
            counts = found if counts is None else counts + found
        yield first, counts.reshape(n, SIZE).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; empty rows stay 0."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
