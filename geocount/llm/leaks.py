"""Find passages of test items in documents, allowing for edits.

Items and documents are compared as words, in lower case and without
punctuation; in scripts written without spaces every character counts as a
word.  An item that may be off by ``k`` words is split into ``k + 1``
pieces: wherever it occurs with at most ``k`` edits, one piece is intact.
Exact piece hits are found with rolling hashes, and the text around each is
verified with Myers' bit-parallel edit distance over words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.llm.words import LETTERS, Words, rolling, window_starts, words_of

ERROR_SHARE = 0.1  # edited words allowed, as a share of the item's words
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"  # scripts without spaces between words
BLOCK_ITEMS = 20_000  # test items sent to the executors at once


def _words(texts: pa.Array) -> Iterator[Words]:
    return words_of(pc.replace_substring_regex(texts, UNSPACED, r" \1 "), LETTERS)


def best_match(item: list[int], text: list[int], most: int) -> tuple[int, int] | None:
    """Least edit distance of the item to any part of the text, and that part's end; None if above ``most``."""
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        where[word] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance, best = full, 0, len(item), None
    for end, word in enumerate(text, 1):
        same = where.get(word, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        right_plus, right_minus = minus | ~(diagonal | plus) & full, plus & diagonal
        distance += bool(right_plus & top) - bool(right_minus & top)
        right_plus, right_minus = right_plus << 1 & full, right_minus << 1 & full
        plus, minus = right_minus | ~(diagonal | same | right_plus) & full, right_plus & (diagonal | same)
        if distance <= most and (best is None or distance < best[0]):
            best = distance, end
    return best


class _Items:
    """Pieces of a block of items, by length in words."""

    def __init__(self, ids: list[int], hashes: list[np.ndarray], error_share: float):
        self.ids, self.words = ids, [h.tolist() for h in hashes]
        self.most = [int(error_share * len(h)) for h in hashes]
        pieces = defaultdict(list)
        for item, own in enumerate(hashes):
            cuts = np.linspace(0, len(own), self.most[item] + 2).astype(int)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                pieces[int(b - a)].append((int(rolling(own[a:b], int(b - a))[0]), item, int(a)))
        self.pieces = {}
        for length, found in pieces.items():
            keys, item, at = zip(*sorted(found), strict=True)
            self.pieces[length] = np.array(keys, np.uint64), np.array(item), np.array(at)

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``document, item, distance, end word`` of the best match of each item in each document."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        seen = set()
        for length, (keys, items, begins) in self.pieces.items():
            at = window_starts(bounds, length)
            values = rolling(hashes, length)[at] if len(at) else np.empty(0, np.uint64)
            low = np.searchsorted(keys, values)
            hit = np.flatnonzero(np.append(keys, keys[-1:])[low] == values)
            for i in hit.tolist():
                doc = int(np.searchsorted(bounds, at[i], side="right")) - 1
                k = int(low[i])
                while k < len(keys) and keys[k] == values[i]:
                    item, start = int(items[k]), int(at[i]) - int(begins[k])
                    k += 1
                    if (doc, item, start) in seen or best.get((doc, item), (1,))[0] == 0:
                        continue
                    seen.add((doc, item, start))
                    most = self.most[item]
                    first = max(int(bounds[doc]), start - most)
                    last = min(int(bounds[doc + 1]), start + len(self.words[item]) + most)
                    match = best_match(self.words[item], hashes[first:last].tolist(), most)
                    if match and match[0] < best.get((doc, item), (most + 1,))[0]:
                        best[doc, item] = match[0], first + match[1] - int(bounds[doc])
        for (doc, item), (distance, end) in best.items():
            yield doc, self.ids[item], distance, end


def find_leaks(docs: DataFrame, items: DataFrame, error_share: float = ERROR_SHARE, block_items: int = BLOCK_ITEMS, least_words: int = 1) -> DataFrame:
    """Documents that contain a test item with few edits.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``.  Returns ``doc_id, item_id, distance, end_word`` for each item
    that occurs in a document with at most ``error_share`` of its words
    edited: the least number of edits, and the word after the match.

    Items too short for an edit are searched for exact occurrences.  Items with
    a null id or with fewer than ``least_words`` words are left out, and null or empty texts contain
    none.  Repeated rows give repeated results.
    """
    docs = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, distance int, end_word long"

    def searcher(block: _Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(words.row + doc, *rest) for words in _words(batch["text"]) for doc, *rest in block.find(words.hashes, words.bounds)]
                rows, *columns = zip(*found, strict=True) if found else ([],) * 4
                types = pa.int64(), pa.int32(), pa.int64()
                columns = [batch["doc_id"].take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "distance", "end_word"])

        return run

    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = -(-items.count() // block_items)
    found = docs.limit(0).mapInArrow(lambda batches: iter(()), schema)
    for i in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).distinct().toArrow().combine_chunks()
        if not len(part):
            continue
        words = [words.hashes[a:b] for words in _words(part["text"].combine_chunks()) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        filled = [k for k, w in enumerate(words) if len(w) >= least_words]
        if filled:
            ids = part["item_id"].to_pylist()
            found = found.unionByName(docs.mapInArrow(searcher(_Items([ids[k] for k in filled], [words[k] for k in filled], error_share)), schema))
    return found
