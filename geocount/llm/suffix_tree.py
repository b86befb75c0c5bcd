"""Score texts with a probabilistic suffix tree over words.

The tree holds contexts of one to ``DEPTH`` words.  A context is a candidate
if some word follows it at least ``LEAST_COUNT`` times, and it stays if the
context one word shorter stays and its next-word distribution diverges enough
from that one's.  A token is scored in the longest context held, smoothed with
the shorter ones and at last with single-word frequencies.

The tree grows with the corpus and is a distributed table.  A token's log
probability is a sum of weights, one for each sequence of words that ends at
the token or just before it.  So a text is scored by looking up its sequences
in any order: frequent ones, of which there is a bounded number, in arrays sent
to all executors, and the others in buckets where texts and tree meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.llm.rows import dealt, free_shuffles, row_key, sent, settle, settled
from geocount.llm.words import LOWER, Words, pack, unpack, words_of

DEPTH = 3
LEAST_COUNT = 2  # occurrences of a word after a context
FREQUENT_SHARE = 2e-6  # of all tokens, for sequences whose weights are sent to all executors
COMMON_SHARE = 2.5e-7  # of all tokens, for words whose counts are sent to all executors
LEAST_GAIN = 10.0  # log-likelihood (nats) that a context must gain
DISCOUNT = 0.5
TASK_TOKENS = 750_000
BLOCK_BYTES = 1 << 20  # of text whose sequences are listed at once
PASSES = 4  # at most, in which documents are looked up, so that only a part is shuffled at a time
PASS_DOCUMENTS = 20_000  # documents for each pass, while there are fewer passes
FILTER_BITS = 28  # at most, in a filter's address
SELDOM = np.uint64(1 << 32)  # stands for words that occur too seldom to follow a context often enough
END = np.uint64(0x5851F42D4C957F2D)  # the token after the last word
BASE = np.uint64(0x9E3779B97F4A7C15)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the documents' tokens, each text closed by ``END``, and their bounds."""
    return np.insert(words.hashes, words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def _sequences(tokens: np.ndarray, length: int) -> np.ndarray:
    """Keys of all sequences of ``length`` tokens, by start; that of a sequence and a next token is ``key * BASE + token``."""
    keys = np.zeros(max(len(tokens) - length + 1, 0), np.uint64)
    for k in range(length):
        keys = keys * BASE + tokens[k : k + len(keys)]
    return keys


def _starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Positions at which a sequence of ``length`` tokens fits in its document."""
    last = np.repeat(bounds[1:], np.diff(bounds))
    return np.flatnonzero(np.arange(len(last)) + length <= last)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets of keys, in the order of the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def _heads(keys: np.ndarray) -> np.ndarray:
    """First positions of equal keys in a sorted array."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])


def _cut(column: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of consecutive parts of an array."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * column.itemsize).astype(np.int32)), pa.py_buffer(column)])


def _deal(bucket: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """One row for each bucket, which holds the bytes of its entries in each column.

    Spark then moves a few large values where it would move many rows.
    """
    order = np.argsort(bucket, kind="stable")
    first = _heads(bucket[order])
    edges = np.append(first, len(bucket))

    return {"bucket": pa.array(bucket[order[first]], pa.int32())} | {name: _cut(column[order], edges) for name, column in columns.items()}


def _entries(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The entries of all rows of a column that ``_deal`` made; nulls have none."""
    parts = [np.empty(0, np.uint8)]
    for chunk in column.cast(pa.large_binary()).chunks:
        if len(chunk):
            _, offsets, data = chunk.buffers()
            offsets = np.frombuffer(offsets, np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
            parts.append(np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]])
    return np.concatenate(parts).view(kind)


def _sizes(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The number of entries in each row of such a column."""
    return pc.binary_length(column).to_numpy().astype(np.int64) // np.dtype(kind).itemsize


_COUNTS = "bucket int, sequences binary, counts binary"


def _count_words(buckets: int):
    def counted(held: list) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict(_deal(_bucket(values, buckets), sequences=values, counts=counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for words in words_of(batch["text"], LOWER):
                held.append(_tokens(words)[0])
                n += len(held[-1])
                if n >= TASK_TOKENS:
                    yield counted(held)
                    held, n = [], 0
        if held:
            yield counted(held)

    return run


def _add_counts(table: pa.Table) -> pa.Table:
    """Counts of a bucket's words, sorted by hash."""
    words, counts = _entries(table["sequences"], np.uint64), _entries(table["counts"], np.int64)
    order = np.argsort(words)
    first = _heads(words[order])
    counts = np.add.reduceat(counts[order], first)
    return pa.table({
        "bucket": table["bucket"][:1], "sequences": [words[order[first]].tobytes()], "counts": [counts.tobytes()],
        "total": [int(counts.sum())], "distinct": [len(counts)],
    })


def _at_least(count: float, *columns: str):
    """Entries with at least this ``count``, as rows of ``sequence`` and the given eight-byte columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            often = np.flatnonzero(_entries(table["counts"], np.int64) >= count)
            yield pa.RecordBatch.from_arrays([pa.array(_entries(table[c], np.int64)[often]) for c in ("sequences", *columns)], names=["sequence", *columns])

    return run


def _filter(keys: DataFrame, least: int = 0) -> np.ndarray:
    """A bit for the leading bits of each sequence that occurs ``least`` times: a filter that lets all of them through, and some others.

    It has 16 to 32 bits for each sequence, up to a fixed size.  Every bucket
    fills its own part of it.
    """
    held = keys.agg(F.coalesce(F.sum(F.length("sequences")), F.lit(0))).first()[0] // 8
    size = min(FILTER_BITS, max(8, (16 * held).bit_length()))

    def fill(table: pa.Table) -> pa.Table:
        own = _entries(table["sequences"], np.uint64)
        own = (own[_entries(table["counts"], np.int64) >= least] if least else own) >> np.uint64(64 - size)
        if not len(own):
            return pa.table({"at": pa.array([], pa.int64()), "bits": pa.array([], pa.binary())})
        first = int(own.min()) >> 3
        bits = np.zeros(((int(own.max()) >> 3) - first + 1) * 8, bool)
        bits[own - np.uint64(8 * first)] = True
        return pa.table({"at": [first], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    bits = np.zeros(1 << (size - 3), np.uint8)
    filled = keys.select("bucket", "sequences", "counts").groupBy("bucket").applyInArrow(fill, "at long, bits binary").toArrow()
    for at, part in zip(filled["at"].to_pylist(), filled["bits"], strict=True):
        part = np.frombuffer(part.as_buffer(), np.uint8)
        bits[at : at + len(part)] |= part
    return bits


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    own = keys >> np.uint64(62 - len(bits).bit_length())
    return (bits[own >> np.uint64(3)] >> (own & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


_PACKED = "bucket int, tokens array<binary>, counts binary"
# entries are tokens after a context: their sequence, the context, the sequence without its first token, and that one's chance if known
_FOLLOWERS = "bucket int, home int, grams binary, contexts binary, parents binary, counts binary, seen binary, shorter binary"
_WEIGHTS = "bucket int, context boolean, sequences binary, counts binary, chances binary, weights binary"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


class _Ranks:
    """Short numbers for tokens: a common token's place by frequency, or the hash itself.

    Packed, the numbers of common tokens take a few bytes where hashes take eight.
    """

    def __init__(self, words: np.ndarray, shares: np.ndarray):
        order = np.argsort(-shares, kind="stable")
        self.words, self.by_rank, self.shares = words, words[order], shares[order]
        self.ranks = np.empty(len(words) + 1, np.uint64)
        self.ranks[order] = np.arange(len(words))

    def encoder(self, others: np.ndarray):
        """A function from tokens to numbers; ``others`` is a filter of other tokens, and what it stops becomes ``SELDOM``."""
        lookup = _Lookup(self.words)

        def encode(tokens: np.ndarray) -> np.ndarray:
            at = lookup.find(tokens)
            numbers = np.where(at < 0, tokens, self.ranks[at])
            rare = np.flatnonzero(at < 0)
            numbers[rare[~_passes(others, tokens[rare])]] = SELDOM
            return numbers

        return encode

    def decode(self, numbers: np.ndarray) -> np.ndarray:
        if not len(self.by_rank):
            return numbers
        common = numbers < len(self.by_rank)
        return np.where(common, self.by_rank[np.where(common, numbers, 0)], numbers)


def _list_followers(length: int, buckets: int, shared: Broadcast):
    """Sequences of ``length`` tokens with their counts, by bucket of contexts.

    Left out are sequences whose context without its first token can't have been
    chosen, and those whose context holds a word that is too seldom.  ``shared``
    has the tokens' numbers and the filters of other words and chosen contexts.
    """

    def packed(held: list) -> pa.RecordBatch:
        gram, context = (np.concatenate([h[k] for h in held]) for k in range(2))
        tokens = [np.concatenate([h[2][k] for h in held]) for k in range(length)]
        held.clear()
        order = np.argsort(gram)
        first = _heads(gram[order])
        counts, at = np.diff(np.append(first, len(gram))).astype(np.uint32), order[first]
        bucket = _bucket(context[at], buckets).astype(np.uint64)
        # sequences that begin alike stand together, which packs well
        key = bucket
        for k, bits in enumerate((20, 20, 8)[: length - 1]):
            key = (key << np.uint64(bits)) | (np.minimum(tokens[k][at], (1 << 20) - 1) >> np.uint64(20 - bits))
        order = np.argsort(key)
        counts, at, edges = counts[order], at[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
        filled = np.flatnonzero(np.diff(edges))
        tokens = [column[at] for column in tokens]
        return pa.RecordBatch.from_arrays([
            pa.array(filled, pa.int32()),
            pa.array([[pack(column[edges[i] : edges[i + 1]]) for column in tokens] for i in filled], pa.list_(pa.binary())),
            pa.array([pack(counts[edges[i] : edges[i + 1]]) for i in filled], pa.binary()),
        ], names=_names(_PACKED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, often, chosen = shared.value
        encode, held, n = ranks.encoder(often), [], 0
        for batch in batches:
            for words in words_of(batch["text"], LOWER, BLOCK_BYTES):
                tokens, bounds = _tokens(words)
                at = _starts(bounds, length)
                if chosen is not None:
                    at = at[_passes(chosen, _sequences(tokens, length - 2)[at + 1])]
                numbers = encode(tokens)
                seldom = numbers == SELDOM
                tokens = np.where(seldom, SELDOM, tokens)
                for k in range(length - 1):
                    at = at[~seldom[at + k]]
                if len(at):
                    held.append((_sequences(tokens, length)[at], _sequences(tokens, length - 1)[at], [numbers[at + k] for k in range(length)]))
                    n += len(at)
                if n >= TASK_TOKENS:
                    yield packed(held)
                    held, n = [], 0
        if held:
            yield packed(held)

    return run


def _count_followers(buckets: int, shared: Broadcast):
    def run(table: pa.Table) -> pa.Table:
        """Exact counts of the tokens that follow a bucket's contexts often enough.

        They go to the buckets that hold their chances in the context one word
        shorter.  Those of common tokens after a single word are known here, and
        go to none (-1).
        """
        ranks, home = shared.value[0], table["bucket"][0].as_py()
        packed = table["tokens"].to_pylist()
        count = np.concatenate([unpack(c, np.uint32) for c in table["counts"].to_pylist()]).astype(np.int64)
        context, shorter = np.zeros(len(count), np.uint64), np.zeros(len(count), np.uint64)
        for k in range(len(packed[0])):
            number = np.concatenate([unpack(row[k], np.uint64) for row in packed])
            word = ranks.decode(number)
            if k < len(packed[0]) - 1:
                context = context * BASE + word
                shorter = shorter * BASE + word if k else shorter
        single = len(packed[0]) == 2
        packed.clear()
        gram = context * BASE + word
        order = np.argsort(gram)
        first = _heads(gram[order])
        count, at = np.add.reduceat(count[order], first), order[first]
        contexts, member = np.unique(context[at], return_inverse=True)
        seen = np.bincount(member, count).astype(np.int64)  # every occurrence of a context is followed by a token
        often = (count >= LEAST_COUNT) & (word[at] != SELDOM)
        count, at, member = count[often], at[often], member[often]
        number, parent = number[at], shorter[at] * BASE + word[at]
        known = single & (number < len(ranks.shares))
        chance = np.append(ranks.shares, np.nan)[np.where(known, number, len(ranks.shares)).astype(np.int64)]
        dealt = _deal(
            np.where(known, -1, _bucket(parent, buckets)),
            grams=gram[at], contexts=context[at], parents=parent, counts=count, seen=seen[member], shorter=chance,
        )
        return pa.table(dealt | {"home": pa.array(np.full(len(dealt["bucket"]), home, np.int32))}).select(_names(_FOLLOWERS))

    return run


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted keys are in a sorted array, and where."""
    at = np.searchsorted(keys, wanted)
    hit = np.flatnonzero(np.append(keys, np.uint64(0))[at] == wanted)
    hit = hit[at[hit] < len(keys)]
    return hit, at[hit]


def _find_chances(share: Callable | None):
    """Complete a bucket's followers; without a chance in the shorter context, that one was not chosen and they are left out."""

    def run(followers: pa.Table, held: pa.Table) -> pa.Table:
        keys = _entries(held["sequences"], np.uint64)
        chances = share(_entries(held["counts"], np.int64)) if share else _entries(held["chances"], np.float64)
        order = np.argsort(keys)
        columns = {c: _entries(followers[c], np.uint64) for c in ("grams", "contexts", "parents", "counts", "seen")}
        shorter = _entries(followers["shorter"], np.float64)
        hit, at = _find(keys[order], columns["parents"])
        shorter[hit] = chances[order[at]]
        kept = np.flatnonzero(~np.isnan(shorter))
        home = np.repeat(followers["home"].to_numpy(), _sizes(followers["grams"], np.uint64))
        dealt = _deal(home[kept], shorter=shorter[kept], **{c: column[kept] for c, column in columns.items()})
        return pa.table(dealt | {"home": dealt["bucket"]}).select(_names(_FOLLOWERS))

    return run


def _choose_contexts(buckets: int):
    def run(table: pa.Table) -> pa.Table:
        """Weights of a bucket's contexts that diverge from the shorter ones, and of the tokens after them."""
        gram, context = (_entries(table[c], np.uint64) for c in ("grams", "contexts"))
        count, seen = (_entries(table[c], np.int64) for c in ("counts", "seen"))
        shorter = _entries(table["shorter"], np.float64)
        contexts, first, member = np.unique(context, return_index=True, return_inverse=True)
        rest = (1 - np.bincount(member, (count - DISCOUNT) / seen, len(contexts)))[member]
        chance = (count - DISCOUNT) / seen + rest * shorter
        # all other tokens have the chance that the shorter context gives them, times the rest
        others = seen[first] - np.bincount(member, count)
        gain = np.bincount(member, count * np.log(chance / shorter)) + others * np.log(np.maximum(rest[first], 1e-300))
        stays = (gain >= LEAST_GAIN) & (rest[first] > 0)
        own, first = np.flatnonzero(stays[member]), first[stays]
        weight = np.log10(chance[own] / (rest[own] * shorter[own]))
        return pa.concat_tables([
            _weights(buckets, False, gram[own], count[own], chance[own], weight),
            _weights(buckets, True, contexts[stays], seen[first], np.full(len(first), np.nan), np.log10(rest[first])),
        ])

    return run


def _weights(buckets: int, context: bool, sequences: np.ndarray, counts: np.ndarray, chances: np.ndarray, weights: np.ndarray) -> pa.Table:
    dealt = _deal(_bucket(sequences, buckets), sequences=sequences, counts=counts, chances=chances, weights=weights)
    return pa.table(dealt | {"context": pa.array(np.full(len(dealt["bucket"]), context))}).select(_names(_WEIGHTS))


def _sort_weights(buckets: int):
    def run(table: pa.Table) -> pa.Table:
        """The weights of a bucket from contexts of all lengths, sorted by sequence."""
        columns = [_entries(table[c], kind) for c, kind in (("sequences", np.uint64), ("counts", np.int64), ("chances", np.float64), ("weights", np.float64))]
        order = np.argsort(columns[0])
        return _weights(buckets, table["context"][0].as_py(), *(column[order] for column in columns))

    return run


def _list_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        sequences, counts = (_entries(table[c], np.int64) for c in ("sequences", "counts"))
        chances, weights = (_entries(table[c], np.float64) for c in ("chances", "weights"))
        columns = [pa.array(sequences), pa.array(counts), pa.array(chances, mask=np.isnan(chances)), pa.array(weights)]
        yield pa.RecordBatch.from_arrays(columns, names=["sequence", "count", "chance", "weight"])


class _Lookup:
    """Positions of 64-bit keys in a sorted array, found for many keys at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(0))
        self.bits = max(1, int(4 * len(keys)).bit_length())
        self.first = np.searchsorted(keys >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1)).astype(np.int32)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        slot = wanted >> np.uint64(64 - self.bits)
        at, end = self.first[slot], self.first[slot + np.uint64(1)]
        found = np.where((at < end) & (self.keys[at] == wanted), at, -1)
        left = np.flatnonzero((found < 0) & (at + 1 < end))
        while len(left):
            at[left] += 1
            hit = self.keys[at[left]] == wanted[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit & (at[left] + 1 < end[left])]
        return found


@dataclass
class SuffixTree:
    """A fitted tree, and the corpus counts that scores rest on."""

    counts: DataFrame  # all training tokens by hash and their counts, by bucket
    train_tokens: int
    distinct: int
    words: np.ndarray  # common tokens, sorted, and their probabilities
    shares: np.ndarray
    branches: DataFrame | None = None  # the entries of ``weights``, by bucket
    frequent: np.ndarray | None = None  # frequent sequences, sorted, and the sums of their weights
    sums: np.ndarray | None = None

    @property
    def weights(self) -> DataFrame:
        """``sequence, count, chance, weight``: a token after a context, with its chance there, or
        (``chance`` null) a context, with the log10 share that it leaves to the shorter one."""
        return self.branches.mapInArrow(_list_weights, "sequence long, count long, chance double, weight double")


def _share(total: int, distinct: int, count: np.ndarray) -> np.ndarray:
    """Chances of tokens by their counts alone."""
    return (count + 0.5) / (total + 0.5 * (distinct + 1))


def fit(docs: DataFrame) -> SuffixTree:
    """Learn a tree from the whole texts of ``docs``."""
    with free_shuffles(docs.sparkSession):
        return _fit(docs)


def _fit(docs: DataFrame) -> SuffixTree:
    spark, texts = docs.sparkSession, docs.select("text")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = settle(texts.mapInArrow(_count_words(buckets), _COUNTS).groupBy("bucket").applyInArrow(_add_counts, f"{_COUNTS}, total long, distinct long"))
    total, distinct = counts.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    common = counts.mapInArrow(_at_least(COMMON_SHARE * total, "counts"), "sequence long, counts long").toArrow()
    words, word_counts = common["sequence"].to_numpy().view(np.uint64), common["counts"].to_numpy()
    order, share = np.argsort(words), partial(_share, total, distinct)
    tree = SuffixTree(counts, total, distinct, words[order], share(word_counts[order]))

    often, ranks, chosen, levels = _filter(counts, LEAST_COUNT), _Ranks(tree.words, tree.shares), None, []
    with ExitStack() as opened:
        for length in range(2, DEPTH + 2):
            with sent(spark, (ranks, often, chosen)) as shared:
                packed = texts.mapInArrow(_list_followers(length, buckets, shared), _PACKED)
                followers = packed.groupBy("bucket").applyInArrow(_count_followers(buckets, shared), _FOLLOWERS)
                with settled(followers) as listed:
                    chances = levels[-1].where("not context") if levels else counts
                    complete = listed.where("bucket >= 0").groupBy("bucket").cogroup(chances.groupBy("bucket")).applyInArrow(_find_chances(None if levels else share), _FOLLOWERS)
                    complete = complete.unionByName(listed.where("bucket < 0"))
                    levels.append(opened.enter_context(settled(complete.groupBy("home").applyInArrow(_choose_contexts(buckets), _WEIGHTS))))
            if length <= DEPTH:
                chosen = _filter(levels[-1].where("context"))
        tree.branches = settle(reduce(DataFrame.unionByName, levels).groupBy("bucket", "context").applyInArrow(_sort_weights(buckets), _WEIGHTS))
    frequent = tree.branches.mapInArrow(_at_least(FREQUENT_SHARE * total, "weights"), "sequence long, weights long").toArrow()
    tree.frequent, member = np.unique(frequent["sequence"].to_numpy().view(np.uint64), return_inverse=True)
    # one that is a context and also follows one has two weights
    tree.sums = np.bincount(member, frequent["weights"].to_numpy().view(np.float64), len(tree.frequent))
    return tree


_WANTED = "bucket int, block long, documents int, words binary, word_owners binary, sequences binary, owners binary, sums binary"
_FOUND = "block long, known binary, base binary, added binary, sums binary"


def _list_sequences(buckets: int, shared: Broadcast):
    """Rare words and sequences of blocks of documents, by the buckets that hold their weights.

    What common words and frequent sequences add is summed here; the sums and
    the documents' ids travel with the block's first row.
    """

    def packed(held: list, block: int) -> pa.RecordBatch:
        sums = np.concatenate([h[0] for h in held], axis=1)
        first = np.cumsum([0, *(h[0].shape[1] for h in held)])
        # blocks of equal documents need different names
        name = blake2b(sums.tobytes() + block.to_bytes(8, "little"), digest_size=8).digest()
        rows = {"bucket": np.arange(buckets, dtype=np.int32)}
        for k, (keys, owners) in enumerate((("words", "word_owners"), ("sequences", "owners")), 1):
            wanted = np.concatenate([h[k][0] for h in held])
            owner = np.concatenate([h[k][1] + np.uint32(at) for h, at in zip(held, first, strict=False)])
            order = np.argsort(wanted)
            wanted, owner = wanted[order], owner[order]
            edges = np.searchsorted(_bucket(wanted, buckets), np.arange(buckets + 1))
            rows |= {keys: _cut(wanted, edges), owners: _cut(owner, edges)}
        return pa.RecordBatch.from_pydict({
            **rows, "block": np.full(buckets, int.from_bytes(name, "little", signed=True)), "documents": np.full(buckets, sums.shape[1], np.int32),
            "sums": pa.array([sums.tobytes()] + [None] * (buckets - 1), pa.binary()),
        }).select(_names(_WANTED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_held, shares, unseen, frequent_held, sums_held, filter_held = shared.value
        common, frequent = _Lookup(words_held), _Lookup(frequent_held)
        logs = np.append(np.log10(shares), np.log10(unseen))
        held, total, block = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch["id"].to_numpy()
            for words in words_of(batch["text"], LOWER, BLOCK_BYTES):
                tokens, bounds = _tokens(words)
                k = len(words)
                owner = np.repeat(np.arange(k, dtype=np.uint32), np.diff(bounds))
                at = common.find(tokens)
                rare, base = np.flatnonzero(at < 0), np.bincount(owner, logs[at], k)
                added, wanted = np.zeros(k), []
                for n in range(1, DEPTH + 2):
                    starts = _starts(bounds, n)
                    keys = _sequences(tokens, n)[starts]
                    left = np.flatnonzero(_passes(filter_held, keys))
                    keys, own = keys[left], owner[starts[left]]
                    place = frequent.find(keys)
                    often = place >= 0
                    added += np.bincount(own[often], sums_held[place[often]], k)
                    wanted.append((keys[~often], own[~often]))
                known = np.bincount(owner, at >= 0, k).astype(np.int64)
                sums = np.stack([ids[words.row : words.row + k], np.diff(bounds), known, base.view(np.int64), added.view(np.int64)])
                held.append((sums, (tokens[rare], owner[rare]), tuple(map(np.concatenate, zip(*wanted, strict=True)))))
                total += len(tokens)
                if total >= TASK_TOKENS // 2:
                    yield packed(held, block)
                    held, total, block = [], 0, block + 1
        if held:
            yield packed(held, block)

    return run


def _look_up(share: Callable):
    def run(wanted: pa.Table, held: pa.Table) -> pa.Table:
        """What a bucket's words and sequences add to the documents of each block."""
        documents = wanted["documents"].to_numpy().astype(np.int64)
        first = np.cumsum(np.append(0, documents))

        def places(owners: str) -> np.ndarray:
            return np.repeat(first[:-1], _sizes(wanted[owners], np.uint32)) + _entries(wanted[owners], np.uint32)

        words, word_owners = _entries(wanted["words"], np.uint64), places("word_owners")
        sequences, owners = _entries(wanted["sequences"], np.uint64), places("owners")
        known, base, added = np.zeros((3, first[-1]))
        for row in held.to_batches(max_chunksize=1):
            row = pa.Table.from_batches([row])
            keys = _entries(row["sequences"], np.uint64)
            if row["counts"].null_count:
                hit, at = _find(keys, sequences)
                added += np.bincount(owners[hit], _entries(row["weights"], np.float64)[at], first[-1])
            else:
                hit, at = _find(keys, words)
                known += np.bincount(word_owners[hit], minlength=first[-1])
                base += np.bincount(word_owners[hit], np.log10(share(_entries(row["counts"], np.int64)) / share(0))[at], first[-1])
        return pa.table({"block": wanted["block"], "known": _cut(known, first), "base": _cut(base, first), "added": _cut(added, first), "sums": wanted["sums"]})

    return run


_SCORES = "id long, n_tokens long, n_known long, base_score double, score double"


def _add_up(table: pa.Table) -> pa.Table:
    """Scores of a block's documents from the sums of all buckets."""
    ids, tokens, known, base, added = _entries(table["sums"], np.int64).reshape(5, -1)
    more = [_entries(table[c], np.float64).reshape(-1, len(ids)).sum(axis=0) for c in ("known", "base", "added")]
    base = base.view(np.float64) + more[1]
    return pa.table([ids, tokens, known + more[0].astype(np.int64), base, base + added.view(np.float64) + more[2]], names=_names(_SCORES))


def score(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Log10 probabilities of whole texts.

    ``docs`` needs ``doc_id`` and ``text``.  Returns, for each row, ``id``,
    ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training),
    ``base_score`` (by single-token frequencies) and ``score`` (by the tree).
    A null or empty text has one token, the end.  Unseen words share one
    chance, so the probabilities of all tokens after a context add up to 1.

    Documents take turns, as their sequences need more room than their texts.
    The tree is dealt to its buckets once for all turns.
    """
    spark, share = docs.sparkSession, partial(_share, tree.train_tokens, tree.distinct)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed, passes = docs.select(row_key()[0], "text"), min(PASSES, 1 + docs.count() // PASS_DOCUMENTS)
    entries = tree.counts.selectExpr("bucket", "sequences", "counts", "cast(null as binary) as weights").unionByName(
        tree.branches.selectExpr("bucket", "sequences", "cast(null as binary) as counts", "weights")
    )
    with ExitStack() as opened:
        opened.enter_context(free_shuffles(spark))
        held = opened.enter_context(dealt(entries, buckets, "bucket"))
        known = _filter(held.where("weights is not null"))
        shared = opened.enter_context(sent(spark, (tree.words, tree.shares, share(0), tree.frequent, tree.sums, known)))

        def scored(own: DataFrame) -> DataFrame:
            wanted = own.mapInArrow(_list_sequences(buckets, shared), _WANTED)
            found = wanted.groupBy("bucket").cogroup(held.groupBy("bucket")).applyInArrow(_look_up(share), _FOUND)
            return settle(found.groupBy("block").applyInArrow(_add_up, _SCORES))

        return reduce(DataFrame.unionByName, [scored(keyed.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn)) for turn in range(passes)])
