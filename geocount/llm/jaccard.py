"""Link documents whose sets of word shingles are nearly equal.

The join is exact and works on groups.  Shingles are ordered from rare to
common; two sets can only be similar enough if they share one of their first
few shingles, their prefix.  Documents with the same prefix and size form one
group.  Groups that share a prefix shingle are compared by size, and
their members by a bitmap that gives a lower bound of two sets' difference.
What remains is verified on the full sets, and only links that hold count.

A bitmap tells little about a set much larger than itself.  So large sets are
cut into pieces by the shingles' hashes: if two sets are similar enough, so are
their pieces in at least one place.  Prefixes and bitmaps are those of pieces.

Every list of groups or members yields links that connect it, not all of its
pairs, so many near copies of one text cost rows in proportion to their number.
Lists too long for one task are cut into blocks that are compared two by two.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.llm.frequency import frequency_classes
from geocount.llm.rows import free_shuffles, row_key, settle, settled
from geocount.llm.words import LOWER, mix, pack, shingles_of, unpack, words_of
from geocount.operators.graph import star_edges

RANK_BITS = 21  # word frequencies are kept by that many bits of the word's hash
BITMAP_BYTES = 128
PIECE_BITS = 9  # a piece has about half to all of 2**9 shingles
LIST_ROWS = 8192  # rows of one shingle's list that one task compares
PASSES = 4  # at most, in which shingles are listed, so that only a part of them is on disk at a time
PASS_GROUPS = 100_000  # groups for each pass, while there are fewer passes
BLOCK_SETS = 256  # sets of one cluster that one task compares with as many others


_SETS = "id long, n long, one long, two long, whole boolean, part int, size long, head long, prefix binary, bits binary"


def _pieces(own: np.ndarray, mixed: np.ndarray, share: tuple[int, int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A set's pieces with their numbers, for each number of pieces that it or a smaller similar set is cut into.

    The pieces of a set that is cut into k have the numbers from k to 2 * k - 1.
    """
    part, whole = share
    least, most = (max(0, (n - 1).bit_length() - PIECE_BITS) for n in (-(part * len(own) // -whole), len(own)))
    for level in range(least, most + 1):
        if not level:
            yield 1, own, mixed
            continue
        place = (mixed >> np.uint64(64 - level)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        edges = np.searchsorted(place[order], np.arange((1 << level) + 1))
        for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if a < b:
                yield (1 << level) + k, own[order[a:b]], mixed[order[a:b]]


def _describe_sets(width: int, share: tuple[int, int], ranks: np.ndarray):
    """A row for each piece of a document's set; ``whole`` marks one row of each document."""
    part, whole = share

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for words in words_of(batch["text"], LOWER):
                rows = []
                for row, own in enumerate(shingles_of(words, width, ranks), words.row):
                    mixed = mix(own)
                    one, two = (int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (mixed, mix(mixed)))
                    first = True
                    for number, piece, hashes in _pieces(own, mixed, share):
                        n = len(piece)
                        prefix = piece[: n + part * n // -whole + 1] if n else piece
                        odd = np.bincount(hashes & np.uint64(8 * BITMAP_BYTES - 1), minlength=8 * BITMAP_BYTES) & 1
                        head = int(mix(prefix).sum(dtype=np.uint64).astype(np.int64))
                        rows.append((ids[row], len(own), one, two, first, number, n, head, prefix.tobytes(), np.packbits(odd.astype(np.uint8)).tobytes()))
                        first = False
                types = (*[pa.int64()] * 4, pa.bool_(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=[c.split()[0] for c in _SETS.split(", ")]
                )

    return run


_ENTRIES = "bucket int, shingles binary, groups binary, parts binary, sizes binary, common boolean"


def _list_prefixes(buckets: int, turn: int, passes: int):
    """Packed entries (shingle, group, number of the piece, size of the set) by bucket, of the shingles whose turn it is.

    Entries of shingles of common words are marked, as their lists are long.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = [np.frombuffer(p, np.uint64) for p in batch["prefix"].to_pylist()]
            if not prefixes:
                continue
            shingles, lengths = np.concatenate(prefixes), [len(p) for p in prefixes]
            entries = [shingles, *(np.repeat(batch[c].to_numpy().astype(t), lengths) for c, t in (("group", np.int64), ("part", np.uint32), ("n", np.uint32)))]
            own = (mix(shingles) >> np.uint64(32)) % np.uint64(passes) == turn
            entries = [x[own] for x in entries]
            common = _blocks(entries[0]) > 1
            rows = [(i % buckets, *(pack(x[common][i::buckets]) for x in entries), True) for i in range(min(buckets, int(common.sum())))]
            entries = [x[~common] for x in entries]
            where = mix(entries[0]) % np.uint64(buckets)
            order = np.lexsort((entries[0], where))
            entries, edges = [x[order] for x in entries], np.searchsorted(where[order], np.arange(buckets + 1))
            rows += [(i, *(pack(x[a:b]) for x in entries), False) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b]
            types = (pa.int32(), *[pa.binary()] * 4, pa.bool_())
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[c.split()[0] for c in _ENTRIES.split(", ")])

    return run


def _blocks(shingles: np.ndarray) -> np.ndarray:
    """Blocks for a shingle's list, from an upper bound of its length."""
    longest = np.exp2((shingles >> np.uint64(56)).astype(np.float64) / 4)
    return np.ceil(longest / LIST_ROWS).astype(np.int64)


def _similar_enough(share: tuple[int, int], n: np.ndarray, m: np.ndarray, difference: np.ndarray) -> np.ndarray:
    """If sets of sizes n and m may differ in that many elements: part <= whole * common / all."""
    part, whole = share
    return whole * (n + m - difference) >= part * (n + m + difference)


def _shared_entries(share: tuple[int, int]):
    def run(table: pa.Table) -> pa.Table:
        """Entries of shingles that another group, of sets with a size near enough, has in the same piece's prefix."""
        rows = table.to_pylist()
        columns = ("shingles", np.uint64), ("groups", np.int64), ("parts", np.uint32), ("sizes", np.uint32)
        shingles, groups, parts, sizes = (np.concatenate([unpack(r[c], t) for r in rows]) for c, t in columns)
        keep = np.repeat([r["common"] for r in rows], [len(r["groups"]) // 8 for r in rows])
        order = np.lexsort((sizes, parts, shingles))
        ordered, place, n = shingles[order], parts[order], sizes[order].astype(np.int64)
        same = (ordered[1:] == ordered[:-1]) & (place[1:] == place[:-1]) & _similar_enough(share, n[:-1], n[1:], n[1:] - n[:-1])
        keep[order[1:][same]] = True
        keep[order[:-1][same]] = True
        shingles = shingles[keep]
        return pa.table({"shingle": shingles.view(np.int64), "group": groups[keep], "part": parts[keep].astype(np.int32), "blocks": _blocks(shingles)})

    return run


def _connect_lists(share: tuple[int, int]):
    def run(table: pa.Table) -> pa.Table:
        lists, nodes, sizes, held = (table[c].to_numpy() for c in ("list", "node", "n", "size"))
        order = np.lexsort((nodes, sizes, lists))
        lists, nodes, sizes, held = lists[order], nodes[order], sizes[order], held[order]
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(lists), -1)[order]
        same = np.concatenate([[False], (lists[1:] == lists[:-1]) & (nodes[1:] == nodes[:-1])])[: len(lists)]
        # the root of each row's part: the first of its rows
        roots, found, lag = np.maximum.accumulate(np.where(same, 0, np.arange(len(lists)))), [], 1
        live = np.arange(len(lists) - 1)
        while len(live):
            live = live[live + lag < len(lists)]
            # sorted by size: when the next one is too large, so are those after it
            live = live[(lists[live] == lists[live + lag]) & _similar_enough(share, sizes[live], sizes[live + lag], sizes[live + lag] - sizes[live])]
            a = live[roots[live] != roots[live + lag]]
            difference = np.bitwise_count(bits[a] ^ bits[a + lag]).sum(axis=1, dtype=np.int64)
            a = a[_similar_enough(share, held[a], held[a + lag], difference)]
            merged = len(a) > 0
            while len(a):
                # each root joins one smaller root, so every pair that is given merges two parts
                one, two = roots[a], roots[a + lag]
                high, at = np.unique(np.maximum(one, two), return_index=True)
                found.append(np.stack([nodes[a[at]], nodes[a[at] + lag]]))
                roots[high] = np.minimum(one, two)[at]
                while (roots[roots] != roots).any():
                    roots = roots[roots]
                a = a[roots[a] != roots[a + lag]]
            if merged:  # lists in one part are done
                apart = np.zeros(len(lists), bool)
                first = np.searchsorted(lists, lists)
                apart[first[roots != roots[first]]] = True
                live = live[apart[first[live]]]
            lag += 1
        pairs = np.unique(np.sort(np.concatenate([np.empty((2, 0), np.int64), *found], axis=1), axis=0), axis=1)
        return pa.table({"src": pairs[0], "dst": pairs[1]})

    return run


def _common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from lists of the sets that hold each shingle."""
    k = len(sets)
    values, owner = np.concatenate(sets), np.repeat(np.arange(k), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]]))
    held = np.bincount(column)
    common = np.zeros((k, k), np.float32)
    often = held >= 16
    place = np.cumsum(often) - 1
    wide = often[column]
    columns, owners = place[column[wide]], owner[wide]
    for begin in range(0, int(often.sum()), 8192):
        a, b = np.searchsorted(columns, (begin, begin + 8192))
        dense = np.zeros((k, 8192), np.float32)
        dense[owners[a:b], columns[a:b] - begin] = 1
        common += dense @ dense.T
    column, owner = column[~wide], owner[~wide]
    pairs, lag = np.zeros(k * k, np.int64), 1
    live = np.arange(len(column))
    while len(live):
        live = live[live + lag < len(column)]
        live = live[column[live] == column[live + lag]]
        pairs += np.bincount(owner[live] * k + owner[live + lag], minlength=k * k)
        lag += 1
    pairs = pairs.reshape(k, k)
    return common.astype(np.int64) + pairs + pairs.T


def _verify(width: int, share: tuple[int, int]):
    def run(table: pa.Table) -> pa.Table:
        clusters, nodes = table["cluster"].to_numpy(), table["node"].to_numpy()
        sets = [own for words in words_of(table["text"].combine_chunks(), LOWER) for own in shingles_of(words, width)]
        order = np.lexsort((nodes, clusters))
        cuts = np.flatnonzero(np.concatenate([[True], clusters[order][1:] != clusters[order][:-1]]))
        found = []
        for own in np.split(order, cuts[1:]):
            sizes = np.array([len(sets[i]) for i in own])
            common = _common_counts([sets[i] for i in own])
            linked = _similar_enough(share, sizes[:, None], sizes[None, :], sizes[:, None] + sizes[None, :] - 2 * common)
            linked &= (sizes[:, None] > 0) & (sizes[None, :] > 0)
            waiting = set(range(len(own)))
            while waiting:  # a spanning tree of each part
                front = [waiting.pop()]
                while front:
                    i = front.pop()
                    near = [j for j in np.flatnonzero(linked[i]).tolist() if j in waiting]
                    waiting.difference_update(near)
                    front += near
                    found += [(nodes[own[i]], nodes[own[j]]) for j in near]
        src, dst = zip(*found, strict=True) if found else ([], [])
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return run


def _near_members(groups: DataFrame, members: DataFrame, share: tuple[int, int], buckets: int, turn: int, passes: int) -> DataFrame:
    """Links between sets that may be similar enough, by the shingles whose turn it is."""
    entries = (
        groups.select("group", "part", "n", "prefix").mapInArrow(_list_prefixes(buckets, turn, passes), _ENTRIES)
        .groupBy("bucket").applyInArrow(_shared_entries(share), "shingle long, group long, part int, blocks long")
    )
    block, other = F.pmod(F.xxhash64("group"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    lists = (
        entries.select("shingle", "group", "part", block.alias("i"), other.alias("j"))
        .select("group", "part", F.xxhash64("shingle", "part", F.least("i", "j"), F.greatest("i", "j")).alias("list"))
        .join(members, ["group", "part"])
        .withColumn("bucket", F.pmod("list", F.lit(4 * buckets)))
    )
    return lists.groupBy("bucket").applyInArrow(_connect_lists(share), "src long, dst long")


def similar_documents(docs: DataFrame, width: int = 5, share: tuple[int, int] = (80, 100)) -> DataFrame:
    """Components of documents linked by the similarity of their shingle sets.

    ``docs`` needs ``doc_id`` and ``text``.  Texts are compared in lower case
    (A to Z) by their distinct shingles of ``width`` words.  Two documents
    link when ``share[1] * common >= share[0] * all`` for the sizes of the
    intersection and the union.  Returns ``id, n_shingles, component_id`` for
    each row, where ``component_id`` is the smallest id reachable by links.

    A text with fewer words than ``width`` has one shingle, its whole
    sequence.  Null and empty texts have none and link with nothing.  A null
    id is given as the smallest long.  Rows that share an id are one document.
    """
    with free_shuffles(docs.sparkSession):
        return _similar_documents(docs, width, share)


def _similar_documents(docs: DataFrame, width: int, share: tuple[int, int]) -> DataFrame:
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(row_key()[0], "text")
    ranks = frequency_classes(docs, lambda words: words.hashes, RANK_BITS, LOWER)
    piece = ["part", "n", "size", "head"]
    with ExitStack() as held:
        with settled(texts.mapInArrow(_describe_sets(width, share, ranks), _SETS)) as sets:
            rows, filled = settle(sets.where("whole").select("id", "n", "one", "two")), sets.where("n > 0")
            groups = held.enter_context(settled(filled.groupBy(*piece).agg(F.min("id").alias("group"), F.first("prefix").alias("prefix"))))
            distinct = filled.groupBy(*piece, "one", "two").agg(F.min("id").alias("node"), F.first("bits").alias("bits"))
            members = distinct.join(groups.select(*piece, "group"), piece).select("group", "part", "node", "n", "size", "bits")
            members = held.enter_context(settled(members))
        passes = min(PASSES, 1 + groups.count() // PASS_GROUPS)
        near = [settle(_near_members(groups, members, share, buckets, turn, passes)) for turn in range(passes)]
        # the members of one group are compared with each other as well
        near.append(members.select(F.col("node").alias("src"), F.col("group").alias("dst")))
        clusters = star_edges(reduce(DataFrame.unionByName, near))
    clusters = clusters.select(F.col("u").alias("node"), F.col("v").alias("cluster"))
    clusters = clusters.unionByName(clusters.select(F.col("cluster").alias("node"), "cluster").distinct())

    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    wanted = (
        clusters.join(sizes, "cluster")
        .select("node", "cluster", "blocks", block.alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
        .withColumn("bucket", F.when(F.col("blocks") == 1, F.pmod("cluster", F.lit(4 * buckets))).otherwise(
            F.xxhash64("cluster", F.least("i", "j"), F.greatest("i", "j"))))
    )
    links = (
        texts.withColumnRenamed("id", "node").join(wanted.select("node", "cluster", "bucket"), "node")
        .groupBy("bucket").applyInArrow(_verify(width, share), "src long, dst long")
    )
    same = ["n", "one", "two"]
    joined = star_edges(links).select(F.col("u").alias("node"), F.col("v").alias("lowest"))
    component = (
        rows.where("n > 0").groupBy(*same).agg(F.min("id").alias("node"))
        .join(joined, "node", "left").select(*same, F.coalesce("lowest", "node").alias("component_id"))
    )
    return rows.join(component, same, "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
