"""Compare the words of a corpus's sources, language by language.

Each language keeps the terms that enough of its documents hold.  They are
sorted, cut into ranges and built into transducers, which number them in
order.  All texts are then read again through the transducers, which count the
terms of every source by number.  From the smoothed shares of each term follow
the distance between any two sources of a language, and the terms that a
source uses more than its language does.

Transducers go to the executors in blocks of a bounded number of terms, one
block after another, so vocabularies of any size fit.  All shares are whole
numbers (parts of ``SCALE``), and results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocount.llm.rows import settle
from geocount.llm.transducer import Transducer, build
from geocount.llm.words import LOWER, Words, mix, words_of

LEAST_DOCUMENTS = 30  # of a language that hold a term it keeps
SCALE = 1_000_000_000
PRIOR = 5  # added to each count
TOP_TERMS = 50
RANGE_TERMS = 250_000  # terms of one transducer
BLOCK_TERMS = 2_000_000  # terms sent to the executors at once
PAIR_TERMS = 8192  # terms over which one task compares the sources of a language

#: Lower case, with all ASCII characters but letters as white space.
TERMS = LOWER.copy()
TERMS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _distinct(words: Words, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups, word positions and counts of the different words of each group; ``groups`` has each word's."""
    _, first, counts = np.unique(words.hashes ^ mix(groups.astype(np.uint64) + np.uint64(1)), return_index=True, return_counts=True)
    return groups[first], first, counts


def _strings(words: Words, at: np.ndarray) -> pa.Array:
    lengths = (words.ends - words.starts)[at]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    data = words.data[np.repeat(words.starts[at] - offsets[:-1], lengths) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms with the number of documents that hold them, by language, for blocks of documents."""
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        codes = languages.indices.to_numpy()
        for words in words_of(batch["text"], TERMS):
            rows, at, _ = _distinct(words, np.repeat(np.arange(len(words)), np.diff(words.bounds)))
            order = np.argsort(at)
            rows, at = rows[order], at[order]
            own = Words(words.row, words.data, words.offsets, words.starts[at], words.ends[at], words.hashes[at], words.bounds)
            groups, at, documents = _distinct(own, codes[words.row + rows])
            yield pa.RecordBatch.from_arrays([languages.dictionary.take(pa.array(groups)), _strings(own, at), pa.array(documents)], names=["lang", "term", "documents"])


def kept_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, term, ordinal``: the terms that enough documents of each language hold, numbered in order of their bytes.

    An ordinal's upper half is the number of the term's range.
    """
    found = docs.select("lang", "text").mapInArrow(_list_terms, "lang string, term string, documents long")
    kept = settle(found.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents))
    ranges = max(1, -(-kept.count() // RANGE_TERMS))
    key = F.concat("lang", F.lit("\0"), "term")
    cut = settle(kept.select("lang", "term", key.alias("key")).repartitionByRange(ranges, "key").withColumn("range", F.spark_partition_id()))
    place = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    return settle(cut.select("lang", "term", "key", "range", (F.shiftleft(F.col("range").cast("long"), 32) + place).alias("ordinal")))


_BUILT = "range long, terms long, arcs binary, targets binary, passed binary, ends binary, root long"


def _build(table: pa.Table) -> pa.Table:
    keys = sorted(key.encode() for key in table["key"].to_pylist())
    made = build(keys)
    parts = made.arcs, made.targets, made.passed, made.ends
    columns = [table["range"][0].as_py()], [len(keys)], *([part.tobytes()] for part in parts), [made.root]
    return pa.table([pa.array(c) for c in columns], names=[c.split()[0] for c in _BUILT.split(", ")])


def _load(row) -> tuple[int, Transducer]:
    kinds = {"arcs": np.int64, "targets": np.int32, "passed": np.int32, "ends": np.bool_}
    return row.range << 32, Transducer(*(np.frombuffer(row[name], kind) for name, kind in kinds.items()), row.root)


def _count_through(transducers: list[tuple[int, Transducer]]):
    """Count the terms that the transducers hold, by language and source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
            codes = languages.indices.to_numpy().astype(np.int64)
            groups = codes * len(sources.dictionary) + sources.indices.to_numpy()
            begins = [np.frombuffer(f"{lang}\0".encode(), np.uint8) for lang in languages.dictionary.to_pylist()]
            data, size = np.concatenate([*begins, np.empty(0, np.uint8)]), np.cumsum([0, *map(len, begins)])
            roots = [transducer.walk(data, size[:-1], size[1:], np.full(len(begins), transducer.root)) for _, transducer in transducers]
            for words in words_of(batch["text"], TERMS):
                owner, at, counts = _distinct(words, np.repeat(groups[words.row : words.row + len(words)], np.diff(words.bounds)))
                lang, source = np.divmod(owner, max(len(sources.dictionary), 1))
                ordinals = np.full(len(at), -1)
                for (first, transducer), (states, passed) in zip(transducers, roots, strict=True):
                    found = transducer.ordinals(words.data, words.starts[at], words.ends[at], states[lang])
                    ordinals = np.where(found >= 0, first + passed[lang] + found, ordinals)
                held = np.flatnonzero(ordinals >= 0)
                columns = [languages.dictionary.take(pa.array(lang[held])), sources.dictionary.take(pa.array(source[held])), pa.array(ordinals[held]), pa.array(counts[held])]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "ordinal", "count"])

    return run


def count_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, source, ordinal, count``: occurrences of the kept terms in the texts of each source."""
    schema = "lang string, source string, ordinal long, count long"
    built = settle(terms.select("range", "key").groupBy("range").applyInArrow(_build, _BUILT))
    blocks, size = [[]], 0
    for row in built.select("range", "terms").orderBy("range").collect():
        if size + row.terms > BLOCK_TERMS and blocks[-1]:
            blocks, size = [*blocks, []], 0
        blocks[-1].append(row.range)
        size += row.terms
    texts = docs.select("lang", "source", "text")
    found = [
        settle(
            texts.mapInArrow(_count_through([_load(row) for row in built.where(F.col("range").isin(block)).collect()]), schema)
            .groupBy("lang", "source", "ordinal").agg(F.sum("count").alias("count"))
        )
        for block in blocks
    ]
    return reduce(DataFrame.unionByName, found)


def _share(count: Column) -> Column:
    """``1 + floor(SCALE * (count + PRIOR) / (total + PRIOR * kept))``, without overflow; null if no term is kept."""
    above = (count + PRIOR).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (F.col("total") + PRIOR * F.col("kept")).cast("decimal(30,0)")
    return F.when(F.col("kept") > 0, F.lit(1) + F.call_function("div", above, F.nullif(below, F.lit(0).cast("decimal(30,0)"))))


def _add_distances(counted: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances of all pairs of a language's sources over some of its terms."""
    names = sources["source"].to_pylist()
    order = sorted(range(len(names)), key=lambda i: names[i].encode())
    row = {names[i]: k for k, i in enumerate(order)}
    unseen = sources["unseen"].fill_null(0).to_numpy()[order]
    terms, column = np.unique(counted["ordinal"].to_numpy(), return_inverse=True)
    rows, share = np.array([row[s] for s in counted["source"].to_pylist()], np.int64), counted["share"].to_numpy()
    total, step = np.zeros((len(names), len(names)), np.int64), max(1, (1 << 23) // max(len(names), 1))
    for first in range(0, len(terms), step):
        part = (column >= first) & (column < first + step)
        shares = np.repeat(unseen[:, None], min(step, len(terms) - first), axis=1)
        shares[rows[part], column[part] - first] = share[part]
        for k in range(len(names) - 1):
            total[k, k + 1 :] += np.abs(shares[k + 1 :] - shares[k]).sum(axis=1)
    a, b = np.triu_indices(len(names), 1)
    sorted_names = pa.array([names[i] for i in order], pa.string())
    return pa.table({
        "lang": pa.array([sources["lang"][0].as_py()] * len(a), pa.string()),
        "source": sorted_names.take(pa.array(a)), "item": sorted_names.take(pa.array(b)), "value": total[a, b],
    })


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between sources, and the terms that each uses most above its language's share.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as empty
    strings.  Returns ``lang, source, part, item, value, rank``.  In part
    ``pair``, ``item`` is another source of the language and ``value`` the sum of
    the differences between their shares over all kept terms.  In part
    ``term``, ``item`` is a term and ``value`` how far its share in the source
    exceeds that in the language, for the first ``top_terms``.  Ranks go by
    value from the largest, then by the bytes of the item.

    A language without kept terms has distances of 0 and no terms.  Sources
    with no text still have distances.  Repeated rows count each time.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    terms = kept_terms(docs, least_documents)
    counts = count_terms(docs, terms)
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = settle(
        docs.select("lang", "source").distinct().join(kept, "lang", "left").join(totals, ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("kept", F.lit(0)).alias("kept"), F.coalesce("total", F.lit(0)).alias("total"))
    )
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "ordinal", _share(F.col("count")).alias("share"))

    blocks = F.greatest(F.ceil(F.col("kept") / PAIR_TERMS), F.lit(1))
    placed = counts.join(groups, ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("ordinal"), blocks).alias("block"), "source", "ordinal", _share(F.col("count")).alias("share")
    )
    sources = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "source", _share(F.lit(0)).alias("unseen"))
    distances = (
        placed.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block"))
        .applyInArrow(_add_distances, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    distances = distances.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("turn")).select(
        "lang", F.when(F.col("turn"), F.col("item")).otherwise(F.col("source")).alias("source"),
        F.when(F.col("turn"), F.col("source")).otherwise(F.col("item")).alias("item"), "value",
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    pairs = distances.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))

    overall = groups.groupBy("lang", "kept").agg(F.sum("total").alias("total"))
    usual = (
        counts.groupBy("lang", "ordinal").agg(F.sum("count").alias("count")).join(overall, "lang")
        .select("lang", "ordinal", _share(F.col("count")).alias("usual"))
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "ordinal")
    above = (
        shares.join(usual, ["lang", "ordinal"]).where("share > usual").select("lang", "source", "ordinal", (F.col("share") - F.col("usual")).alias("value"))
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
    )
    above = above.join(terms.select("ordinal", F.col("term").alias("item")), "ordinal")
    return pairs.unionByName(above.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
