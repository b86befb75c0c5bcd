"""Identify languages by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of hashed byte trigrams of its lower-case
letters.  Each language's training vectors are clustered, so that a language
written in several registers gets a centroid for each.  A text takes the
language of the centroid with the largest cosine, and is rejected if it lies
farther from that centroid than nearly all training texts did.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.llm.grams import SIZE, trigram_counts, unit
from geocount.llm.words import LETTERS

FIT_ROWS = 2000  # texts that are clustered, spread evenly over the languages
CLUSTERS = 4  # centroids per language
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    least: np.ndarray  # smallest cosine at which a centroid accepts a text
    weights: np.ndarray  # inverse document frequencies


def _vectors(column: pa.Array, weights: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for first, counts in trigram_counts(column, LETTERS):
        yield first, unit(np.log1p(counts) * weights)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SIZE, np.int64)
    for batch in batches:
        for _, counts in trigram_counts(batch["text"], LETTERS):
            total += (counts > 0).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(range(SIZE), pa.int32()), pa.array(total)], names=["gram", "texts"])


def _describe(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [v.tobytes() for _, block in _vectors(batch["text"], weights) for v in block.astype(np.float32)]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(rows, pa.binary())], names=["lang", "vector"])

    return run


def _cluster(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of spherical k-means, begun at texts far from each other, and their least cosines."""
    chosen = [int(np.argmax(vectors @ vectors.sum(axis=0)))]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(10):
        own = np.argmax(vectors @ centroids.T, axis=1)
        centroids = unit(np.stack([vectors[own == i].sum(axis=0) if (own == i).any() else centroids[i] for i in range(len(centroids))]))
    cosines = vectors @ centroids.T
    own = np.argmax(cosines, axis=1)
    least = [np.quantile(cosines[own == i, i], 0.01) - 0.1 if (own == i).any() else 1.0 for i in range(len(centroids))]
    return centroids, np.array(least)


def fit(docs: DataFrame, fit_rows: int = FIT_ROWS, clusters: int = CLUSTERS) -> LanguageModel:
    """Learn from the rows of ``docs`` (``doc_id, text, lang``) whose language and text are not null.

    Document frequencies are those of all rows.  At most about ``fit_rows``
    texts, chosen by a hash of the id, are clustered.
    """
    docs = docs.where("lang is not null and text is not null").select("doc_id", F.lower("text").alias("text"), "lang")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    weights = np.zeros(SIZE)
    for row in docs.select("text").mapInArrow(_document_frequencies, "gram int, texts long").groupBy("gram").agg(F.sum("texts")).collect():
        weights[row[0]] = row[1]
    weights = np.log((1 + sum(sizes.values())) / (1 + weights)) + 0.1
    draw, picked = F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1 << 30)) / (1 << 30), F.lit(False)
    for lang, size in sizes.items():
        picked |= (F.col("lang") == lang) & (draw < fit_rows / len(sizes) / size)
    rows = docs.where(picked).select("lang", "text").mapInArrow(_describe(weights), "lang string, vector binary").toArrow()
    langs = np.array(rows["lang"].to_pylist(), dtype=object)
    vectors = np.frombuffer(b"".join(rows["vector"].to_pylist()), np.float32).reshape(-1, SIZE)
    model = LanguageModel([], np.empty((0, SIZE), np.float32), np.empty(0), weights)
    for lang in sorted(set(langs)):
        centroids, least = _cluster(vectors[langs == lang], clusters)
        model.languages += [lang] * len(centroids)
        model.centroids, model.least = np.concatenate([model.centroids, centroids]), np.concatenate([model.least, least])
    return model


def _identify(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.array(batch["letters"].to_pylist(), bool)
            nearest, score, rejected = [UNKNOWN] * len(batch), np.zeros(len(batch)), np.ones(len(batch), bool)
            for first, vectors in _vectors(batch["text"], model.weights) if model.languages else ():
                cosines = vectors @ model.centroids.T
                best = np.argmax(cosines, axis=1)
                for i in np.flatnonzero(known[first : first + len(best)]):
                    nearest[first + i] = model.languages[best[i]]
                    score[first + i] = min(max(float(cosines[i, best[i]]), 0.0), 1.0)
                    rejected[first + i] = cosines[i, best[i]] < model.least[best[i]]
            columns = [batch["doc_id"], pa.array(nearest), pa.array(score), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "nearest", "score", "rejected"])

    return run


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The nearest language of each text.

    ``docs`` needs ``doc_id`` and ``text``.  Returns, for each row, ``doc_id``,
    ``nearest`` (a learned language), ``score`` (the cosine) and ``rejected``
    (too far from every centroid to be trusted).  A null text, one without a
    letter, and any text if nothing was learned give ``und`` with score 0.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    rows = docs.select("doc_id", F.lower("text").alias("text"), letters)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_identify(model), f"doc_id {kind}, nearest string, score double, rejected boolean")
