"""Predict how toxic texts are, on an ordered scale.

A cumulative-link model shares one weight per word among all thresholds
between grades: ``P(grade <= j) = sigmoid(threshold[j] - weights * words)``.
Its words are those that tell toxic labelled texts from others, taken as
present or not, so that one insult in a long text weighs as much as in a short
one.  The result is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.llm.words import LETTERS, words_of

FIT_ROWS = 6000  # labelled texts that train the model, half of them toxic if there are enough
LEAST_TEXTS = 4  # training texts that a word of the model occurs in
LEAST_EVIDENCE = 20.0  # chi-squared statistic of a word's association with toxic labels


@dataclass
class SeverityModel:
    words: np.ndarray  # sorted hashes
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; one between each two grades


def grades_by_markers(toxic: np.ndarray, markers: np.ndarray) -> np.ndarray:
    """Severity grades where labels only say toxic or not.

    0 for texts that are not toxic; toxic ones get 1 to 3 for up to one, up to
    three, or more different marker words.
    """
    return np.where(toxic > 0, 1 + (markers > 1) + (markers > 3), 0)


def _distinct_words(column: pa.Array) -> Iterator[np.ndarray]:
    for words in words_of(column, LETTERS):
        for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            yield np.unique(words.hashes[a:b])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [own.tobytes() for own in _distinct_words(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(rows, pa.binary())], names=["toxic", "words"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _fit_ordinal(x: np.ndarray, grades: np.ndarray, rounds: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient descent on the binary loss of every threshold."""
    levels = int(grades.max())
    weights = np.zeros(x.shape[1], np.float32)
    below = (grades[:, None] <= np.arange(levels)).astype(np.float32)
    thresholds = np.linspace(-1, 1, levels) if levels > 1 else np.zeros(1)
    speed = np.zeros(len(weights) + levels)
    for _ in range(rounds):
        wrong = (_sigmoid(thresholds - (x @ weights)[:, None]) - below).astype(np.float32)
        slope = np.append(-(x.T @ wrong.sum(axis=1)) / len(x) + 1e-4 * weights, wrong.mean(axis=0))
        speed = 0.9 * speed - 0.5 * slope
        weights, thresholds = (weights + speed[: len(weights)]).astype(np.float32), np.maximum.accumulate(thresholds + speed[len(weights) :])
    return weights, thresholds


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> SeverityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of the texts in ``docs``.

    At most ``fit_rows`` labels are used, chosen by a hash of the id.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    draw = F.xxhash64(F.lit("fit"), "doc_id")
    picked = [labels.where(F.col("toxic") == t).orderBy(draw, "doc_id").limit(fit_rows // 2) for t in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("text", "toxic")
    rows = texts.mapInArrow(_describe, "toxic int, words binary").toArrow()
    toxic = rows["toxic"].to_numpy()
    sets = [np.frombuffer(w, np.uint64) for w in rows["words"].to_pylist()]
    empty = SeverityModel(np.empty(0, np.uint64), np.empty(0), np.array([50.0]))
    if not toxic.any():
        return empty
    words, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    held, bad = np.bincount(column), np.bincount(column, toxic[owner])
    share, n = toxic.mean(), len(toxic)
    evidence = n * (bad - held * share) ** 2 / np.maximum(held * share * (1 - share) * (n - held), 1e-9)
    chosen = np.flatnonzero((held >= LEAST_TEXTS) & (bad > held * share) & (evidence >= LEAST_EVIDENCE))
    if not len(chosen):
        return empty
    place = np.full(len(words), -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((n, len(chosen)), np.float32)
    inside = place[column] >= 0
    x[owner[inside], place[column[inside]]] = 1
    return SeverityModel(words[chosen], *_fit_ordinal(x, grades_by_markers(toxic, x.sum(axis=1))))


def predict(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, ``severity`` (the expected grade) and ``toxic`` (grade 1 or more is likelier than 0).

    ``docs`` needs ``doc_id`` and ``text``; each row gives one.  Null and
    empty texts are scored like a text without any of the model's words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known = np.append(model.weights, 0.0), np.append(model.words, ~np.uint64(0))
        for batch in batches:
            scores = []
            for words in words_of(batch["text"], LETTERS):
                at = np.searchsorted(model.words, words.hashes)
                hit = np.flatnonzero(known[at] == words.hashes)
                pairs = np.unique(np.stack([np.searchsorted(words.bounds, hit, side="right") - 1, at[hit]]), axis=1)
                scores.append(np.bincount(pairs[0], weights[pairs[1]], len(words)))
            above = 1 - _sigmoid(model.thresholds - np.concatenate(scores or [np.empty(0)])[:, None])
            columns = [batch["doc_id"], pa.array(above.sum(axis=1)), pa.array(above[:, 0] > 0.5)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "severity", "toxic"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, severity double, toxic boolean")
