"""Classify text quality without labels.

Overlapping rules of thumb vote on each document: good, bad, or no opinion.
Expectation-maximisation over the counts of all vote patterns estimates how
accurate each rule is, and with that the chance that a document with given
votes is good.  These chances then train a linear scorer on hashed byte
trigrams and on the shares that the rules look at, which generalises beyond
the rules' fixed limits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocount.llm.grams import ROWS, SIZE, trigram_counts, unit
from geocount.llm.words import EXACT, Words, rolling, words_of

FIT_ROWS = 3000  # documents that train the scorer
LEAST_QUALITY = 0.5

GOOD_VOTES = (0.05, 0.949, 0.001)  # prior shares of no opinion, good and bad votes on good text

_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#$%&*|<>{}[]=~^_+\\/@!"])
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTERS = _UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 128)

#: Shares that the rules look at: a rule votes good up to the first limit and
#: bad from the second one.
RULES = {
    "symbols": (0.01, 0.04),  # bytes that are symbols
    "capitals": (0.1, 0.3),  # letters that are capitals
    "stutter": (0.03, 0.15),  # words equal to the word before
    "marks": (0.02, 0.15),  # words without a letter or digit
    "loops": (0.05, 0.3),  # five-word sequences that occur earlier in the text
}


def _shares(words: Words) -> np.ndarray:
    """One row of the rules' shares per document."""
    bounds, n = words.bounds, len(words)
    size = np.maximum(np.diff(words.offsets), 1)
    totals = lambda flags, at: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
    letters = np.concatenate([[0], np.cumsum(_LETTERS[words.data] | ((words.data >= 48) & (words.data <= 57)))])
    bare = letters[words.ends] == letters[words.starts]
    count = np.maximum(np.diff(bounds), 1)
    same = np.zeros(len(words.hashes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[bounds[:-1][bounds[:-1] < len(same)]] = False
    loops, runs = np.zeros(n), rolling(words.hashes, 5)
    for i in range(n):
        own = runs[bounds[i] : max(bounds[i], bounds[i + 1] - 4)]
        loops[i] = 1 - len(np.unique(own)) / len(own) if len(own) else 0
    capitals = totals(_UPPER[words.data], words.offsets) / np.maximum(totals(_LETTERS[words.data], words.offsets), 1)
    return np.stack([totals(_SYMBOLS[words.data], words.offsets) / size, capitals, totals(same, bounds) / count, totals(bare, bounds) / count, loops], axis=1)


def _votes(shares: np.ndarray) -> np.ndarray:
    """The vote pattern: a base-3 digit per rule; 0 no opinion, 1 good, 2 bad."""
    limits = np.array(list(RULES.values()))
    digits = np.where(shares >= limits[:, 1], 2, np.where(shares <= limits[:, 0], 1, 0))
    return digits @ 3 ** np.arange(len(limits))


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(3 ** len(RULES), np.int64)
    for batch in batches:
        for words in words_of(batch["text"]):
            total += np.bincount(_votes(_shares(words)), minlength=len(total))
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["votes", "count"])


def posterior(counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that a document is good, for each vote pattern.

    ``counts`` holds how many documents have each pattern.  The rules are
    taken as independent given the true quality.  That a rule seldom rejects
    good text is a prior belief, which weighs as much as the documents: kinds
    of bad text that only one rule notices would else pass as good.
    """
    digits = (np.arange(len(counts))[:, None] // 3 ** np.arange(len(RULES))) % 3
    good = np.where((digits == 2).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        logs = []
        for weight, belief in ((good * counts, GOOD_VOTES), ((1 - good) * counts, None)):
            total = np.log(weight.sum() + 1)
            for rule in range(digits.shape[1]):
                votes = np.bincount(digits[:, rule], weight, 3) + 1
                votes = votes + (votes.sum() * np.array(belief) if belief else 0)
                total = total + np.log(votes / votes.sum())[digits[:, rule]]
            logs.append(total)
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return good


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


def _features(column: pa.Array) -> Iterator[np.ndarray]:
    """Feature rows of the column's texts, in small blocks."""
    limits = np.array(list(RULES.values()))[:, 1]
    for first in range(0, len(column), ROWS):
        part = column.slice(first, ROWS)
        grams = np.concatenate([unit(np.log1p(counts)) for _, counts in trigram_counts(part, EXACT)])
        shares = np.concatenate([_shares(words) for words in words_of(part)])
        yield np.concatenate([grams, np.minimum(shares / limits, 2)], axis=1, dtype=np.float32)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = np.concatenate([_votes(_shares(words)) for words in words_of(batch["text"])] or [np.empty(0, np.int64)])
        rows = [x.tobytes() for block in _features(batch["text"]) for x in block]
        yield pa.RecordBatch.from_arrays([pa.array(votes), pa.array(rows, pa.binary())], names=["votes", "features"])


def _train(good: np.ndarray):
    """Train the scorer on the drawn documents in one task; returns the weights, the bias last."""

    def run(rows: pa.Table) -> pa.Table:
        x = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, SIZE + len(RULES))
        y = good[rows["votes"].to_numpy()].astype(np.float32)
        weights, bias, speed = np.zeros(x.shape[1], np.float32), 0.0, np.zeros(x.shape[1] + 1)
        for _ in range(300):
            wrong = 1 / (1 + np.exp(-(x @ weights + bias))) - y
            speed = 0.9 * speed - 2.0 * np.append(x.T @ wrong / len(x) + 1e-5 * weights, wrong.mean())
            weights, bias = (weights + speed[:-1]).astype(np.float32), float(bias + speed[-1])
        return pa.table({"weights": pa.array([np.append(weights.astype(np.float64), bias).tobytes()], pa.binary())})

    return run


def fit(docs: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Learn from the texts of ``docs`` alone.

    The votes of all documents count; at most about ``fit_rows`` documents,
    chosen by a hash of the id, train the scorer in one task.  Only the vote
    counts and the weights reach the driver.
    """
    docs = docs.select("doc_id", "text")
    counts = np.zeros(3 ** len(RULES))
    for votes, count in docs.select("text").mapInArrow(_count_votes, "votes long, count long").groupBy("votes").agg(F.sum("count")).collect():
        counts[votes] = count
    draw = F.pmod(F.xxhash64(F.lit("fit"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    drawn = docs.where(draw < fit_rows / max(counts.sum(), 1)).select("text").mapInArrow(_describe, "votes long, features binary")
    trained = drawn.groupBy().applyInArrow(_train(posterior(counts)), "weights binary").first()
    found = np.frombuffer(trained.weights) if trained else np.zeros(SIZE + len(RULES) + 1)
    return QualityModel(found[:-1].astype(np.float32), float(found[-1]))


def classify(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality`` (0 to 1) to each row's columns, kept as ``doc``.

    A null text, or one without words, has quality 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([x @ model.weights + model.bias for x in _features(batch["text"])] or [np.empty(0)])
            quality = 1 / (1 + np.exp(-np.clip(scores.astype(np.float64), -50, 50)))
            filled = np.concatenate([np.diff(words.bounds) > 0 for words in words_of(batch["text"])] or [np.empty(0, bool)])
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(quality * filled)], names=["doc", "quality"])

    rows = docs.select(F.struct("*").alias("doc"), "text")
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, quality double")
