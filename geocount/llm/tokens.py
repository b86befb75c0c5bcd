"""Count the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton lists all vocabulary pieces in a text, and a Viterbi
pass keeps, for each position, only the best score and its number of pieces.
Ties go to the piece that starts first, as in the tokenizer.  Characters
outside the vocabulary cost one token per UTF-8 byte.

Where no piece crosses from a word into the next space, words are independent,
and the counts of words seen before are reused.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
KNOWN_WORDS = 500_000  # counts that a worker remembers


def read_vocabulary(path: str | None = None) -> list[tuple[str, float]]:
    """Pieces and scores of a model file; by default that of ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return [(p.piece, p.score) for p in model.pieces if p.type == model.SentencePiece.NORMAL]


class TokenCounter(dict):
    """Token counts of texts; as a dict, those of words after their space."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in vocabulary)

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        count = self[word] = self.pieces(SPACE + word)
        return count

    def pieces(self, text: str) -> int:
        """Tokens of a text whose spaces are written as ``SPACE``."""
        by_end: list[list] = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            by_end[end].append(piece)
        scores, counts = [0.0], [0]
        for end, found in enumerate(by_end):
            best, count, single = None, 0, False
            for length, score in sorted(found, reverse=True):  # the one that starts first wins a tie
                total = scores[end + 1 - length] + score
                if best is None or total > best:
                    best, count = total, counts[end + 1 - length] + 1
                single |= length == 1
            if not single and (best is None or scores[end] + self.unknown > best):
                best, count = scores[end] + self.unknown, counts[end] + len(text[end].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.by_word:
            return self.pieces(SPACE + text.replace(" ", SPACE))
        text = text.replace(SPACE, " ")
        if "  " not in text and text[0] != " " and text[-1] != " ":
            return sum(map(self.__getitem__, text.split(" ")))
        return sum(self[run[1:].replace(" ", SPACE)] for run in re.findall(r" +[^ ]*", " " + text))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]] | None = None) -> DataFrame:
    """``doc_id, n_tokens`` for each row of ``docs`` (``doc_id``, ``text``).

    Texts are taken whole, with one space before them as the tokenizer adds
    it.  Null and empty texts have no tokens.
    """
    vocabulary = read_vocabulary() if vocabulary is None else vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            counts = [counter.count(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long")
