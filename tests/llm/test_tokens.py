from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer, models, normalizers

from geocount.llm.tokens import TokenCounter, count_tokens, read_vocabulary
from tests.llm.corpora import corpus


def reference(vocabulary):
    """A unigram tokenizer over the same pieces, with a token for every byte."""
    least = min(score for _, score in vocabulary)
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary, *((f"<0x{b:02X}>", least) for b in range(256))], 0, True))
    tokenizer.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    return tokenizer


@pytest.mark.parametrize("small", [False, True])
def test_matches_tokenizer(small):
    rnd = random.Random(0)
    # pieces with equal scores, so that many splits tie
    vocabulary = [("▁", -2.0), *((p, -float(len(p))) for p in ("a", "b", "ab", "ba", "aab", "▁a", "▁ab", "bab"))] if small else read_vocabulary()
    texts = ["".join(rnd.choices("ab ", k=rnd.randint(1, 40))) for _ in range(300)] + [r[1] for r in corpus() if r[1]]
    texts += ["one\ntwo  three", " lead", "trail ", "   ", "漢字 ok ☃", "tab\there", "a" * 3000]
    tokenizer, counter = reference(vocabulary), TokenCounter(vocabulary)
    for text in texts:
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), text


def test_rows(spark):
    docs = spark.createDataFrame([(1, "hello world"), (1, "hello world"), (None, None), (3, "")], "doc_id long, text string")
    n = len(reference(read_vocabulary()).encode("hello world", add_special_tokens=False).ids)
    assert [r.n_tokens for r in count_tokens(docs).collect()] == [n, n, 0, 0]
    assert count_tokens(docs.limit(0)).count() == 0
