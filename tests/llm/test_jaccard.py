from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from geocount.llm import jaccard
from tests.llm.corpora import SCHEMA, corpus, lower, words


def brute_force(rows, width, share):
    sets = {}
    for doc_id, text, *_ in rows:
        w = words(lower(text or ""))
        size = min(width, len(w))
        sets[doc_id] = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if size else set()
    lowest = {d: d for d in sets}

    def root(d):
        while lowest[d] != d:
            d = lowest[d]
        return d

    ids = sorted(d for d in sets if sets[d])
    for i, a in enumerate(ids):
        for b in ids[:i]:
            if share[1] * len(sets[a] & sets[b]) >= share[0] * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                lowest[y] = x
    return {d: (len(s), root(d)) for d, s in sets.items()}


def near_copies(seed, n=90):
    """Copies of one text with a few words changed in each (made up for tests)."""
    rnd = random.Random(seed)
    base = [f"w{rnd.randrange(60)}" for _ in range(120)]
    out = []
    for i in range(n):
        text = list(base)
        for _ in range(rnd.randint(0, 4)):
            text[rnd.randrange(len(text))] = rnd.choice(["new", f"n{i}", "w3"])
        out.append((10_000 + i, " ".join(text).title() if i % 2 else " ".join(text), None, None, 0))
    return out


@pytest.mark.parametrize(("width", "share", "list_rows", "block_sets"), [(3, (90, 100), 8192, 256), (5, (80, 100), 8192, 256), (3, (90, 100), 4, 10)])
def test_matches_brute_force(spark, monkeypatch, width, share, list_rows, block_sets):
    monkeypatch.setattr(jaccard, "LIST_ROWS", list_rows)
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block_sets)
    rows = corpus(1) + near_copies(2)
    want = brute_force(rows, width, share)
    got = jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), width, share).collect()
    assert len(got) == len(rows)
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == want
    assert len({c for _, c in want.values()}) < len(rows) - 20


def test_large_sets_in_pieces_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PIECE_BITS", 4)
    monkeypatch.setattr(jaccard, "PASS_GROUPS", 50)
    rows = corpus(4) + near_copies(5)
    for width, share in ((3, (90, 100)), (2, (30, 100))):
        got = jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), width, share).collect()
        assert {r.id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, width, share)


def test_long_texts_that_share_a_passage_are_not_compared_in_full(spark, monkeypatch):
    # made-up texts of one size, each with a few words of the one before it
    rnd = random.Random(1)
    texts = [[f"w{rnd.randrange(1000)}" for _ in range(4000)] for _ in range(12)]
    for before, text in zip(texts, texts[1:], strict=False):
        text[:200] = before[-200:]
    compared, star_edges = [], jaccard.star_edges
    monkeypatch.setattr(jaccard, "star_edges", lambda links: compared.append(star_edges(links)) or compared[-1])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in jaccard.similar_documents(docs).collect()} == set(range(12))
    assert compared[0].count() == 0


@pytest.mark.parametrize("changed", [0, 1, 3])
def test_links_of_a_list_grow_with_its_length(changed):
    # one made-up list of near copies: each differs from the first in a few elements
    rnd, n = np.random.default_rng(changed), 3000
    bits = np.tile(rnd.integers(0, 256, jaccard.BITMAP_BYTES, np.uint8), (n, 1))
    for row in bits:
        row[rnd.integers(0, len(row), changed)] ^= 1
    table = pa.table({"list": np.zeros(n, np.int64), "node": rnd.permutation(n), "n": np.full(n, 40), "size": np.full(n, 40), "bits": [row.tobytes() for row in bits]})
    links = jaccard._connect_lists((90, 100))(table)
    assert len(links) == n - 1
    lowest = list(range(n))
    for a, b in sorted(zip(links["src"].to_pylist(), links["dst"].to_pylist(), strict=True)):
        while lowest[a] != a:
            a = lowest[a]
        while lowest[b] != b:
            b = lowest[b]
        assert a != b
        lowest[max(a, b)] = min(a, b)


def test_odd_rows(spark):
    rows = [(None, "a b c d e", "x"), (4, "a b c d e", "x"), (4, "a b c d e", "x"), (6, None, "x"), (7, "", "x"), (8, "A B", "x"), (9, "a\tb", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted((r.id, r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect())
    low = -(1 << 63)
    assert got == [(low, 1, low), (4, 1, low), (4, 1, low), (6, 0, 6), (7, 0, 7), (8, 1, 8), (9, 1, 8)]
    assert jaccard.similar_documents(docs.limit(0)).count() == 0
