from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from geocount.llm import divergence, transducer
from tests.llm.corpora import SCHEMA, corpus, lower

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def brute_force(rows, least, top):
    counts, documents, kept = defaultdict(Counter), defaultdict(Counter), {}
    for text, lang, source in rows:
        terms = TERM.findall(lower(text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang, held in documents.items():
        kept = sorted((t for t, n in held.items() if n >= least), key=str.encode)
        own = {s: c for (g, s), c in counts.items() if g == lang}
        total = sum(own.values(), Counter())

        def shares(count):
            size = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 5) // (size + 5 * len(kept)) for t in kept]

        usual, share = shares(total), {s: shares(c) for s, c in own.items()}
        for source, mine in share.items():
            pairs = [(-sum(abs(a - b) for a, b in zip(mine, theirs, strict=True)), s) for s, theirs in share.items() if s != source]
            terms = [(q - p, t) for t, p, q in zip(kept, mine, usual, strict=True) if own[source][t] and p > q]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (x[0], x[1].encode()))
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "top", "range_terms", "block_terms", "pair_terms"), [(3, 50, 250_000, 2_000_000, 8192), (2, 5, 40, 100, 30), (10_000, 5, 40, 100, 30)])
def test_matches_brute_force(spark, monkeypatch, least, top, range_terms, block_terms, pair_terms):
    monkeypatch.setattr(divergence, "RANGE_TERMS", range_terms)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(divergence, "PAIR_TERMS", pair_terms)
    rows = corpus(4, 200) + [(None, "Ünï1ß Éa-b c 日本語 😀x", "aa", "only", 1), (None, "12 3", "cc", "s1", 1), (None, None, "cc", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = divergence.compare_sources(docs, least, top).collect()
    assert sorted(map(tuple, got)) == brute_force([r[1:4] for r in rows], least, top)


def test_empty(spark):
    assert divergence.compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_transducer_numbers_keys_and_is_minimal():
    rnd = random.Random(2)
    keys = sorted({"".join(rnd.choices("abé", k=rnd.randint(1, 7))).encode() for _ in range(500)})
    made = transducer.build(keys)
    other = [bytes(rnd.choices(b"ab\xc3\xa9", k=5)) for _ in range(300)]
    asked = [*keys, *other, b"a" * 50]
    data, size = np.frombuffer(b"".join(asked), np.uint8), np.cumsum([0, *map(len, asked)])
    place = {key: i for i, key in enumerate(keys)}
    found = made.ordinals(data, size[:-1], size[1:], np.full(len(asked), made.root))
    assert found.tolist() == [place.get(key, -1) for key in asked]
    # no two states lead to the same endings
    out = defaultdict(list)
    for arc, target in zip(made.arcs.tolist(), made.targets.tolist(), strict=True):
        out[arc >> 8].append((arc & 255, target))
    endings = [(bool(end), tuple(out[state])) for state, end in enumerate(made.ends)]
    assert len(set(endings)) == len(endings)
    assert len(transducer.build([]).arcs) == 0
