from __future__ import annotations

from collections import defaultdict

import pytest

from geocount.llm.mixing import mix_sources, source_targets
from tests.llm.corpora import SCHEMA, corpus, words


def expected_targets(sizes: dict, weights, share, repeats):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, full = share * sum(sizes.values()), set()
    while True:
        left = budget - sum(repeats * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        target = {s: repeats * sizes[s] if s in full else left * weight[s] / total for s in names}
        over = {s for s in names if s not in full and target[s] > repeats * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100, None: 700}, {"a": 5, "b": 1000}, {"b": 3, "Z": 0, "é": 90, "z": 8}, {"x": 10}])
def test_targets(spark, sizes):
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (3, 1, 2), 1.5, 2).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(expected_targets(sizes, (3, 1, 2), 1.5, 2))


def test_mixture(spark):
    rows = corpus(2, 600)
    docs = spark.createDataFrame(rows + rows[:5], SCHEMA).repartition(5)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) + 5
    longest, taken, target, total = defaultdict(int), defaultdict(int), {}, 0
    text = {r[0]: r[1] for r in rows}
    for r in got:
        assert r.size == len(words(text[r.id]))
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 2
        longest[r.source], target[r.source] = max(longest[r.source], r.size), r.target
        taken[r.source] += r.taken
        total += r.size
    assert sum(taken.values()) <= 1.5 * total == pytest.approx(sum(target.values()))
    for source in target:
        assert abs(taken[source] - target[source]) <= longest[source]
    again = mix_sources(docs.repartition(2)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_empty_and_wordless(spark):
    docs = spark.createDataFrame([(None, None, None), (1, " ", "a")], "doc_id long, text string, source string")
    assert [(r.size, r.taken, r.target) for r in mix_sources(docs).collect()] == [(0, 0, 0.0)] * 2
    assert mix_sources(docs.limit(0)).collect() == []
