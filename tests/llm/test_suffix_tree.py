from __future__ import annotations

import math
import time
from collections import Counter
from contextlib import contextmanager

import pytest

from geocount.llm import suffix_tree
from tests.llm.corpora import SCHEMA, corpus, lower, words


def tokens(text):
    return [*words(lower(text or "")), None]


@pytest.fixture
def documents(spark):
    rows = corpus(3, 300)
    train = [r for r in rows if r[0] % 5]
    return rows, train, spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame(train, SCHEMA).repartition(3)


@pytest.mark.parametrize("common", [1e-4, 5e-3])
def test_base_scores_match_brute_force(spark, documents, monkeypatch, common):
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", common)
    rows, train, docs, train_docs = documents
    counts = Counter(t for r in train for t in tokens(r[1]))
    total = sum(counts.values())
    tree = suffix_tree.fit(train_docs)
    assert (tree.train_tokens, tree.distinct) == (total, len(counts))
    got = {r.id: r for r in suffix_tree.score(docs, tree).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        t = tokens(text)
        base = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in t)
        assert (got[doc_id].n_tokens, got[doc_id].n_known) == (len(t), sum(counts[x] > 0 for x in t))
        assert got[doc_id].base_score == pytest.approx(base)


def test_contexts_help_and_chances_add_up(spark, documents):
    rows, train, docs, train_docs = documents
    tree = suffix_tree.fit(train_docs)
    rest = [10**r.weight for r in tree.weights.where("chance is null").collect()]
    assert rest and min(rest) > 0 and max(rest) < 1
    got = [r for r in suffix_tree.score(docs, tree).collect() if r.id % 5 == 0]
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_chances_after_a_context_add_up_to_one(spark, documents, monkeypatch):
    monkeypatch.setattr(suffix_tree, "DEPTH", 1)
    _, train, _, train_docs = documents
    tree = suffix_tree.fit(train_docs)
    vocabulary = [*sorted({t for r in train for t in tokens(r[1]) if t}), "unseen-word"]
    held = {r.sequence for r in tree.weights.where("chance is null").collect()}
    start = next(w for w in vocabulary if int(hash_of(w).view("int64")[0]) in held)

    def scores(texts):
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return {texts[r.id]: r for r in suffix_tree.score(rows, tree).collect()}

    alone, pairs = scores(vocabulary), scores([f"{start} {w}" for w in vocabulary])
    end = scores([""])[""].score
    first = alone[start].base_score - end
    chance = 10 ** (alone[start].score - first)
    for w in vocabulary:
        # the pair's score without that of its first word and of the end after w
        chance += 10 ** (pairs[f"{start} {w}"].score - first - (alone[w].score - (alone[w].base_score - end)))
    assert chance == pytest.approx(1)


def hash_of(word):
    import pyarrow as pa

    return next(suffix_tree.words_of(pa.array([word]), suffix_tree.LOWER)).hashes


def plain_tree(texts, depth=3):
    """Chance of each token after each context held, and what the context leaves to the shorter one."""
    counts = [Counter() for _ in range(depth + 2)]
    for text in texts:
        t = tokens(text)
        for n in range(1, depth + 2):
            counts[n].update(tuple(t[i : i + n]) for i in range(len(t) - n + 1))
    total, distinct = sum(counts[1].values()), len(counts[1])

    def chance(context, word):
        if not context:
            return (counts[1][word,] + 0.5) / (total + 0.5 * (distinct + 1))
        if context not in held:
            return chance(context[1:], word)
        return held[context][0].get(word, 0) + held[context][1] * chance(context[1:], word)

    held = {}
    for n in range(1, depth + 1):
        after = {}
        for (*context, word), count in counts[n + 1].items():
            after.setdefault(tuple(context), {})[word] = count
        for context, follow in after.items():
            if n > 1 and context[1:] not in held:
                continue
            seen, often = sum(follow.values()), {w: c for w, c in follow.items() if c >= 2}
            added = {w: (c - 0.5) / seen for w, c in often.items()}
            rest = 1 - sum(added.values())
            shorter = {w: chance(context[1:], w) for w in follow}
            gain = sum(c * math.log((added.get(w, 0) + rest * shorter[w]) / shorter[w]) for w, c in follow.items())
            if gain >= 10:
                held[context] = added, rest
    return held, chance


@pytest.mark.parametrize("frequent", [1e-9, 1e-3, 1.0])
def test_scores_match_a_plain_tree(spark, documents, monkeypatch, frequent):
    monkeypatch.setattr(suffix_tree, "FREQUENT_SHARE", frequent)
    monkeypatch.setattr(suffix_tree, "TASK_TOKENS", 5000)
    rows, train, docs, train_docs = documents
    held, chance = plain_tree([r[1] for r in train])
    tree = suffix_tree.fit(train_docs)
    assert tree.weights.where("chance is null").count() == len(held)
    assert {len(c) for c in held} == {1, 2, 3}
    got = {r.id: r.score for r in suffix_tree.score(docs, tree).collect()}
    for doc_id, text, *_ in rows:
        t = tokens(text)
        want = sum(math.log10(chance(tuple(t[max(0, i - 3) : i]), w)) for i, w in enumerate(t))
        assert got[doc_id] == pytest.approx(want)


def test_sequences_seen_a_few_times_stay_in_a_large_corpus(spark):
    # made-up words: one phrase three times among two million other tokens
    other = " ".join(f"w{i % 1000}" for i in range(10_000))
    docs = spark.createDataFrame([(i, other) for i in range(200)] + [(1000 + i, "seldom seen phrase") for i in range(3)], "doc_id long, text string")
    (got,) = suffix_tree.score(docs.where("doc_id = 1000"), suffix_tree.fit(docs)).collect()
    assert got.score > got.base_score + 10


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (2, "A b"), (2, "A b"), (3, "a B")], "doc_id long, text string")
    for train in (docs, docs.limit(0)):
        got = sorted(suffix_tree.score(docs, suffix_tree.fit(train)).collect(), key=lambda r: r.id)
        assert [r.n_tokens for r in got] == [1, 1, 3, 3, 3]
        assert got[2].score == pytest.approx(got[4].score)
    assert suffix_tree.score(docs.limit(0), suffix_tree.fit(docs)).count() == 0


def test_contexts_and_documents_take_turns(spark, documents, monkeypatch):
    monkeypatch.setattr(suffix_tree, "FREQUENT_SHARE", 1.0)
    monkeypatch.setattr(suffix_tree, "PASS_TOKENS", 5000, raising=False)
    monkeypatch.setattr(suffix_tree, "PASS_DOCUMENTS", 80, raising=False)
    written, settle = [], suffix_tree.settle
    monkeypatch.setattr(suffix_tree, "settle", lambda df: written.append(settle(df)) or written[-1])
    rows, train, docs, train_docs = documents
    held, chance = plain_tree([r[1] for r in train])
    tree = suffix_tree.fit(train_docs)
    assert tree.weights.where("chance is null").count() == len(held)
    written.clear()
    got = {r.id: r.score for r in suffix_tree.score(docs, tree).collect()}
    for doc_id, text, *_ in rows:
        t = tokens(text)
        assert got[doc_id] == pytest.approx(sum(math.log10(chance(tuple(t[max(0, i - 3) : i]), w)) for i, w in enumerate(t)))
    sizes = [table.count() for table in written]
    assert sum(sizes) == len(rows)
    assert max(sizes) < len(rows) / 2


def test_the_tree_is_shuffled_once_for_all_turns(spark, documents, monkeypatch):
    monkeypatch.setattr(suffix_tree, "PASS_DOCUMENTS", 80)
    plans, settle = [], suffix_tree.settle

    def noted(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return settle(df)

    monkeypatch.setattr(suffix_tree, "settle", noted)
    _, _, docs, train_docs = documents
    tree = suffix_tree.fit(train_docs)
    plans.clear()
    suffix_tree.score(docs, tree)
    assert len(plans) > 1
    for plan in plans:
        # sequences go to the tree's buckets, then their sums to their documents; the tree stays where it is
        assert plan.split("InMemoryRelation")[0].count("Exchange hashpartitioning") == 2
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_known_chances_are_not_looked_up(spark, documents, monkeypatch):
    looked_up, settled = [], suffix_tree.settled

    @contextmanager
    def noted(df):
        with settled(df) as table:
            if "home" in table.columns:
                looked_up.append(table.where("bucket >= 0").count())
            yield table

    monkeypatch.setattr(suffix_tree, "settled", noted)
    suffix_tree.fit(documents[3])
    # all words of a small corpus are common; longer contexts need the chances after the shorter ones
    assert looked_up[0] == 0 and min(looked_up[1:]) > 0


def test_arrays_for_executors_are_freed_on_the_driver(spark):
    # made-up words, each in two documents
    texts = [" ".join(f"w{n}" for n in range(k, k + 20_000)) for k in range(0, 200_000, 20_000)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert docs.count() == len(texts)
    memory = spark._jvm.org.apache.spark.SparkEnv.get().memoryManager()
    before = memory.storageMemoryUsed()
    suffix_tree.score(docs, suffix_tree.fit(docs))
    left, end = math.inf, time.monotonic() + 10
    while left > 8 << 20 and time.monotonic() < end:
        time.sleep(0.1)
        left = memory.storageMemoryUsed() - before
    assert left <= 8 << 20, f"{left >> 20} MB"
