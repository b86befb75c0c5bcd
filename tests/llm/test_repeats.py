from __future__ import annotations

import hashlib

import pytest

from geocount.llm.repeats import remove_repeats
from tests.llm.corpora import SCHEMA, corpus, words


def brute_force(rows, width):
    seen, out = set(), {}
    for doc_id, text in sorted((r[0], r[1]) for r in rows if r[1] is not None):
        w = words(text)
        cut = [False] * len(w)
        for i in range(len(w) - width + 1):
            window = tuple(w[i : i + width])
            if window in seen:
                cut[i : i + width] = [True] * width
            seen.add(window)
        out[doc_id] = (len(w), sum(cut), " ".join(x for x, c in zip(w, cut, strict=True) if not c))
    return out | {r[0]: (0, 0, "") for r in rows if r[1] is None}


@pytest.mark.parametrize(("width", "task_windows"), [(20, 3_000_000), (20, 500), (3, 2000)])
def test_matches_brute_force(spark, width, task_windows):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = remove_repeats(docs, width, task_windows).select("doc.*", "n_words", "n_removed", "removed").collect()
    want = brute_force(rows, width)
    assert len(got) == len(rows)
    assert any(w[1] for w in want.values())
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        assert (r.n_words, r.n_removed, " ".join(words(r.text))) == want[r.doc_id]
        assert sum(s.end - s.start for s in r.removed) == r.n_removed
        if not r.n_removed:
            assert r.text == texts[r.doc_id]


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text, 1), (5, text, 2), (5, text, 2), (5, "other text", 3), (7, text + " end", 4), (8, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = sorted(remove_repeats(docs).select("doc.*", "n_removed").collect(), key=lambda r: r.n_words)
    assert [r.n_removed for r in got] == [0, 30, 30, 0, 30, 0]
    assert got[4].text.strip() == "end"
    assert remove_repeats(docs.limit(0)).count() == 0


def test_digest_query(spark, tmp_path):
    from geocount.llm.queries import repeated_passage_removal

    rows = corpus(4)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passage_removal(spark, str(tmp_path)).collect()}
    assert got == {k: (n, m, hashlib.sha256(t.encode()).hexdigest()) for k, (n, m, t) in brute_force(rows, 20).items()}
