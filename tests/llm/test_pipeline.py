from __future__ import annotations

import os
import random

import corpus_pipeline
from geocount.session import output_root

SCHEMA = "doc_id long, text string"


def prose(start, n=40):
    return " ".join(f"w{start + i}" for i in range(n))


def test_leaks_go_by_row_not_by_id(spark, tmp_path):
    # made-up texts; two of them contain the item
    item = prose(0, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"before {item}"), (None, prose(100)), (7, f"{item} after"), (7, prose(200)), (8, None)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert kept.columns == ["doc_id", "text"]
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[3], rows[4]}


def test_copies_go_by_row_not_by_id(spark):
    # made-up texts: equal rows, copies without ids, and a copy that shares its id with another text
    one, two, three, four = (prose(k * 100) for k in range(4))
    rows = [(1, one), (1, one), (None, two), (None, two), (5, one), (5, three), (3, four), (2, four), (9, None), (9, None)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(1, one), (None, two), (5, three), (2, four), (9, None)]))


CLASHING = ["copies", "finish", "_id", "_row", "_text", "id", "sign", "row", "doc"]


def english(rnd, n):
    words = "the of and to in that was it for on with as his they be at one have this from or had by but some what there we can out other were all your when up use word how said each she which their time will way about many then them would write like so these her long make thing see him two has look more day could go come did my sound no most number who over know water than call first people may down side been now find any new work part take get place made live where after back little only round man year came show every good me give our under name very through just form much great think say help low line before turn cause same mean differ move right boy old too does tell sentence set three want air well also play small end put home read hand port large spell add even land here must big high such follow act why ask men change went light kind off need house picture try us again animal point mother world near build self earth father".split()
    text = [rnd.choice(words) for _ in range(n)]
    return " ".join(w.capitalize() + "." if i % 12 == 11 else w for i, w in enumerate(text))


def with_clashing_columns(spark, rows):
    return spark.createDataFrame([(*row, *range(len(CLASHING))) for row in rows], f"doc_id long, text string, source string, {', '.join(f'{c} int' for c in CLASHING)}")


def test_short_benchmark_items_drop_nothing(spark, tmp_path):
    spark.createDataFrame([(1, "w5"), (2, prose(0, 20))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, prose(0)), (2, prose(5, 10))], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()] == [2]


def test_bad_text_goes(spark):
    rnd = random.Random(1)
    # made-up texts: prose, and runs of symbols and repeated words
    good = [(i, english(rnd, 150), "a") for i in range(60)]
    bad = [(100 + i, " ".join(rnd.choice(["$$$", "###", "1234", "buy", "buy"]) for _ in range(150)), "a") for i in range(40)]
    kept = corpus_pipeline.keep_good_quality(spark, with_clashing_columns(spark, good + bad), "")
    assert kept.columns == ["doc_id", "text", "source", *CLASHING]
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & set(range(60))) >= 57 and len(ids - set(range(60))) <= 2


def test_repeated_passages_are_cut(spark):
    passage = prose(1000, 30)
    docs = spark.createDataFrame([(1, f"{prose(0)} {passage}", 9), (2, f"{passage} {prose(100)}", 9), (3, passage, 9), (4, None, 9)], f"{SCHEMA}, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert set(got) == {1, 2, 4}
    assert got[2][0].split() == prose(100).split() and got[2][1] == len(got[2][0])


def test_mixture_adds_its_columns_beside_clashing_ones(spark):
    rows = [(i, prose(i * 50, 20 + i % 5), "abc"[i % 3]) for i in range(90)]
    docs = with_clashing_columns(spark, rows)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == [*docs.columns, "copies_", "finish_"]
    taken = mixed.collect()
    assert {tuple(r)[: len(docs.columns)] for r in taken} <= {tuple(r) for r in docs.collect()}
    words = {s: sum(len(r.text.split()) * r.copies_ for r in taken if r.source == s) for s in "abc"}
    assert words["a"] > words["c"] > words["b"]


def test_whole_pipeline(spark, tmp_path):
    rnd = random.Random(2)
    texts = [english(rnd, 150) for _ in range(80)]
    item = english(rnd, 25)
    # made-up corpus: clean texts, a copy, a leak, and runs of symbols
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(texts)]
    rows += [(200, texts[3], "a"), (201, f"{english(rnd, 60)} {item} {english(rnd, 60)}", "b")] + [(300 + i, "### $$$ 12 " * 50 + str(i), "a") for i in range(20)]
    with_clashing_columns(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    folder = f"{output_root(spark)}/parts"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    got = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in got.collect()}
    assert not ids & {200, 201, *range(300, 320)}
    assert len(ids) >= 60
    assert got.columns[: 3 + len(CLASHING)] == ["doc_id", "text", "source", *CLASHING]
    assert len(set(os.listdir(folder)) - before) == 1  # only the result stays
