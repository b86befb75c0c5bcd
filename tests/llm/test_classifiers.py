"""Held-out accuracy of the learned classifiers on the sample tables, and their odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geocount.llm import language, quality, queries, toxicity

ODD = [(None, None, None), (1, "", "aa"), (2, "123 !!", None), (2, "123 !!", None), (3, "word", "aa"), (4, "x" * 70_000, "bb")]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, lang string").withColumn("quality", F.lit("clash")).withColumn("score", F.lit(1))


def test_language(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.language_identification(spark, folder).join(docs, "doc_id").where("held_out")
    right, rejected = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert right > 0.99 and rejected < 0.05


def test_language_of_odd_rows(spark, odd):
    got = sorted((r.doc_id or 0, r.nearest, r.score > 0) for r in language.identify(odd, language.fit(odd)).collect())
    assert got == [(0, "und", False), (1, "und", False), (2, "und", False), (2, "und", False), (3, "aa", True), (4, "bb", True)]
    assert {r.nearest for r in language.identify(odd, language.fit(odd.limit(0))).collect()} == {"und"}


def test_language_rejects_other_scripts(spark):
    texts = [(i, f"the cat and the dog {i} went home", "en") for i in range(30)]
    model = language.fit(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    row = language.identify(spark.createDataFrame([(1, "совсем другой язык")], "doc_id long, text string"), model).first()
    assert row.rejected and row.nearest == "en"


def test_quality_against_labels_it_has_not_seen(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    rows = queries.quality_classification(spark, folder).join(labels, "doc_id").groupBy("label", "keep").count().collect()
    counts = {(r.label, r.keep): r["count"] for r in rows}
    assert counts.get((1, False), 0) < 0.01 * counts[1, True]
    assert counts.get((0, True), 0) < 0.1 * counts[0, False]


def test_quality_of_odd_rows(spark, odd):
    got = quality.classify(odd, quality.fit(odd)).collect()
    assert len(got) == len(ODD) and all(r.doc.quality == "clash" for r in got)
    assert [r.quality for r in got if not r.doc.text] == [0, 0]
    assert quality.classify(odd.limit(0), quality.fit(odd.limit(0))).count() == 0


def test_toxicity_on_held_out_labels(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 4 == 0
    found = toxicity.predict(docs, toxicity.fit(docs, labels.where(~held_out))).withColumnRenamed("toxic", "found")
    rows = found.join(labels.where(held_out), "doc_id").groupBy("toxic", "found").agg(F.count("*").alias("n"), F.avg("severity").alias("s")).collect()
    counts = {(r.toxic, r.found): r.n for r in rows}
    assert counts.get((0, True), 0) <= 0.002 * counts[0, False]
    assert counts[1, True] > 3 * counts.get((1, False), 0)
    severity = {(r.toxic, r.found): r.s for r in rows}
    assert severity[1, True] > 1 > severity[0, False]


def test_toxicity_of_odd_rows(spark, odd):
    labels = spark.createDataFrame([(3, 1), (1, 0), (None, 1), (9, None)], "doc_id long, toxic int")
    for model in (toxicity.fit(odd, labels), toxicity.fit(odd, labels.limit(0))):
        got = toxicity.predict(odd, model).collect()
        assert len(got) == len(ODD) and not any(r.toxic for r in got)
