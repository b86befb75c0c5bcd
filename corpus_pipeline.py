"""Prepare a document corpus for training: clean, de-duplicate, decontaminate and mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
it keeps, with the columns of ``docs``; the last one adds how often the mixture
takes each document.  ``tables_dir`` holds the benchmark to keep out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocount.llm import jaccard, leaks, mixing, quality, repeats
from geocount.llm.rows import delete_table, join_same, row_key, temporary_tables, write_table
from geocount.sources.tables import read_table

LEAST_ITEM_WORDS = 5  # shorter benchmark items are phrases that clean documents hold as well


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    judged = quality.classify(docs, quality.fit(docs))
    return judged.where(F.col("quality") >= quality.LEAST_QUALITY).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of rows equal in id and text."""
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", F.col("text").isNull(), "text").alias("row"))
    found = jaccard.similar_documents(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    ids = rows.select("row", "doc.doc_id").distinct()
    first = (
        found.select(F.col("id").alias("row"), "component_id").distinct().join(ids, "row")
        .groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    )
    return rows.dropDuplicates(["row"]).join(first.select("first.row"), "row", "left_semi").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur in an earlier document, and drop documents of which nothing is left."""
    cut = repeats.remove_repeats(docs).where("n_removed < n_words or n_words = 0").select("doc.*")
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item of ``LEAST_ITEM_WORDS`` words or more."""
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("sign"))
    texts = rows.select(F.struct("doc_id", "sign").alias("doc_id"), "doc.text")
    found = leaks.find_leaks(texts, read_table(spark, tables_dir, "benchmark"), least_words=LEAST_ITEM_WORDS)
    return join_same(rows, found.select("doc_id.*").distinct(), ["doc_id", "sign"], "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the mixture takes, with ``copies`` and ``finish``, its order.

    Where the documents have a column of that name, an underscore is added to the new one's.
    """
    taken = mixing.mix_sources(docs.select("doc_id", "text", "source")).where("copies > 0")
    taken = taken.select("id", "sign", "copies", "finish").dropDuplicates(["id", "sign"])
    rows, held, names = docs.select(F.struct("*").alias("doc"), *row_key()), {c.lower() for c in docs.columns}, []
    for name in ("copies", "finish"):
        while name in held:
            name += "_"
        names.append(name)
    return rows.join(taken, ["id", "sign"]).select("doc.*", F.col("copies").alias(names[0]), F.col("finish").alias(names[1]))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``.

    Each stage's result is written and read again.  Then what the stage wrote
    on the way is deleted, and so is the result of the stage before.
    """
    docs, before = read_table(spark, tables_dir, "documents"), None
    for _, stage in STAGES:
        with temporary_tables(spark):
            path, docs = write_table(stage(spark, docs, tables_dir))
        if before:
            delete_table(spark, before)
        before = path
    return docs
