"""Corpus jobs over a folder of tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geocount.llm import codes, divergence, jaccard, language, leaks, mixing, nearest, personal, quality, repeats, suffix_tree, tokens, toxicity
from geocount.llm.rows import join_same, settle
from geocount.sources.tables import read_table


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("nearest").alias("lang_pred"), "score", "rejected")


def quality_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from rules of thumb without labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = quality.classify(docs, quality.fit(docs))
    return found.select("doc.doc_id", "quality", (F.col("quality") >= quality.LEAST_QUALITY).alias("keep"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, possibly edited."""
    return leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected severity of toxic language in every document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity.predict(docs, toxicity.fit(docs, read_table(spark, tables_dir, "labels")))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens in every document for the vocabulary in ``TOKENIZER_DIR``."""
    return tokens.count_tokens(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner products for every 20th vector id."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", nearest.whole_numbers("embedding", 64).alias("vector"))
    return nearest.largest_products(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document keeps when passages of 20 words that occur earlier are cut."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("doc.text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document by a mixture of all sources with weights 3, 1 and 2."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "copies", "finish")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    tree = suffix_tree.fit(docs.where(~held_out))
    return suffix_tree.score(docs, tree).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tree.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are 90% equal or more."""
    found = jaccard.similar_documents(read_table(spark, tables_dir, "documents"), width=3, share=(90, 100))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the kinds with a clear form, and all spans."""
    found = personal.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    clear = [kind.name for kind in personal.KINDS[: personal.CLEAR]]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in clear]
    return found.select("rest.doc_id", *counts, F.sha2(listed(of_kind(*clear)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of 8 entry numbers for all embeddings, their errors, and the errors of all vectors with the same label."""
    table = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", codes.whole_numbers("embedding", 4096).alias("vector"))
    books = codes.fit(table)
    found = settle(codes.encode(table, books).select("rest.*", "code", "error"))
    by_label = found.groupBy("label").agg(F.sum("error").alias("label_error"))
    digits = F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    digest = sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return join_same(found, by_label, ["label"]).select("vec_id", digits.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words typical of each source."""
    return divergence.compare_sources(read_table(spark, tables_dir, "documents"))
