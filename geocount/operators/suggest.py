"""Proposing new place rules from unmatched locations and hand labels.

Candidates are the suffix tokens and the words of texts that no rule
matches.  Each candidate takes the country that hand labels most often give
to labelled texts holding the same candidate; its value is the profile rows
it would newly resolve, its risk the labelled profiles it would contradict.
Everything is joins and grouped counts keyed by the candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocount.functions.location import suffix_token
from geocount.operators.labels import consensus_labels
from geocount.operators.reports import location_resolution
from geocount.operators.resolve import CONTAINS, SUFFIX, checked_rules, match_all

MIN_WORD_LENGTH = 3


def _candidates(texts: DataFrame, location: str = "location") -> DataFrame:
    """(kind, term) candidates of each text: its suffix token and its words."""
    words = F.filter(
        F.array_distinct(F.split(F.lower(F.col(location)), r"[^\p{L}\p{N}.]+")),
        lambda w: F.length(w) >= MIN_WORD_LENGTH,
    )
    token = suffix_token(location)
    both: Column = F.concat(
        F.transform(words, lambda w: F.struct(F.lit(CONTAINS).alias("kind"), w.alias("term"))),
        F.when(F.length(token) > 0, F.array(F.struct(F.lit(SUFFIX).alias("kind"), token.alias("term")))).otherwise(
            F.array().cast("array<struct<kind:string,term:string>>")
        ),
    )
    return texts.withColumn("_c", F.explode(both)).select("*", "_c.kind", "_c.term").drop("_c")


def suggest_new_rules(
    profiles: DataFrame, labels: DataFrame, k: int = 50, min_precision: float = 0.8, min_support: int = 2
) -> DataFrame:
    """The ``k`` best new rules: ``kind, term, label`` with their evidence.

    A candidate is kept when at least ``min_support`` labelled profiles back
    its label and at least ``min_precision`` of the labelled profiles holding
    it agree.  Ranked by rows newly resolved, then fewer contradictions.
    """
    unmatched = location_resolution(profiles).where(F.col("label").isNull()).select("location", "profiles")
    gain = _candidates(unmatched).groupBy("kind", "term").agg(
        F.sum("profiles").cast("bigint").alias("resolved_profiles"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_locations"),
    )
    labelled = consensus_labels(labels).select("member_id", "location", "country")
    evidence = _candidates(labelled).groupBy("kind", "term", "country").agg(
        F.countDistinct("member_id").alias("n")
    )
    totals = evidence.groupBy("kind", "term").agg(F.sum("n").alias("labelled"))
    best = Window.partitionBy("kind", "term").orderBy(F.col("n").desc(), F.col("country").asc_nulls_last())
    top = (
        evidence.where(F.col("country").isNotNull())
        .withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") == 1)
        .join(totals, ["kind", "term"])
        .select(
            "kind",
            "term",
            F.col("country").alias("label"),
            F.col("n").cast("bigint").alias("labelled_support"),
            (F.col("labelled") - F.col("n")).cast("bigint").alias("wrong_matches"),
            (F.col("n") / F.col("labelled")).cast("double").alias("precision"),
        )
    )
    kept = gain.join(top, ["kind", "term"]).where(
        (F.col("labelled_support") >= min_support) & (F.col("precision") >= min_precision)
    )
    order = [F.col("resolved_profiles").desc(), F.col("wrong_matches").asc(), F.col("kind").asc(), F.col("term").asc()]
    ranked = kept.orderBy(*order).limit(k)
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "kind", "term", "label", "resolved_profiles", "distinct_locations", "labelled_support",
        "wrong_matches", "precision",
    )


def rule_suggestion_precision(profiles: DataFrame, labels: DataFrame, proposals: DataFrame) -> DataFrame:
    """Per proposed rule: the profiles it would newly resolve and the labels that contradict it.

    Every proposal is judged as if it alone were added after the default
    rules, so only texts that those leave unmatched count.  A label
    contradicts when it names another country or none.
    """
    counts = profiles.groupBy("location").agg(F.count("*").alias("profiles"))
    judged = labels.groupBy("location", "country").agg(F.count("*").alias("n"))
    texts = counts.select("location").union(judged.select("location")).distinct()
    unmatched = location_resolution(texts).where(F.col("label").isNull()).select("location")
    rules = checked_rules(proposals)
    matches = match_all(unmatched, rules).select("priority", "label", "location")
    gain = matches.join(counts, "location").groupBy("priority").agg(F.sum("profiles").alias("new_profiles"))
    wrong = F.when(F.col("country") == F.col("label"), 0).otherwise(F.col("n"))
    checked = matches.join(judged, "location").groupBy("priority").agg(F.sum("n").alias("judged"), F.sum(wrong).alias("contradicted"))
    none = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return rules.join(gain, "priority", "left").join(checked, "priority", "left").select(
        F.col("priority").cast("int"), "term", "label", none("new_profiles").alias("new_profiles"),
        none("judged").alias("judged"), none("contradicted").alias("contradicted"),
        ((F.col("judged") - F.col("contradicted")) / F.col("judged")).alias("precision"),
    )
