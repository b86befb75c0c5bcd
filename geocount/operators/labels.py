"""Hand labels: consensus per profile, labeller agreement and scoring the rules against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocount.operators.resolve import RuleSet, annotate


def consensus_labels(labels: DataFrame) -> DataFrame:
    """One agreed country per labelled profile.

    Each label votes for its country (null, "not a place", is a value too).
    The value with most votes wins; ties go to the value whose latest label
    (by ``labeled_at``, then ``label_id``) is latest.  ``location`` is that of
    the latest winning label.  Two grouped aggregations, both with map-side
    partial steps.
    """
    per_value = labels.groupBy("member_id", "country").agg(
        F.count(F.lit(1)).alias("votes"),
        F.max(F.struct("labeled_at", "label_id", "location")).alias("latest"),
    )
    per_member = per_value.groupBy("member_id").agg(
        F.max(
            F.struct(
                F.col("votes"),
                F.col("latest.labeled_at").alias("labeled_at"),
                F.col("latest.label_id").alias("label_id"),
                F.col("country"),
                F.col("latest.location").alias("location"),
            )
        ).alias("win"),
        F.sum("votes").alias("labels"),
    )
    return per_member.select(
        F.col("member_id").cast("bigint"),
        F.col("win.country").alias("country"),
        F.col("win.location").alias("location"),
        F.col("labels").cast("bigint"),
        F.col("win.votes").cast("bigint").alias("agreeing"),
    )


def labeler_agreement(labels: DataFrame) -> DataFrame:
    """Per labeller: labels, pairs compared with other labellers, agreeing pairs, agreement rate.

    Pairs are counted, never listed: for a group of ``k`` labels sharing
    (member, labeller, country), the pairs with other labellers number
    ``k * (member labels - member labels of this labeller)`` and the agreeing
    ones ``k * (member labels with this country - labels of this labeller
    with this country)``.  The counts are window sums over one partitioning
    by member.
    """
    groups = labels.groupBy("member_id", "labeler", "country").agg(F.count(F.lit(1)).alias("k"))
    by_member = Window.partitionBy("member_id")
    by_member_labeler = Window.partitionBy("member_id", "labeler")
    by_member_value = Window.partitionBy("member_id", "country")
    counted = (
        groups.withColumn("m", F.sum("k").over(by_member))
        .withColumn("ml", F.sum("k").over(by_member_labeler))
        .withColumn("mv", F.sum("k").over(by_member_value))
    )
    per_labeler = counted.groupBy("labeler").agg(
        F.sum("k").cast("bigint").alias("labels"),
        F.sum(F.col("k") * (F.col("m") - F.col("ml"))).cast("bigint").alias("compared_pairs"),
        F.sum(F.col("k") * (F.col("mv") - F.col("k"))).cast("bigint").alias("agreeing_pairs"),
    )
    return per_labeler.withColumn(
        "agreement",
        F.when(F.col("compared_pairs") > 0, F.col("agreeing_pairs") / F.col("compared_pairs")).cast("double"),
    )


def with_prediction(labels: DataFrame, rules: RuleSet | None = None) -> DataFrame:
    """Add ``predicted``: the label of the winning rule for the row's location, or null."""
    return annotate(labels, "location", rules or RuleSet.default(), into="_rule").withColumn(
        "predicted", F.col("_rule.label")
    ).drop("_rule")


def rule_confusion_matrix(labels: DataFrame, rules: RuleSet | None = None) -> DataFrame:
    """Rows per (human country, rule prediction), nulls kept as their own values."""
    per_text = labels.groupBy("country", "location").agg(F.count(F.lit(1)).alias("n"))
    return (
        with_prediction(per_text, rules)
        .groupBy(F.col("country").alias("actual"), "predicted")
        .agg(F.sum("n").cast("bigint").alias("labels"))
    )


def rule_accuracy_vs_hand_labels(labels: DataFrame, rules: RuleSet | None = None) -> DataFrame:
    """Precision and recall of the rules per country, over labels that name a country."""
    pairs = rule_confusion_matrix(labels.where(F.col("country").isNotNull()), rules)
    hit = F.coalesce(F.col("actual") == F.col("predicted"), F.lit(False))
    sides = pairs.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("actual").alias("country"),
                    F.when(hit, F.col("labels")).otherwise(0).alias("tp"),
                    F.lit(0).cast("bigint").alias("fp"),
                    F.when(hit, 0).otherwise(F.col("labels")).alias("fn"),
                ),
                F.struct(
                    F.col("predicted").alias("country"),
                    F.lit(0).cast("bigint").alias("tp"),
                    F.when(hit, 0).otherwise(F.col("labels")).alias("fp"),
                    F.lit(0).cast("bigint").alias("fn"),
                ),
            )
        ).alias("s")
    ).select("s.*").where(F.col("country").isNotNull())
    scored = sides.groupBy("country").agg(
        F.sum("tp").cast("bigint").alias("tp"),
        F.sum("fp").cast("bigint").alias("fp"),
        F.sum("fn").cast("bigint").alias("fn"),
    )
    return scored.select(
        "country",
        "tp",
        "fp",
        "fn",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).cast("double").alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).cast("double").alias("recall"),
    )
