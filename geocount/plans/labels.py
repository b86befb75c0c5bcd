"""Hand-label jobs over a table folder: consensus, agreement, rule scoring and the learned model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocount.operators import changes as C
from geocount.operators import classifier as M
from geocount.operators import directory as D
from geocount.operators import labels as L
from geocount.operators import publish as P
from geocount.operators import suggest as S
from geocount.session import output_root
from geocount.sources import tables
from geocount.sources.sinks import overwrite_parquet


def consensus_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.consensus_labels(tables.hand_labels(spark, tables_dir))


def labeler_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.labeler_agreement(tables.hand_labels(spark, tables_dir))


def rule_accuracy_vs_hand_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.rule_accuracy_vs_hand_labels(tables.hand_labels(spark, tables_dir))


def rule_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.rule_confusion_matrix(tables.hand_labels(spark, tables_dir))


def train_location_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on consensus labels, save the model, and return predictions for held-out members.

    The predictions and their accuracy are written beside the model, to
    ``<model_path>_predictions`` and ``<model_path>_accuracy``.
    """
    model_path = model_path or f"{output_root(spark)}/location_model_holdout"
    model, held_out = M.train_and_evaluate(tables.hand_labels(spark, tables_dir))
    model.write().overwrite().save(model_path)
    held_out = overwrite_parquet(held_out, f"{model_path}_predictions")
    right = F.coalesce(F.col("actual") == F.col("predicted"), F.lit(False)).cast("int")
    overwrite_parquet(held_out.agg(F.count("*").alias("held_out"), F.avg(right).alias("accuracy")), f"{model_path}_accuracy")
    return held_out


def predict_unmatched_countries(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on all consensus labels, save the model, and suggest countries for unmatched texts."""
    model_path = model_path or f"{output_root(spark)}/location_model"
    model, suggestions = M.predict_unmatched(
        tables.members(spark, tables_dir), tables.hand_labels(spark, tables_dir)
    )
    model.write().overwrite().save(model_path)
    return suggestions


def suggest_new_rules(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """New rule proposals from unmatched locations, labelled and checked by hand labels."""
    return S.suggest_new_rules(tables.members(spark, tables_dir), tables.hand_labels(spark, tables_dir), k)


def _all_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.hand_labels(spark, tables_dir).unionByName(tables.country_labels(spark, tables_dir))


def rule_suggestion_precision(spark: SparkSession, tables_dir: str, proposals: str = "place_rules") -> DataFrame:
    """What each proposed rule would add to the default rules, and how often labels contradict it."""
    return S.rule_suggestion_precision(
        tables.members(spark, tables_dir), _all_labels(spark, tables_dir), tables.read_table(spark, tables_dir, proposals)
    )


def resolver_comparison_by_country(spark: SparkSession, tables_dir: str, rules: str = "place_rules") -> DataFrame:
    """Both rule tables and the learned model on labels that the model has not seen."""
    return M.resolver_comparison(
        tables.country_labels(spark, tables_dir), tables.hand_labels(spark, tables_dir), tables.read_table(spark, tables_dir, rules)
    )


def _directory(spark: SparkSession, tables_dir: str, rules: str) -> DataFrame:
    current = C.apply_profile_changes(tables.members(spark, tables_dir), tables.profile_changes(spark, tables_dir))
    return D.member_country_directory(current, tables.read_table(spark, tables_dir, rules), _all_labels(spark, tables_dir))


def member_country_directory(
    spark: SparkSession, tables_dir: str, rules: str = "place_rules", path: str | None = None
) -> DataFrame:
    """The best-known country of every current profile, written as a table that replaces an earlier one.

    Changes that fail validation are written to ``<path>_quarantine``.
    """
    path = path or f"{output_root(spark)}/member_country_directory"
    members, feed = tables.members(spark, tables_dir), tables.profile_changes(spark, tables_dir)
    overwrite_parquet(C.validate_change_feed(feed, members)[1], f"{path}_quarantine")
    return overwrite_parquet(_directory(spark, tables_dir, rules), path)


def anonymous_member_extract(
    spark: SparkSession, tables_dir: str, k: int = 3, rules: str = "place_rules", path: str | None = None
) -> DataFrame:
    """Write where members come from as open data; no group stands for ``k`` accounts or fewer."""
    rows = P.anonymous_extract(_directory(spark, tables_dir, rules), tables.members(spark, tables_dir), k)
    return overwrite_parquet(rows, path or f"{output_root(spark)}/anonymous_member_extract")


def country_estimate_all_members(spark: SparkSession, tables_dir: str, rules: str = "place_rules") -> DataFrame:
    """How many of all current members come from each country, those of unknown country included."""
    return P.country_estimates(_directory(spark, tables_dir, rules), tables.members(spark, tables_dir))
