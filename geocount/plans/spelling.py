"""Spelling, alias and estimate jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocount.operators import sketches as K
from geocount.operators import spelling as S
from geocount.sources import tables


def location_spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.location_spelling_groups(tables.members(spark, tables_dir))


def location_suggestions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The lookup table of a location field that completes what members type."""
    return S.location_suggestions(tables.members(spark, tables_dir), k)


def near_duplicate_location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.near_duplicate_location_clusters(tables.members(spark, tables_dir))


def location_alias_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.location_alias_components(tables.members(spark, tables_dir))


def infer_country_via_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.infer_country_via_aliases(tables.members(spark, tables_dir))


def mojibake_location_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.mojibake_location_repair(tables.members(spark, tables_dir))


def approx_distinct_accounts_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_distinct_accounts_per_country(tables.members(spark, tables_dir))


def approx_distinct_locations_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_distinct_locations_per_site(tables.members(spark, tables_dir))


def approx_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.approx_top_locations(tables.members(spark, tables_dir))


def reputation_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.reputation_quantiles_by_country(tables.members(spark, tables_dir))
