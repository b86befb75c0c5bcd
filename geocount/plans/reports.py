"""Report jobs over a table folder: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocount.operators import reports as R
from geocount.sources import tables


def location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.location_counts(tables.members(spark, tables_dir))


def country_report(spark: SparkSession, tables_dir: str, threshold: int = 3) -> DataFrame:
    return R.country_report(tables.members(spark, tables_dir), threshold=threshold)


def located_profile_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.located_profile_count(tables.members(spark, tables_dir))


def location_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.location_resolution(tables.members(spark, tables_dir)).drop("priority")


def tier_win_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.tier_win_counts(tables.members(spark, tables_dir))


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rule_hit_counts(tables.members(spark, tables_dir))


def unmatched_location_ranking(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return R.unmatched_location_ranking(tables.members(spark, tables_dir), k)


def unmatched_suffix_tokens(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return R.unmatched_suffix_tokens(tables.members(spark, tables_dir), k)


def top_countries_per_site(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_countries_per_site(tables.members(spark, tables_dir), k)


def country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_share(tables.members(spark, tables_dir))


def country_site_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_site_rollup(tables.members(spark, tables_dir))


def signups_by_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.signups_by_country_year(tables.members(spark, tables_dir))


def country_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_rank_by_year(tables.members(spark, tables_dir))


def distinct_accounts_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_accounts_per_country(tables.members(spark, tables_dir))


def account_home_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.account_home_country(tables.members(spark, tables_dir))


def account_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.account_country_conflicts(tables.members(spark, tables_dir))


def reputation_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reputation_by_country(tables.members(spark, tables_dir))


def country_by_site_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_by_site_language(tables.members(spark, tables_dir), tables.sites(spark, tables_dir))


def location_quality_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.location_quality_by_site(tables.members(spark, tables_dir))


def spellings_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.spellings_per_country(tables.members(spark, tables_dir))


def site_internationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.site_internationality(tables.members(spark, tables_dir))


def active_country_report(
    spark: SparkSession, tables_dir: str, since: str = "2026-01-01 00:00:00+00:00"
) -> DataFrame:
    return R.active_country_report(tables.members(spark, tables_dir), since)


def sampled_country_report(
    spark: SparkSession, tables_dir: str, fraction: float = 0.05, seed: int = 17
) -> DataFrame:
    return R.sampled_country_report(tables.members(spark, tables_dir), fraction, seed)
