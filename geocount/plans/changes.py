"""Change-feed jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocount.operators import changes as C
from geocount.session import output_root
from geocount.sources import tables
from geocount.sources.sinks import overwrite_parquet


def validate_change_feed(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write valid changes to a clean table and failing ones to a quarantine table; return the failures."""
    root = path or f"{output_root(spark)}/change_feed"
    valid, rejected = C.validate_change_feed(
        tables.profile_changes(spark, tables_dir), tables.members(spark, tables_dir)
    )
    overwrite_parquet(valid, f"{root}/clean")
    return overwrite_parquet(rejected, f"{root}/quarantine")


def dedupe_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.dedupe_change_feed(tables.profile_changes(spark, tables_dir))


def dedupe_members(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """One current row per profile id, written as the deduplicated profile table."""
    path = path or f"{output_root(spark)}/members_deduped"
    out = C.dedupe_members(tables.members(spark, tables_dir))
    return overwrite_parquet(out, path)


def apply_profile_changes(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The profile table after merging the change feed, written and returned.

    Changes that fail validation are written to ``<path>_quarantine``.
    """
    path = path or f"{output_root(spark)}/members_current"
    members, feed = tables.members(spark, tables_dir), tables.profile_changes(spark, tables_dir)
    overwrite_parquet(C.validate_change_feed(feed, members)[1], f"{path}_quarantine")
    out = C.apply_profile_changes(members, feed)
    return overwrite_parquet(out, path)


def current_country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.current_country_report(tables.members(spark, tables_dir), tables.profile_changes(spark, tables_dir))


def country_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.country_count_changes(tables.members(spark, tables_dir), tables.profile_changes(spark, tables_dir))


def country_report_as_of(
    spark: SparkSession, tables_dir: str, as_of: str = "2025-07-01 00:00:00+00:00"
) -> DataFrame:
    return C.country_report_as_of(
        tables.members(spark, tables_dir), tables.profile_changes(spark, tables_dir), as_of
    )


def location_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Validity intervals per change, written as the history table.

    The table is rebuilt from the whole feed, so a rerun after more changes
    arrive closes the intervals they end instead of adding duplicates.
    """
    path = path or f"{output_root(spark)}/location_history"
    out = C.location_history(tables.members(spark, tables_dir), tables.profile_changes(spark, tables_dir))
    return overwrite_parquet(out, path)


def country_migrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.country_migrations(tables.members(spark, tables_dir), tables.profile_changes(spark, tables_dir))


def change_arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.change_arrival_lateness(tables.profile_changes(spark, tables_dir))


def new_unmatched_spellings_in_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.new_unmatched_spellings_in_changes(
        tables.members(spark, tables_dir), tables.profile_changes(spark, tables_dir)
    )
