"""Reading the input tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder.  Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "members")


def profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_changes")


def hand_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hand_labels")


def country_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_labels")


def sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sites")


def place_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "place_rules")
