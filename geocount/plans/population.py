"""Jobs over a table folder that follow the members of each country over time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from geocount.operators import changes as C
from geocount.operators import directory as D
from geocount.operators import population as P
from geocount.operators import forecast, recommend
from geocount.session import checkpoint_dir, output_root
from geocount.sources import tables


def country_population_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.country_population_balance(tables.members(spark, tables_dir), tables.profile_changes(spark, tables_dir))


def site_recommendations(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Open sites for each account, from its current profiles and those of accounts with the same sites."""
    current = C.apply_profile_changes(tables.members(spark, tables_dir), tables.profile_changes(spark, tables_dir))
    return recommend.site_recommendations(current, tables.read_table(spark, tables_dir, "sites"), k)


def retention_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.retention_by_country(tables.members(spark, tables_dir))


def signup_forecast_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.signup_forecast(tables.members(spark, tables_dir))


def bio_words_by_country(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return D.bio_words_by_country(tables.members(spark, tables_dir), k)


def erase_deleted_members(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write all tables that name members without the rows of deleted ones; return the rows removed for each.

    ``path`` becomes a table folder like ``tables_dir``, a new one unless it is given.
    """
    path = path or f"{output_root(spark)}/erased/{uuid.uuid4().hex}"
    keys = {"members": "id", "profile_changes": "member_id", "hand_labels": "member_id", "country_labels": "member_id"}
    source = {name: tables.read_table(spark, tables_dir, name) for name in keys}
    checkpoint_dir(spark)
    erased = P.deleted_members(source["members"], source["profile_changes"]).checkpoint()
    for name, key in keys.items():
        P.without_members(source[name], erased, key).write.parquet(tables.table_path(path, name))
    named = {name: (source[name], key) for name, key in keys.items()}
    groups = {
        "member_rows": [named["members"]],
        "change_rows": [named["profile_changes"]],
        "label_rows": [named["hand_labels"], named["country_labels"]],
    }
    return P.rows_per_member(groups, erased)
