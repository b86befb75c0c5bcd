"""Binding a source table to the profile columns the reports need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class MissingColumnError(ValueError):
    """Raised when a source table lacks a column the job needs."""


def find_column(df: DataFrame, name: str) -> str:
    """The column of ``df`` named ``name``, ignoring case; fails naming the column."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise MissingColumnError(f"source table has no column '{name}' (columns: {', '.join(df.columns)})")


def bind_profiles(df: DataFrame) -> DataFrame:
    """Project any table to ``id BIGINT, location STRING``, matching names ignoring case.

    Extra columns are dropped; integer ids are widened.  A missing column is
    an error raised from the schema alone, before any row is read; it is
    never filled with nulls.
    """
    id_col = find_column(df, "id")
    loc_col = find_column(df, "location")
    return df.select(
        F.col(f"`{id_col}`").cast("bigint").alias("id"),
        F.col(f"`{loc_col}`").cast("string").alias("location"),
    )
