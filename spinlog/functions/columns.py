"""Helpers for working with DataFrames that have arbitrary column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that dots and backticks in their names are treated literally."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]
