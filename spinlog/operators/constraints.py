"""Queries that find violations of the database's integrity constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spinlog.model import SOURCES, TIME_COLUMN, Dimension, ChangeLog, Table
from spinlog.operators.bags import count_copies, union_all


class ConstraintViolation(ValueError):
    """Raised when one or more tables violate a database constraint."""


def find_duplicate_primary_keys(
    df: DataFrame, table: Dimension | ChangeLog
) -> DataFrame:
    """Return primary keys with ``row_count`` above 1. ``variants`` counts distinct rows, so 1 means exact duplicates."""
    grouped = count_copies(df).groupBy(*table.primary_key)
    return grouped.agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("variants")
    ).filter(col("row_count") > 1)


def find_duplicate_natural_keys(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return duplicate natural keys with ``row_count``, ``lowest_id`` and ``highest_id``, ignoring keys with nulls."""
    grouped = dim_df.filter(~is_missing_required(dimension)).groupBy(
        *dimension.natural_key
    )
    key_stats = grouped.agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("lowest_id"),
        F.max("id").alias("highest_id"),
    )
    return key_stats.filter(col("row_count") > 1)


def find_orphan_foreign_keys(
    log: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return each foreign key absent from the dimension as ``missing_id``, with ``row_count`` and ``first_logged``."""
    grouped = log.filter(col(dimension.id_column).isNotNull()).groupBy(
        col(dimension.id_column).alias("missing_id")
    )
    referenced_ids = grouped.agg(
        F.count("*").alias("row_count"), F.min(TIME_COLUMN).alias("first_logged")
    )
    return referenced_ids.join(
        dim_df.select(col("id").alias("missing_id")), "missing_id", "left_anti"
    )


def is_missing_required(table: Dimension | ChangeLog) -> Column:
    return reduce(or_, [col(name).isNull() for name in table.required])


def has_unknown_source() -> Column:
    return ~col("source").isin(*SOURCES)


def validate_constraints(tables: Mapping[Table, DataFrame]) -> None:
    """Raise ``ConstraintViolation`` if loading the eight tables into an empty database would violate a constraint.

    Checks of the same type are unioned and evaluated together, so validation needs only a few shuffles.
    """
    invalid_rows = []
    unique_keys = []
    foreign_keys = []
    dimension_ids = []

    def rule_label(table: Table, name: str) -> Column:
        return lit(f"{table.name}: {name}").alias("rule")

    def id_columns(dimension: Table, column: str) -> list[Column]:
        return [lit(dimension.name).alias("dimension"), col(column).alias("id")]

    for table, df in tables.items():
        invalid_rows.append(
            df.filter(is_missing_required(table)).select(
                rule_label(table, "required columns")
            )
        )
        unique_keys.append(
            df.select(rule_label(table, "primary key"), *table.primary_key)
        )
        if isinstance(table, ChangeLog):
            for parent in table.dimensions:
                fk_col = parent.id_column
                foreign_keys.append(
                    df.select(
                        rule_label(table, f"{fk_col} in {parent.name}"),
                        *id_columns(parent, fk_col),
                    )
                )
        else:
            dimension_ids.append(df.select(*id_columns(table, "id")))
            unique_keys.append(
                df.filter(~is_missing_required(table)).select(
                    rule_label(table, "natural key"), *table.natural_key
                )
            )
            if table.has_source:
                invalid_rows.append(
                    df.filter(has_unknown_source()).select(rule_label(table, "source"))
                )

    duplicates = count_copies(union_all(unique_keys)).filter(col("copies") > 1)
    orphans = (
        union_all(foreign_keys)
        .dropna()
        .distinct()
        .join(union_all(dimension_ids), ["dimension", "id"], "left_anti")
    )
    violations = count_copies(
        union_all([*invalid_rows, duplicates.select("rule"), orphans.select("rule")])
    ).collect()
    if violations:
        raise ConstraintViolation(
            "; ".join(f"{rule} ({count})" for rule, count in sorted(violations))
        )
