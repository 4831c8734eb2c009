"""Multiset (bag) operations that represent duplicate rows as a single row with a ``copies`` count."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from spinlog.operators.costly import repartition_by_keys

COPIES_PER_BATCH = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    first, *rest = dfs = list(dfs)
    if not rest:
        return first
    # Spark re-analyses the whole plan on each union, so build a balanced tree of unions instead of a linear chain.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def count_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return each distinct row with its number of occurrences."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def subtract_counts(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the multiset difference of ``df`` minus ``other_df`` as distinct rows with their remaining ``copies``."""
    signed_df = df.withColumn("copies", lit(1)).unionByName(
        other_df.withColumn("copies", lit(-1))
    )
    return (
        signed_df.groupBy(*df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
    )


def expand_copies(df: DataFrame, copies_per_run: int = COPIES_PER_BATCH) -> DataFrame:
    """Invert ``count_copies`` by repeating each row ``copies`` times. Large counts are split across tasks."""
    copies = col("copies")
    runs_df = df.withColumn(
        "_first", explode(sequence(lit(1), copies, lit(copies_per_run)))
    )
    copy_indices = sequence("_first", least(copies, col("_first") + copies_per_run - 1))
    return (
        repartition_by_keys(runs_df, *runs_df.columns)
        .withColumn("_copy", explode(copy_indices))
        .drop("copies", "_first", "_copy")
    )
