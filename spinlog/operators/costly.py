"""Helpers that parallelize expensive per-row computations and prevent their re-evaluation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from spinlog.session import is_single_process
from spinlog.sources.files import get_file_size

MIN_SPLIT_BYTES = 4 * 2**20


def with_costly_columns(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once, at this point in the plan.

    The optimizer inlines a projected expression into every filter and null check on it, and pushes the copies below
    aggregations, where there are far more rows. Wrapping the expressions in a generator prevents this pushdown.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(
        *passthrough_columns,
        inline(
            array(struct(*[column.alias(name) for name, column in columns.items()]))
        ),
    )


def repartition_by_keys(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count, so that AQE does not coalesce small partitions."""
    spark = rows.sparkSession
    if is_single_process(spark):
        return rows.repartition(spark.sparkContext.defaultParallelism, *keys)
    return rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` only if its input files are too few and too small to give every core a task."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = [] if rows.isStreaming else rows.inputFiles()
    needs_repartition = (
        0 < len(files) < cores
        and sum(get_file_size(spark, file) for file in files) < cores * MIN_SPLIT_BYTES
    )
    return rows.repartition(cores) if needs_repartition else rows
