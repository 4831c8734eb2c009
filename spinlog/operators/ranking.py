"""Row numbering and top-N selection for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from spinlog.functions.columns import quoted_columns, unique_column_name

BIN_BITS = 12


def with_row_number(
    rows: DataFrame,
    output_column: str,
    identity: str,
    groups: Sequence[str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers from 1 within each group, without sorting a whole group in one task.

    Rows are ordered by the ``order`` columns, which should have low cardinality. Ties are broken by a hash of
    ``identity``, which must be unique within a group. That order is arbitrary but deterministic across groups, runs
    and retries. Rows are numbered within hash bins, and only the cumulative sum of bin sizes is computed sequentially.
    Rows with a null in ``groups`` or ``order`` are dropped.
    """
    bin_column, offset_column, position_column = (
        unique_column_name(rows, base_name)
        for base_name in ("_bin", "_offset", "_place")
    )
    bin_keys = [*groups, *order, bin_column]
    # Filter nulls up front so the join adds no null check to just one side, and both sides reuse the upstream shuffles.
    for column in (*groups, *order):
        rows = rows.filter(isnotnull(column))
    binned = rows.withColumn(
        bin_column, shiftrightunsigned(xxhash64(identity), 64 - BIN_BITS)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*groups).orderBy(*order, bin_column)
    )
    offsets = (
        binned.groupBy(*bin_keys)
        .count()
        .select(*bin_keys, (cumulative_count - col("count")).alias(offset_column))
    )
    if not groups and not order:
        offsets = broadcast(offsets)  # At most 2 ** BIN_BITS rows.
    numbered = binned.withColumn(
        position_column,
        row_number().over(Window.partitionBy(*bin_keys).orderBy(identity)),
    )
    return numbered.join(offsets, bin_keys).select(
        *quoted_columns(rows),
        (col(offset_column) + col(position_column)).alias(output_column),
    )


def top_n_per_group(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``rank`` column.

    For limits of up to 1,000, Spark applies the limit within each task, so skewed groups shrink before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)


def top_n(rows: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows overall, with a 1-based ``rank`` column."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )
