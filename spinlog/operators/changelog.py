"""Build change logs by deduplicating observations to the latest row per key and period, then dropping unchanged rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lag,
    last,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
)

from spinlog.functions.periods import period_start
from spinlog.model import TIME_COLUMN


def latest_per_key(
    df: DataFrame, keys: Sequence[str], values: Sequence[str], time: str = TIME_COLUMN
) -> DataFrame:
    """Return the latest row per key. Timestamp ties go to the greatest ``values``, compared in order with nulls lowest.

    Partial aggregation means each task shuffles only one row per key, even for hot keys.
    """
    # This runs as a sort-based aggregate. A leading hash resolves most comparisons without reading the key columns.
    grouped = df.groupBy(xxhash64(*keys), *keys)
    return grouped.agg(F.max(struct(time, *values)).alias("_latest")).select(
        *keys, "_latest.*"
    )


def latest_per_period(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    granularity: str = "day",
    time: str = TIME_COLUMN,
) -> DataFrame:
    """Return the latest row per key and hour, day, week or month, breaking ties as in ``latest_per_key``."""
    period_df = df.withColumn("_period", period_start(time, granularity))
    return latest_per_key(period_df, [*keys, "_period"], values, time).drop("_period")


def filter_changed_rows(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    time: str = TIME_COLUMN,
    keep_previous: bool = False,
) -> DataFrame:
    """Keep each key's first row and every row whose values differ from the previous row, using null-safe equality.

    The input must have at most one row per key and period, which bounds the size of each window partition. If
    ``keep_previous`` is set, the output includes a ``previous`` struct with the previous row's values.
    """
    current = struct(*values)
    lagged_df = df.withColumn(
        "previous", lag(current).over(Window.partitionBy(*keys).orderBy(time))
    )
    changed_df = lagged_df.filter(~current.eqNullSafe(col("previous")))
    return changed_df if keep_previous else changed_df.drop("previous")


def build_change_log(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    granularity: str = "day",
    time: str = TIME_COLUMN,
) -> DataFrame:
    """Return the latest row per key and period, unless it is unchanged from the key's previous observed period.

    Periods with no rows produce no output. The operation is idempotent and unaffected by duplicates or row order.
    """
    return filter_changed_rows(
        latest_per_period(df, keys, values, granularity, time), keys, values, time
    )


def log_revisions(
    known: DataFrame,
    fresh: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    tie_order: Sequence[str],
) -> DataFrame:
    """Return the inserts and deletes (``action``) that adding ``fresh`` rows causes in the daily log of ``known`` rows.

    Both inputs must have few rows per key and day. Timestamp ties are broken by ``tie_order``, which must include
    ``values``. The old and new logs are computed together in a single shuffle.
    """
    record = struct(TIME_COLUMN, *tie_order)
    action_by_side = {"old": "delete", "new": "insert"}
    combined_df = known.select(*keys, record.alias("old"), record.alias("new")).union(
        fresh.select(*keys, lit(None), record)
    )
    daily_groups = combined_df.repartition(*keys).groupBy(
        *keys, to_date(f"new.{TIME_COLUMN}").alias("day")
    )
    key_window = Window.partitionBy(*keys).orderBy("day")

    def extract_values(row: Column) -> Column:
        return when(
            row.isNotNull(), struct(*[row[name].alias(name) for name in values])
        )

    def keep_if_changed(side: str) -> Column:
        previous = last(side, ignorenulls=True).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return when(
            ~extract_values(col(side)).eqNullSafe(extract_values(previous)), col(side)
        ).alias(side)

    logs_df = daily_groups.agg(
        *[F.max(side).alias(side) for side in action_by_side]
    ).select(*keys, *map(keep_if_changed, action_by_side))
    actions = [
        struct(col(side).alias("row"), lit(action).alias("action"))
        for side, action in action_by_side.items()
    ]
    diff_df = logs_df.filter(~col("old").eqNullSafe(col("new"))).select(
        *keys, inline(array(*actions))
    )
    return diff_df.filter(isnotnull("row")).select(
        *keys, *[f"row.{name}" for name in (TIME_COLUMN, *values)], "action"
    )


def split_deletes_and_inserts(
    diff_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a diff into the keys to delete and the rows to insert."""
    is_deleted = col("action") == "delete"
    return diff_df.filter(is_deleted).select(*keys), diff_df.filter(~is_deleted).drop(
        "action"
    )


def log_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two versions of a log, tagging added rows with the ``action`` insert and removed rows with delete."""
    signed_df = old_df.withColumn("_sign", lit(-1)).unionByName(
        new_df.withColumn("_sign", lit(1))
    )
    diff_df = (
        signed_df.groupBy(*old_df.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter(col("_sign") != 0)
    )
    return diff_df.select(
        *old_df.columns,
        when(col("_sign") > 0, "insert").otherwise("delete").alias("action"),
    )
