"""Time-ordered operations that tolerate skewed keys.

A window partitioned only by key would send a hot key's entire history to one task. These windows are partitioned by key
and hour instead, and state that crosses hour boundaries is computed from a summary with one row per key and hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from spinlog.functions.periods import period_start
from spinlog.model import TIME_COLUMN
from spinlog.operators.bags import union_all
from spinlog.operators.changelog import latest_per_key
from spinlog.operators.joins import lookup

PROBES_PER_WINDOW = 500_000


def deduplicate_by_key_and_time(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    time_col: str = TIME_COLUMN,
) -> DataFrame:
    """Keep the row with the greatest ``values`` for each key and timestamp. Nulls sort lowest."""
    return latest_per_key(
        df.withColumn("_instant", col(time_col)), [*keys, "_instant"], values, time_col
    ).drop("_instant")


def add_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    time_col: str = TIME_COLUMN,
) -> DataFrame:
    """Add row number, lag and lead columns per key in time order. Rows must be unique by key and timestamp.

    Adds ``sequence_no`` (1-based), ``previous`` (a struct of the previous row's values, null on a key's first row)
    and ``next_time``.
    """
    hour_keys = [*keys, "_hour"]
    state = struct(*values)
    bucketed = df.withColumn("_hour", period_start(time_col, "hour"))
    hourly_summary = bucketed.groupBy(*hour_keys).agg(
        count("*").alias("rows"),
        F.min(time_col).alias("first_time"),
        max_by(state, time_col).alias("last_state"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_hour")
    hour_boundaries = hourly_summary.select(
        *hour_keys,
        (F.sum("rows").over(key_window) - col("rows")).alias("_rows_before"),
        lag("last_state").over(key_window).alias("_state_before"),
        lead("first_time").over(key_window).alias("_time_after"),
    )
    hour_window = Window.partitionBy(*hour_keys).orderBy(time_col)
    return bucketed.join(hour_boundaries, hour_keys).select(
        *df.columns,
        (col("_rows_before") + row_number().over(hour_window)).alias("sequence_no"),
        coalesce(lag(state).over(hour_window), "_state_before").alias("previous"),
        coalesce(lead(time_col).over(hour_window), "_time_after").alias("next_time"),
    )


def as_of_join(
    df: DataFrame,
    time_col: str,
    log: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    probes_per_window: int = PROBES_PER_WINDOW,
) -> DataFrame:
    """Add to each row the ``values`` of its key's latest ``log`` row at or before ``time_col``, or nulls if none exists.

    The inputs are unioned and sorted, which avoids a per-key cross product. An hour with more than ``probes_per_window``
    rows of ``df`` is salted across several window partitions, and that hour's log rows are replicated to each.
    """
    hour_keys = [*keys, "_hour"]
    for column in (*keys, TIME_COLUMN):
        log = log.filter(isnotnull(column))
    log_entries = log.groupBy(*keys, col(TIME_COLUMN).alias(time_col)).agg(
        F.max(struct(TIME_COLUMN, *values)).alias("_entry")
    )
    events = union_all([df, log_entries]).withColumn(
        "_hour", period_start(time_col, "hour")
    )
    is_probe = col("_entry").isNull()

    hourly_summary = events.groupBy(*hour_keys).agg(
        F.max("_entry").alias("last_entry"), count_if(is_probe).alias("probes")
    )
    prior_hours_window = (
        Window.partitionBy(*keys)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hour_start_states = (
        hourly_summary.withColumn(
            "_opening", last("last_entry", ignorenulls=True).over(prior_hours_window)
        )
        .filter(col("probes") > 0)
        .select(
            *hour_keys,
            "_opening",
            ceil(col("probes") / probes_per_window).alias("_windows"),
        )
    )

    num_salts = coalesce("_windows", lit(1))
    probe_salt = array(pmod(xxhash64(*df.columns), num_salts))
    salted = lookup(events, hour_start_states, hour_keys, "left").withColumn(
        "_window",
        explode(
            when(is_probe, probe_salt).otherwise(sequence(lit(0), col("_windows") - 1))
        ),
    )
    running_window = (
        Window.partitionBy(*hour_keys, "_window")
        .orderBy(time_col, is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = salted.withColumn(
        "_found",
        coalesce(last("_entry", ignorenulls=True).over(running_window), "_opening"),
    )
    return forward_filled.filter(is_probe).select(
        *df.columns, *[f"_found.{name}" for name in values]
    )
