"""Resample sparse change logs to daily granularity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    sequence,
    struct,
    to_date,
    when,
)

from spinlog.functions.periods import timestamp_ntz_literal
from spinlog.model import PLAYLIST_METADATA, PLAYS, TIME_COLUMN, ChangeLog
from spinlog.operators.bags import union_all
from spinlog.operators.changelog import latest_per_key
from spinlog.sources.dataset import read_table

HISTORY_DATE_RANGE = (date(2022, 9, 1), date(2024, 2, 18))


def get_end_of_day_values(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's latest values for every ``day`` on which it has a row."""
    return latest_per_key(
        df.withColumn("day", to_date(TIME_COLUMN)), [*key_cols, "day"], value_cols
    ).drop(TIME_COLUMN)


def compute_play_gains(plays: DataFrame) -> DataFrame:
    """Return each playlist's non-null end-of-day plays and the ``gain`` since its ``previous_day`` with plays, if any."""
    playlist_window = Window.partitionBy("playlist_id").orderBy("day")
    return get_end_of_day_values(
        plays.filter(isnotnull("plays")), ["playlist_id"], ["plays"]
    ).withColumns(
        {
            "previous_day": lag("day").over(playlist_window),
            "gain": col("plays") - lag("plays").over(playlist_window),
        }
    )


def forward_fill_daily(
    df: DataFrame, log: ChangeLog, start_date: date, end_date: date
) -> DataFrame:
    """Forward-fill a change log to one row per key and day from ``start_date`` to ``end_date``, inclusive.

    Days before a key first appears are omitted. ``logged`` is true if the log has a row for that day, and the
    ``day_before`` struct holds the previous day's values.
    """
    key_window = Window.partitionBy(*log.keys).orderBy("logged_day")
    values = struct(*log.values)
    logged_days = get_end_of_day_values(df, log.keys, log.values).withColumnRenamed(
        "day", "logged_day"
    )
    intervals = logged_days.withColumns(
        {
            "since": greatest("logged_day", to_date(timestamp_ntz_literal(start_date))),
            "until": least(
                date_sub(lead("logged_day").over(key_window), 1),
                to_date(timestamp_ntz_literal(end_date)),
            ),
            "replaced": lag(values).over(key_window),
        }
    )
    daily = intervals.filter(col("since") <= col("until")).withColumn(
        "day", explode(sequence("since", "until"))
    )
    is_logged = col("day") == col("logged_day")
    day_before = when(is_logged, col("replaced")).otherwise(values)
    return daily.select(
        *log.keys,
        "day",
        *log.values,
        day_before.alias("day_before"),
        is_logged.alias("logged"),
    )


def build_daily_playlist_state(
    metadata: DataFrame,
    plays: DataFrame,
    described_by: Sequence[str] = tuple(PLAYLIST_METADATA.values),
) -> DataFrame:
    """Return each playlist's forward-filled metadata and plays for every day on which either log has a row.

    ``logged_in`` indicates which logs have a row for that day.
    """
    logs = {"metadata": (metadata, described_by), "plays": (plays, PLAYS.values)}
    entries = union_all(
        df.select(
            "playlist_id",
            to_date(TIME_COLUMN).alias("day"),
            struct(TIME_COLUMN, *value_cols).alias(name),
        )
        for name, (df, value_cols) in logs.items()
    )
    daily = entries.groupBy("playlist_id", "day").agg(
        *[F.max(name).alias(name) for name in logs]
    )
    logged_in = (
        when(isnull("plays"), "metadata")
        .when(isnull("metadata"), "plays")
        .otherwise("both")
    )
    cumulative_window = (
        Window.partitionBy("playlist_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = daily.withColumn("logged_in", logged_in).withColumns(
        {name: last(name, ignorenulls=True).over(cumulative_window) for name in logs}
    )
    fields = [
        f"{name}.{value_col}"
        for name, (_, value_cols) in logs.items()
        for value_col in value_cols
    ]
    return forward_filled.select("playlist_id", "day", *fields, "logged_in")


def playlist_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the stored plays log to one row per playlist and day, with the daily gain."""
    daily = forward_fill_daily(
        read_table(spark, data_dir, PLAYS), PLAYS, *HISTORY_DATE_RANGE
    )
    gain = col("plays") - col("day_before.plays")
    return daily.select("playlist_id", "day", "plays", gain.alias("gain"), "logged")


def playlist_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored metadata and plays logs into a single history of each playlist's full state."""
    return build_daily_playlist_state(
        read_table(spark, data_dir, PLAYLIST_METADATA),
        read_table(spark, data_dir, PLAYS),
    )
