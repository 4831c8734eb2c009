"""Build the feed's four change logs, append new changes, and compute corrections for late-arriving rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnull,
    last,
    lit,
    struct,
    to_date,
    when,
)

from spinlog.functions.feed import is_late, has_required_fields
from spinlog.functions.periods import period_start, validate_granularity
from spinlog.model import (
    ITEM_METADATA,
    PLAYLIST_METADATA,
    PLAYS,
    POSITIONS,
    TIME_COLUMN,
    Dimension,
    ChangeLog,
    Table,
)
from spinlog.operators.changelog import (
    build_change_log,
    filter_changed_rows,
    latest_per_key,
    latest_per_period,
)
from spinlog.operators.dimensions import (
    deduplicated_key_map,
    resolve_keys,
    with_natural_keys,
)
from spinlog.plans.ingest.dimensions import add_dimension_members, build_key_maps
from spinlog.plans.ingest.observations import filter_loggable_rows
from spinlog.session import run_in_parallel, materialize, new_scratch_path
from spinlog.sources.dataset import read_feed, read_tables
from spinlog.sources.store import TableStore


def build_natural_key_log(
    feed: DataFrame, log: ChangeLog, granularity: str = "day"
) -> DataFrame:
    """Build a change log from the feed, with natural keys in place of surrogate ids."""
    return build_change_log(
        filter_loggable_rows(feed), log.natural_keys, log.natural_values, granularity
    )


def resolve_natural_keys(
    df: DataFrame,
    log: ChangeLog,
    dimensions: Mapping[Dimension, DataFrame],
    *extra_cols: str,
) -> DataFrame:
    """Replace the surrogate ids in log rows with the feed's natural keys."""
    resolved_df = with_natural_keys(df, build_key_maps(dimensions))
    return _with_feed_key(
        resolved_df.select(
            *log.natural_keys, TIME_COLUMN, *log.natural_values, *extra_cols
        )
    )


def build_plays_by_granularity(
    feed: DataFrame, granularities: Sequence[str]
) -> DataFrame:
    """Build the plays log at several granularities in a single pass over the feed."""
    for granularity in granularities:
        validate_granularity(granularity)
    hourly_df = latest_per_period(
        filter_loggable_rows(feed), ["playlist_key"], ["plays"], "hour"
    )
    periods = [
        struct(lit(granularity), period_start(TIME_COLUMN, granularity))
        for granularity in granularities
    ]
    exploded_df = hourly_df.select(
        "*", inline(array(*periods)).alias("granularity", "period_start")
    )
    keys = ["granularity", "playlist_key"]
    return _with_feed_key(
        filter_changed_rows(
            latest_per_key(exploded_df, [*keys, "period_start"], ["plays"]),
            keys,
            ["plays"],
        )
    )


def compute_late_corrections(
    feed: DataFrame, allowed_lateness_hours: int = 24
) -> DataFrame:
    """Return the days on which the plays log built from all rows differs from the one built from on-time rows only.

    Both logs are computed in a single pass over the feed.
    """
    entry = struct("timestp", "views")
    by_day = feed.filter(has_required_fields()).groupBy(
        "playlist_id", to_date("timestp").alias("day")
    )
    daily_df = by_day.agg(
        F.max(when(~is_late(allowed_lateness_hours), entry)).alias("old"),
        F.max(entry).alias("new"),
    )
    prior_days_window = (
        Window.partitionBy("playlist_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def null_if_unchanged(name: str) -> Column:
        previous = last(name, ignorenulls=True).over(prior_days_window)
        return when(
            previous.isNull() | ~previous["views"].eqNullSafe(col(name)["views"]),
            col(name),
        ).alias(name)

    changes_df = daily_df.select(
        "playlist_id", "day", null_if_unchanged("old"), null_if_unchanged("new")
    )
    return changes_df.filter(~col("old").eqNullSafe(col("new"))).select(
        "playlist_id",
        "day",
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .otherwise("update")
        .alias("action"),
        col("old.timestp").alias("old_timestamp"),
        col("old.views").alias("old_plays"),
        col("new.timestp").alias("new_timestamp"),
        col("new.views").alias("new_plays"),
    )


def get_append_only_table(log: ChangeLog) -> Table:
    """Return the table for a log stored without its source observations, which can be appended to but not revised."""
    return Table(f"{log.name}_appended", log.columns)


def append_changes(store: TableStore, feed: DataFrame, log: ChangeLog) -> DataFrame:
    """Append the feed's changes to the log's append-only table, assigning surrogate ids to new keys.

    Days up to and including that of a key's latest stored row are skipped, so reruns are idempotent. Returns the
    appended rows with natural keys and the ``previous`` values.
    """
    keys = log.natural_keys
    values = log.natural_values
    table = get_append_only_table(log)
    with store.transaction() as txn:
        existing_key_maps = build_key_maps(
            {dimension: txn.read(dimension) for dimension in log.dimensions}
        )
        stored_df = with_natural_keys(
            latest_per_key(txn.read(table), log.keys, log.values), existing_key_maps
        ).dropna(subset=keys)
        state_df = latest_per_key(stored_df, keys, values).withColumn(
            "is_stored", lit(True)
        )
        daily_df = latest_per_period(
            filter_loggable_rows(feed), keys, values
        ).withColumn("is_stored", lit(False))

        # Prepend the stored state to each key's history, so that the first new day is compared against it.
        stored_day = F.max(when(col("is_stored"), to_date(TIME_COLUMN))).over(
            Window.partitionBy(*keys)
        )
        history_df = state_df.unionByName(daily_df).withColumn(
            "is_past", (to_date(TIME_COLUMN) <= stored_day).eqNullSafe(True)
        )
        changes_df = filter_changed_rows(
            history_df.filter(col("is_stored") | ~col("is_past")),
            keys,
            values,
            keep_previous=True,
        )
        new_df = materialize(
            changes_df.filter(~col("is_stored")).drop("is_stored", "is_past")
        )

        add_dimension_members(txn, feed, log.dimensions)
        key_maps = {
            dimension: deduplicated_key_map(txn.read(dimension), dimension)
            for dimension in log.dimensions
        }
        txn.append(table, resolve_keys(new_df, key_maps))
    return _with_feed_key(new_df)


def _with_feed_key(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("playlist_key", "playlist_id")


def playlist_metadata_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a playlist's name, cover, owner or length changed."""
    return _with_feed_key(
        build_natural_key_log(read_feed(spark, data_dir), PLAYLIST_METADATA)
    )


def playlist_plays_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a playlist's cumulative play count changed."""
    return _with_feed_key(build_natural_key_log(read_feed(spark, data_dir), PLAYS))


def playlist_positions_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a video's position in a playlist changed."""
    return _with_feed_key(build_natural_key_log(read_feed(spark, data_dir), POSITIONS))


def media_item_metadata_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a video's titles, artist or cover changed, across all playlists."""
    return build_natural_key_log(read_feed(spark, data_dir), ITEM_METADATA)


def plays_log_by_granularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays log at hourly, weekly and monthly granularity."""
    return build_plays_by_granularity(
        read_feed(spark, data_dir), ("hour", "week", "month")
    )


def late_row_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays log entries inserted, updated or deleted by rows that arrived more than a day late."""
    return compute_late_corrections(read_feed(spark, data_dir))


def append_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's changes to a copy of the stored positions log, and return the appended rows."""
    tables = read_tables(spark, data_dir, [*POSITIONS.dimensions, POSITIONS])
    tables[get_append_only_table(POSITIONS)] = tables.pop(POSITIONS)
    store = TableStore(spark, new_scratch_path(spark, "positions"))
    with store.transaction() as txn:
        run_in_parallel(spark, lambda table: txn.append(table, tables[table]), tables)
    appended_df = append_changes(store, read_feed(spark, data_dir), POSITIONS)
    return appended_df.withColumn("previous_position", col("previous.position")).drop(
        "previous"
    )
