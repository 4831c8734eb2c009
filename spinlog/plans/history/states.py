"""Current and point-in-time snapshots of the change logs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, isnotnull, when

from spinlog.functions.periods import hours_interval, timestamp_ntz_literal
from spinlog.model import (
    ITEM_METADATA,
    PLAYLIST_METADATA,
    PLAYLISTS,
    PLAYS,
    POSITIONS,
    TIME_COLUMN,
    USERS,
    ChangeLog,
    Table,
)
from spinlog.operators.changelog import latest_per_key
from spinlog.operators.joins import lookup
from spinlog.operators.timeline import as_of_join
from spinlog.sources.dataset import read_table, read_tables

SNAPSHOT_DATE = date(2024, 1, 1)
HOURS_PER_WEEK = 168


def get_latest_state(
    df: DataFrame, log: ChangeLog, as_of: date | None = None
) -> DataFrame:
    """Return each key's latest log row, at or before ``as_of`` if given. A date means midnight at the start of that day."""
    filtered = (
        df
        if as_of is None
        else df.filter(col(TIME_COLUMN) <= timestamp_ntz_literal(as_of))
    )
    return latest_per_key(filtered, log.keys, log.values)


def get_current_items(versions: DataFrame) -> DataFrame:
    """Return each video's current titles and ``artist_id``."""
    return latest_per_key(
        versions, ["media_item_id"], ["primary_title", "secondary_title", "artist_id"]
    )


def get_current_credits(versions: DataFrame, artists: DataFrame) -> DataFrame:
    """Return ``get_current_items`` joined with ``artist_name``, which is null if the artist is missing."""
    artist_names = artists.select("id", "name").toDF("artist_id", "artist_name")
    return lookup(get_current_items(versions), artist_names, ["artist_id"], "left")


def get_playlist_states(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each playlist's latest name, cover, owner, length and plays. Values missing from the logs are null."""
    metadata = get_latest_state(
        tables[PLAYLIST_METADATA], PLAYLIST_METADATA
    ).withColumnRenamed(TIME_COLUMN, "described_at")
    playlists = tables[PLAYLISTS].select(col("id").alias("playlist_id"), "source_id")
    states = playlists.join(metadata, "playlist_id", "left").join(
        get_latest_state(tables[PLAYS], PLAYS), "playlist_id", "left"
    )
    owners = tables[USERS].select("id", "source_id").toDF("user_id", "owner_source_id")
    return lookup(states, owners, ["user_id"], "left").select(
        "playlist_id",
        "source_id",
        "playlist_name",
        "cover_url",
        "user_id",
        "owner_source_id",
        "num_media_items",
        "plays",
        greatest("described_at", TIME_COLUMN).alias("last_change"),
    )


def get_positions_as_of(
    positions: DataFrame, versions: DataFrame, as_of: date
) -> DataFrame:
    """Return each playlist's last known video positions at ``as_of``, with the titles valid at that time.

    Removals are never logged, so a removed video keeps its last position.
    """
    titles = latest_per_key(
        versions.filter(col(TIME_COLUMN) <= timestamp_ntz_literal(as_of)),
        ["media_item_id"],
        ["primary_title"],
    ).drop(TIME_COLUMN)
    with_titles = lookup(
        get_latest_state(positions, POSITIONS, as_of), titles, ["media_item_id"], "left"
    )
    return with_titles.select(
        "playlist_id",
        "media_item_id",
        "position",
        col(TIME_COLUMN).alias("since"),
        "primary_title",
    )


def compute_position_exposure(positions: DataFrame, plays: DataFrame) -> DataFrame:
    """Return each position change with the playlist's last known plays at that time and one week later."""
    position_changes = positions.groupBy(*POSITIONS.primary_key).agg(
        F.max("position").alias("position")
    )
    lookup_times = position_changes.withColumn(
        "at",
        explode(array(TIME_COLUMN, col(TIME_COLUMN) + hours_interval(HOURS_PER_WEEK))),
    )
    with_plays = as_of_join(
        lookup_times, "at", plays.filter(isnotnull("plays")), ["playlist_id"], ["plays"]
    )
    plays_at_change = F.max(when(col("at") == col(TIME_COLUMN), col("plays")))
    plays_week_later = F.max(when(col("at") > col(TIME_COLUMN), col("plays")))
    return with_plays.groupBy(*POSITIONS.columns).agg(
        plays_at_change.alias("plays_then"),
        plays_week_later.alias("plays_week_later"),
        (plays_week_later - plays_at_change).alias("week_gain"),
    )


def current_playlist_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored playlist's latest known name, cover, owner, length and plays."""
    return get_playlist_states(
        read_tables(spark, data_dir, [PLAYLISTS, USERS, PLAYLIST_METADATA, PLAYS])
    )


def positions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's last known video positions at the start of 2024, with the titles valid at that time."""
    positions = read_table(spark, data_dir, POSITIONS)
    versions = read_table(spark, data_dir, ITEM_METADATA)
    return get_positions_as_of(positions, versions, SNAPSHOT_DATE)


def positions_with_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure exposure for each stored position change from the playlist's plays at that time and one week later."""
    return compute_position_exposure(
        read_table(spark, data_dir, POSITIONS), read_table(spark, data_dir, PLAYS)
    )
