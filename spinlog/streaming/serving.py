"""Streaming jobs that maintain the serving tables read by dashboards."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, struct
from pyspark.sql.streaming import DataStreamWriter

from spinlog.functions.feed import has_required_fields
from spinlog.functions.isrc import is_valid_isrc, normalize_isrc
from spinlog.model import Table
from spinlog.operators.costly import with_costly_columns
from spinlog.operators.joins import lookup, tiled_join
from spinlog.operators.ranking import top_n_per_group
from spinlog.plans.charts.songs import get_chart_sort_order, aggregate_placements
from spinlog.plans.lineups import daily_lineups
from spinlog.session import materialize
from spinlog.sources.dataset import read_catalog
from spinlog.sources.store import TableStore, Transaction
from spinlog.streaming.replay import replay_feed
from spinlog.streaming.sink import into_store

# Above this many ISRCs per song, the join fan-out is too large for a plain lookup.
SMALL_CODE_SET_LIMIT = 100

DAILY_CHARTS = Table(
    "daily_charts",
    {
        "day": "date",
        "rank": "int",
        "video_id": "string",
        "playlists": "bigint",
        "best_position": "int",
    },
)
_LINEUPS = Table(
    "daily_lineups",
    {"playlist_id": "string", "day": "date", "video_id": "string", "position": "int"},
    time="day",
)

CURRENT_POSITIONS = Table(
    "current_positions",
    {
        "playlist_id": "string",
        "video_id": "string",
        "position": "int",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
    },
    bucket_by="playlist_id",
)
PLACEMENTS = Table(
    "isrc_placements",
    {
        "playlist_id": "string",
        "isrc": "string",
        "first_seen": "timestamp_ntz",
        "video_id": "string",
    },
    bucket_by="playlist_id",
)


def keep_current_positions(feed: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``CURRENT_POSITIONS``: the latest position and first/last seen times per playlist and video.

    Each micro-batch is upserted into the affected buckets. A late-arriving older row never overwrites a newer position.
    """

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert(
            CURRENT_POSITIONS,
            materialize(_get_latest_positions(batch_df)),
            _get_latest_positions,
        )

    updates = feed.filter(has_required_fields()).select(
        "playlist_id", "video_id", "position", "timestp", "timestp"
    )
    return into_store(
        updates.toDF(*CURRENT_POSITIONS.columns),
        store,
        "current_positions",
        merge_batch,
    )


def keep_placements(
    feed: DataFrame, store: TableStore, catalog: DataFrame
) -> DataStreamWriter:
    """Maintain ``PLACEMENTS``: the time and video ID of each recording's first appearance in each playlist.

    The feed is joined to the catalog on lowercased title and artist. The catalog is normalized and materialized once.
    """
    normalized_cols = {
        "track": lower("track"),
        "artist": lower("artist"),
        "isrc": normalize_isrc("isrc"),
    }
    normalized_df = with_costly_columns(catalog, normalized_cols).select(
        *normalized_cols
    )
    isrc_df = materialize(
        normalized_df.filter(is_valid_isrc("isrc")).dropna().distinct()
    )
    join_keys = ["track", "artist"]
    group_keys = ["playlist_id", "video_id", "track_title", "artist_name"]
    join_fn = (
        lookup
        if isrc_df.groupBy(*join_keys)
        .count()
        .filter(col("count") > SMALL_CODE_SET_LIMIT)
        .isEmpty()
        else tiled_join
    )

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        first_seen_df = batch_df.groupBy(*group_keys).agg(
            F.min("timestp").alias("first_seen")
        )
        keyed_df = with_costly_columns(
            first_seen_df,
            {"track": lower("track_title"), "artist": lower("artist_name")},
        )
        placements_df = _get_first_placements(
            join_fn(_get_first_placements(keyed_df, of=join_keys), isrc_df, join_keys)
        )
        txn.upsert(PLACEMENTS, materialize(placements_df), _get_first_placements)

    return into_store(
        feed.filter(has_required_fields()).select(*group_keys, "timestp"),
        store,
        "isrc_placements",
        merge_batch,
    )


def keep_daily_charts(
    feed: DataFrame, store: TableStore, size: int = 10
) -> DataStreamWriter:
    """Maintain ``DAILY_CHARTS``: each day's top videos by playlist count. A late row causes its day to be recomputed."""

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        affected_days = txn.append(_LINEUPS, daily_lineups(batch_df))
        txn.consolidate(_LINEUPS, _get_best_positions)
        video_stats_df = aggregate_placements(
            _get_best_positions(txn.read(_LINEUPS, affected_days)), "day", "video_id"
        )
        updated_charts_df = top_n_per_group(
            video_stats_df, ["day"], get_chart_sort_order(), size
        )
        txn.replace(
            DAILY_CHARTS,
            txn.read(DAILY_CHARTS)
            .filter(~col("day").isin(affected_days))
            .unionByName(updated_charts_df),
        )

    return into_store(
        feed.select("playlist_id", "video_id", "timestp", "position"),
        store,
        "daily_charts",
        merge_batch,
    )


def _get_latest_positions(updates: DataFrame) -> DataFrame:
    latest = F.max(struct("last_seen", "position"))
    return updates.groupBy("playlist_id", "video_id").agg(
        latest["position"].alias("position"),
        F.min("first_seen").alias("first_seen"),
        latest["last_seen"].alias("last_seen"),
    )


def _get_first_placements(
    updates: DataFrame, of: Sequence[str] = ("isrc",)
) -> DataFrame:
    earliest_df = updates.groupBy("playlist_id", *of).agg(
        F.min(struct("first_seen", "video_id")).alias("first")
    )
    return earliest_df.select("playlist_id", *of, "first.*")


def _get_best_positions(lineups: DataFrame) -> DataFrame:
    return lineups.groupBy("playlist_id", "day", "video_id").agg(
        F.min("position").alias("position")
    )


def stream_current_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream and return each video's latest position in each playlist."""
    return replay_feed(spark, data_dir, keep_current_positions, "position").read(
        CURRENT_POSITIONS
    )


def stream_isrc_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream and return each catalog recording's first appearance in each playlist."""
    job = partial(keep_placements, catalog=read_catalog(spark, data_dir))
    return replay_feed(spark, data_dir, job, "track_title", "artist_name").read(
        PLACEMENTS
    )


def stream_daily_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed as a stream and return each day's top ten videos by playlist count."""
    return replay_feed(spark, data_dir, keep_daily_charts, "position").read(
        DAILY_CHARTS
    )
