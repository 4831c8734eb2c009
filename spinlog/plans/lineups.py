"""Derive each playlist's daily video membership from the feed, since the logs never record video removals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    nullif,
    shiftleft,
    shiftright,
    to_date,
    unix_date,
)

from spinlog.functions.feed import has_required_fields, valid_position
from spinlog.operators.joins import with_group_aggregates

_POSITION_SENTINEL = 2**31


def get_valid_observations(feed: DataFrame) -> DataFrame:
    """Return feed rows that have all required fields, adding a ``day`` column and setting invalid positions to null."""
    return feed.filter(has_required_fields()).withColumns(
        {"day": to_date("timestp"), "position": valid_position()}
    )


def daily_lineups(feed: DataFrame) -> DataFrame:
    """Return one row per playlist, day and video, with the video's minimum ``position`` that day."""
    return (
        get_valid_observations(feed)
        .groupBy("playlist_id", "day", "video_id")
        .agg(F.min("position").alias("position"))
    )


def get_current_lineups(feed: DataFrame) -> DataFrame:
    """Return the videos from each playlist's last crawled day, each with its minimum ``position`` that day."""
    # Pack the day (upper 32 bits) and the inverted position (lower 32 bits) into one bigint, so a single max finds
    # each video's last day and its minimum position on that day without a sort.
    inverted_position = coalesce(_POSITION_SENTINEL - col("position"), lit(0))
    max_packed_key = F.max(
        shiftleft(unix_date("day").cast("bigint"), 32) + inverted_position
    )
    position = _POSITION_SENTINEL - nullif(max_packed_key.bitwiseAND(2**32 - 1), lit(0))
    by_playlist_video = get_valid_observations(feed).groupBy("playlist_id", "video_id")
    last_seen = by_playlist_video.agg(
        shiftright(max_packed_key, 32).alias("day"),
        position.cast("int").alias("position"),
    )
    with_last_day = with_group_aggregates(
        last_seen, ["playlist_id"], F.max("day").alias("last_day")
    )
    return with_last_day.filter(col("day") >= col("last_day")).select(
        "playlist_id", "video_id", "position"
    )


def get_crawled_days(feed: DataFrame) -> DataFrame:
    """Return each playlist's crawled days, with the adjacent crawled days as ``previous_day`` and ``next_day``."""
    playlist_window = Window.partitionBy("playlist_id").orderBy("day")
    adjacent_days = {
        "previous_day": lag("day").over(playlist_window),
        "next_day": lead("day").over(playlist_window),
    }
    return (
        get_valid_observations(feed)
        .select("playlist_id", "day")
        .distinct()
        .withColumns(adjacent_days)
    )
