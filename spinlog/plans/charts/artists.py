"""Artist reach and daily presence across playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from spinlog.operators.joins import lookup
from spinlog.operators.ranking import top_n
from spinlog.plans.lineups import get_valid_observations
from spinlog.sources.dataset import read_feed

ROLLING_DAYS = 7


def build_reach_chart(feed: DataFrame, size: int = 100) -> DataFrame:
    """Rank artists by the total plays of their current playlists, counting each playlist once per artist."""
    observations = get_valid_observations(feed)
    latest_views = F.max(when(isnotnull("views"), struct("timestp", "views")))["views"]
    plays = coalesce(latest_views, lit(0))
    playlists = observations.groupBy("playlist_id").agg(
        F.max("day").alias("day"), plays.alias("plays")
    )
    by_placement = observations.filter(isnotnull("artist_name")).groupBy(
        "artist_name", "playlist_id", "video_id"
    )
    current_placements = lookup(
        by_placement.agg(F.max("day").alias("day")), playlists, ["playlist_id", "day"]
    )

    # Deduplicate to one row per artist and playlist (with its plays) and one row per artist and video.
    playlist_keys = ["artist_name", "playlist_id", "plays"]
    video_keys = ["artist_name", "video_id"]
    deduplicated = current_placements.groupingSets(
        [playlist_keys, video_keys], *playlist_keys, "video_id"
    ).count()
    artists = deduplicated.groupBy("artist_name").agg(
        count("playlist_id").alias("playlists"),
        count("video_id").alias("videos"),
        F.sum("plays").alias("reach"),
    )
    return top_n(artists, [desc("reach"), "artist_name"], size).select(
        "rank", *artists.columns
    )


def compute_daily_presence(feed: DataFrame) -> DataFrame:
    """Count each artist's playlists and videos per day, along with rolling 7-day and new playlist counts.

    The rolling distinct count avoids collecting sets. Each appearance is expanded to the days before the artist's next
    appearance in that playlist, capped at a week, so a playlist is counted at most once per day.
    """
    observations = get_valid_observations(feed).filter(isnotnull("artist_name"))
    daily_videos = observations.groupBy("artist_name", "day").agg(
        count_distinct("video_id").alias("videos"),
        F.min("position").alias("best_position"),
    )
    appearance_window = Window.partitionBy("artist_name", "playlist_id").orderBy("day")
    covered_days = least(
        datediff(lead("day").over(appearance_window), "day"), lit(ROLLING_DAYS)
    )
    appearances = observations.select("artist_name", "playlist_id", "day").distinct()
    intervals = appearances.withColumns(
        {
            "covered_days": covered_days,
            "is_new": lag("day").over(appearance_window).isNull(),
        }
    )
    exploded_days = intervals.withColumn(
        "offset", explode(sequence(lit(0), col("covered_days") - 1))
    )
    is_observed = col("offset") == 0
    daily_playlists = exploded_days.groupBy(
        "artist_name", date_add("day", "offset").alias("day")
    ).agg(
        count_if(is_observed).alias("playlists"),
        count("*").alias("playlists_7d"),
        count_if(is_observed & col("is_new")).alias("new_playlists"),
    )
    return daily_videos.join(daily_playlists, ["artist_name", "day"]).select(
        "artist_name",
        "day",
        "playlists",
        "videos",
        "best_position",
        "playlists_7d",
        "new_playlists",
    )


def top_artists_by_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 artists by total plays of their current playlists."""
    return build_reach_chart(read_feed(spark, data_dir))


def artist_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's daily playlist presence, with a rolling 7-day playlist count."""
    return compute_daily_presence(read_feed(spark, data_dir))
