"""Charts by genre. The feed has no genres, so they are looked up in the catalog by song title and artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower

from spinlog.operators.costly import with_costly_columns
from spinlog.operators.joins import lookup
from spinlog.operators.ranking import top_n_per_group
from spinlog.plans.charts.songs import (
    get_chart_sort_order,
    aggregate_placements,
    count_weekly_playlists,
)
from spinlog.plans.lineups import get_current_lineups, get_valid_observations
from spinlog.sources.dataset import read_catalog, read_feed

UNKNOWN_GENRE = "unknown"


def get_video_genres(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``video_id`` and lowercase ``genre``."""
    credits = (
        get_valid_observations(feed)
        .select("video_id", "track_title", "artist_name")
        .distinct()
    )
    with_join_keys = with_costly_columns(
        credits, {"track": lower("track_title"), "artist": lower("artist_name")}
    )
    catalog_entries = catalog.select("track", "artist", "genre").dropna()
    genre_lookup = with_costly_columns(
        catalog_entries, {name: lower(name) for name in catalog_entries.columns}
    ).distinct()
    return (
        lookup(with_join_keys, genre_lookup, ["track", "artist"])
        .select("video_id", "genre")
        .distinct()
    )


def build_genre_charts(
    feed: DataFrame, catalog: DataFrame, size: int = 20
) -> DataFrame:
    """Return each genre's top videos by number of current lineups. A video is ranked in each of its genres."""
    videos = aggregate_placements(get_current_lineups(feed), "video_id").join(
        get_video_genres(feed, catalog), "video_id"
    )
    ranked = top_n_per_group(videos, ["genre"], get_chart_sort_order(), size)
    return ranked.select("genre", "rank", "video_id", "playlists", "best_position")


def compute_genre_shares(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each genre's share of weekly placements. A video counts once, under its alphabetically first genre."""
    genres = (
        get_video_genres(feed, catalog)
        .groupBy("video_id")
        .agg(F.min("genre").alias("genre"))
    )
    videos = (
        count_weekly_playlists(feed)
        .join(genres, "video_id", "left")
        .fillna(UNKNOWN_GENRE, ["genre"])
    )
    weekly_totals = videos.groupBy("week", "genre").agg(
        F.sum("playlists").alias("placements"), count("*").alias("videos")
    )
    return weekly_totals.withColumn(
        "share",
        col("placements") / F.sum("placements").over(Window.partitionBy("week")),
    )


def top_songs_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top 20 videos by current playlist count."""
    return build_genre_charts(read_feed(spark, data_dir), read_catalog(spark, data_dir))


def genre_weekly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's weekly share of all playlist placements."""
    return compute_genre_shares(
        read_feed(spark, data_dir), read_catalog(spark, data_dir)
    )
