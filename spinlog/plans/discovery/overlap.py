"""Playlist similarity and video co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spinlog.operators.cooccurrence import top_cooccurring_items
from spinlog.operators.sets import find_similar_sets
from spinlog.plans.lineups import get_current_lineups, get_valid_observations
from spinlog.session import materialize
from spinlog.sources.dataset import read_feed


def find_similar_playlists(feed: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return playlist pairs whose video sets, over the whole feed, have Jaccard similarity of at least ``threshold``."""
    members = materialize(
        get_valid_observations(feed)
        .select("playlist_id", "video_id")
        .distinct()
        .toDF("set_id", "member")
    )
    pairs = find_similar_sets(members, threshold).toDF(
        "playlist_a", "playlist_b", "videos_a", "videos_b", "shared"
    )
    return pairs.withColumn(
        "similarity",
        col("shared") / (col("videos_a") + col("videos_b") - col("shared")),
    )


def find_related_videos(
    feed: DataFrame, top_n: int = 5, min_shared: int = 2
) -> DataFrame:
    """For each video, return the ``top_n`` videos that co-occur with it most often in current lineups."""
    members = materialize(
        get_current_lineups(feed)
        .select("playlist_id", "video_id")
        .toDF("group", "item")
    )
    related = top_cooccurring_items(members, top_n, min_shared).select(
        "item", "rank", "other", "shared"
    )
    return related.toDF("video_id", "rank", "related_video_id", "shared")


def copied_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate playlists, which inflate playlist counts."""
    return find_similar_playlists(read_feed(spark, data_dir))


def related_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each video, return the five videos that co-occur with it most often in current playlists."""
    return find_related_videos(read_feed(spark, data_dir))
