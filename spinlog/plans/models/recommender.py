"""Recommend videos that are popular within a playlist's community.

Communities are detected from the full graph, and each edge then counts once toward its video's score in its playlist's
community. A playlist's recommendations are the exact top N of that ranking, so the cost scales only with the number of
edges, regardless of video popularity or playlist length.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, sequence

from spinlog.functions.periods import timestamp_ntz_literal
from spinlog.operators.joins import lookup
from spinlog.operators.ranking import with_row_number, top_n_per_group
from spinlog.plans.discovery.graph import PlaylistGraph, join_nodes
from spinlog.plans.discovery.scenes import compute_community_labels
from spinlog.session import materialize_all
from spinlog.sources.dataset import read_feed

TRAINING_CUTOFF_DATE = date(2024, 3, 11)


def recommend(graph: PlaylistGraph, top_n: int = 10) -> DataFrame:
    """Return up to ``top_n`` highest-scoring videos for each playlist, excluding videos it has already contained.

    A video's score is the number of playlists in the community that contain it, plus a fractional tie-breaker that
    increases with its global popularity.
    """
    communities = compute_community_labels(graph)["playlist"]
    edges = join_nodes(graph.edges, communities, "playlist")
    global_score = col("video_degree") / (col("video_degree") + 1)
    community_scores = edges.groupBy("community", "video", "video_degree").agg(
        (count("*") + global_score).alias("score")
    )
    community_ranks, global_ranks, playlist_videos = materialize_all(
        _rank_videos_per_group(community_scores, "community"),
        _rank_videos_per_group(graph.videos.withColumn("score", global_score)),
        with_row_number(
            edges.select("playlist", "community", "video"),
            "slot",
            identity="video",
            groups=["playlist"],
        ),
    )
    # Take (playlist length + ``top_n``) candidates from each ranking, so enough remain after excluding existing videos.
    base_slots = communities.select(
        "playlist", "community", explode(sequence(lit(1), lit(top_n))).alias("slot")
    )
    slots = base_slots.union(
        playlist_videos.select("playlist", "community", col("slot") + top_n)
    )
    candidates = lookup(slots, community_ranks, ["community", "slot"]).unionByName(
        lookup(slots, global_ranks, ["slot"])
    )
    scores = candidates.groupBy("playlist", "video").agg(F.max("score").alias("score"))
    new_videos = scores.join(graph.edges, ["playlist", "video"], "left_anti")
    top_videos = top_n_per_group(
        new_videos, ["playlist"], [desc("score"), "video"], top_n
    ).join(graph.playlists, "playlist")
    return lookup(top_videos, graph.videos, ["video"]).select(
        "playlist_id", "rank", "video_id", "score"
    )


def _rank_videos_per_group(videos: DataFrame, *group_cols: str) -> DataFrame:
    """Rank the videos in each group by descending score, adding the 1-based rank as ``slot``."""
    with_sort_key = videos.select(
        *group_cols, "video", "score", (-col("score")).alias("order")
    )
    return with_row_number(
        with_sort_key, "slot", identity="video", groups=group_cols, order=["order"]
    ).drop("order")


def recommend_playlist_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten videos that each playlist is likely to add next, holding out the feed's last week from training."""
    return recommend(
        PlaylistGraph.of(
            read_feed(spark, data_dir).filter(
                col("timestp") < timestamp_ntz_literal(TRAINING_CUTOFF_DATE)
            )
        )
    )
