"""Personalized PageRank of videos on the playlist-video graph, with restarts weighted by playlist views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from spinlog.plans.discovery.graph import PlaylistGraph, join_nodes
from spinlog.session import materialize
from spinlog.sources.dataset import read_feed

ROUND_TRIPS_PER_CHECKPOINT = 2


def compute_exposure_scores(
    graph: PlaylistGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each video's PageRank ``score`` after ``iterations`` synchronous updates, starting from playlist weights.

    The graph is bipartite, so the final video scores depend only on the previous iteration's playlist scores, which
    depend only on the video scores before that, and so on. Computing only this alternating chain halves the work.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    weight = greatest("views", lit(1)).cast("double")
    restart_prob = weight / (graph.playlists.agg(F.sum(weight)).first()[0] or 1.0)

    def propagate_to_videos(playlists: DataFrame) -> DataFrame:
        videos = join_nodes(graph.edges, playlists, "playlist").groupBy(
            "video", "video_degree"
        )
        return videos.agg(
            (damping * F.sum(col("score") / col("playlist_degree"))).alias("score")
        )

    def propagate_to_playlists(videos: DataFrame) -> DataFrame:
        playlists = join_nodes(graph.edges, videos, "video").groupBy(
            "playlist", "playlist_degree"
        )
        incoming_score = F.sum(col("score") / col("video_degree"))
        return playlists.agg(
            ((1 - damping) * F.max(restart_prob) + damping * incoming_score).alias(
                "score"
            )
        )

    # With an even iteration count, the chain starts from all-zero video scores, so playlists get only the restart term.
    initial_score = restart_prob if iterations % 2 else (1 - damping) * restart_prob
    scores = graph.playlists.select(
        "playlist", "playlist_degree", initial_score.alias("score")
    )
    for round_trip in range(1, (iterations + 1) // 2):
        scores = propagate_to_playlists(propagate_to_videos(scores))
        if round_trip % ROUND_TRIPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    video_scores = graph.videos.join(
        propagate_to_videos(scores), ["video", "video_degree"]
    )
    return video_scores.select(
        "video_id", col("video_degree").alias("playlists"), "score"
    )


def song_exposure_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each video by the probability that a random walk over the playlist graph visits it."""
    return compute_exposure_scores(PlaylistGraph.of(read_feed(spark, data_dir)))
