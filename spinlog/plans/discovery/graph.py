"""Bipartite graph of playlists and every video they have contained."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spinlog.functions.feed import has_required_fields
from spinlog.operators.joins import lookup
from spinlog.operators.ranking import with_row_number
from spinlog.session import materialize, materialize_all

HUB_DEGREE = 1_000_000


@dataclass(frozen=True)
class PlaylistGraph:
    """Materialized nodes and edges. Iterative jobs use the compact numeric node ids ``playlist`` and ``video``.

    * ``playlists``: ``playlist_id``, ``playlist``, ``playlist_degree`` and the maximum ``views``
    * ``videos``: ``video_id``, ``video``, ``video_degree``
    * ``edges``: the node ids and degrees of both endpoints, and the playlist's ``views``
    """

    playlists: DataFrame
    videos: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, feed: DataFrame) -> PlaylistGraph:
        grouped = feed.filter(has_required_fields()).groupBy("playlist_id", "video_id")
        pairs = materialize(grouped.agg(F.max("views").alias("views")))
        playlist_stats = pairs.groupBy("playlist_id").agg(
            count("*").alias("playlist_degree"), F.max("views").alias("views")
        )
        video_stats = pairs.groupBy("video_id").agg(count("*").alias("video_degree"))
        playlists, videos = materialize_all(
            with_row_number(playlist_stats, "playlist", identity="playlist_id"),
            with_row_number(video_stats, "video", identity="video_id"),
        )
        edges = lookup(
            lookup(pairs.drop("views"), playlists, ["playlist_id"]),
            videos,
            ["video_id"],
        )
        return cls(
            playlists, videos, materialize(edges.drop("playlist_id", "video_id"))
        )


def join_nodes(edges: DataFrame, nodes: DataFrame, side: str) -> DataFrame:
    """Join edges to their ``playlist`` or ``video`` nodes, salting hubs. ``nodes`` must include the degree column."""
    degree_col = f"{side}_degree"
    return lookup(edges, nodes, [side, degree_col], hot=col(degree_col) > HUB_DEGREE)
