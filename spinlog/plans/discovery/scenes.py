"""Community detection on the playlist-video graph by greedy optimization of bipartite modularity.

Each playlist starts in its own community. Videos, then playlists, move to the community with the highest modularity
gain. Because the other side is held fixed, all nodes on one side can move in parallel (Barber, "Modularity and
community detection in bipartite networks"). These moves alone converge to many tiny communities, so communities are
merged into larger neighbours between passes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from spinlog.operators.bags import union_all
from spinlog.operators.joins import lookup
from spinlog.plans.discovery.graph import PlaylistGraph, join_nodes
from spinlog.session import materialize
from spinlog.sources.dataset import read_feed

logger = logging.getLogger(__name__)

MIN_IMPROVEMENT = 0.05


def detect_communities(
    graph: PlaylistGraph, min_improvement: float = MIN_IMPROVEMENT
) -> DataFrame:
    """Return the ``community`` of every playlist and video, identified by natural key."""
    labels = compute_community_labels(graph, min_improvement)
    return union_all(
        nodes.join(labels[kind], [kind, f"{kind}_degree"])
        .select(lit(kind), f"{kind}_id", f"{kind}_degree", "community")
        .toDF("kind", "natural_key", "degree", "community")
        for kind, nodes in (("playlist", graph.playlists), ("video", graph.videos))
    )


def compute_community_labels(
    graph: PlaylistGraph, min_improvement: float = MIN_IMPROVEMENT
) -> dict[str, DataFrame]:
    """Return each side's nodes with their degree and ``community``.

    Stops after a pass that improves modularity by less than ``min_improvement``.
    """
    if min_improvement <= 0:
        raise ValueError("min_improvement must be positive")
    edge_count = float(graph.edges.count() or 1)
    playlists = graph.playlists.select(
        "playlist", "playlist_degree", col("playlist").alias("community")
    )
    best_modularity, best_labels = -1.0, {}
    while True:
        videos = materialize(
            _find_best_moves(graph.edges, playlists, "playlist", "video", edge_count)
        )
        playlists = materialize(
            _find_best_moves(graph.edges, videos, "video", "playlist", edge_count)
        )
        community_edges = materialize(
            _count_community_edges(graph.edges, playlists, videos)
        )
        modularity = _compute_modularity(community_edges, edge_count)
        logger.info("Modularity is %.3f", modularity)
        improvement = modularity - best_modularity
        if improvement > 0:
            best_modularity = modularity
            best_labels = {"playlist": playlists, "video": videos}
        if improvement < min_improvement:
            return best_labels
        merged = lookup(
            playlists,
            _find_community_merges(community_edges, edge_count),
            ["community"],
            "left",
        )
        playlists = materialize(
            merged.withColumn("community", coalesce("partner", "community")).drop(
                "partner"
            )
        )


def _find_best_moves(
    edges: DataFrame,
    fixed_nodes: DataFrame,
    fixed_side: str,
    moving_side: str,
    edge_count: float,
) -> DataFrame:
    """Assign each node on the moving side to the community with the highest gain (observed minus expected edges)."""
    node_cols = [moving_side, f"{moving_side}_degree"]
    volumes = fixed_nodes.groupBy("community").agg(
        F.sum(f"{fixed_side}_degree").alias("volume")
    )
    neighbour_counts = (
        join_nodes(edges, fixed_nodes, fixed_side)
        .groupBy(*node_cols, "community")
        .count()
    )
    gain = col("count") - col(node_cols[1]) * (col("volume") / edge_count)
    best_community = F.max(struct(gain, "community"))["community"]
    return (
        lookup(neighbour_counts, volumes, ["community"])
        .groupBy(*node_cols)
        .agg(best_community.alias("community"))
    )


def _count_community_edges(
    edges: DataFrame, playlists: DataFrame, videos: DataFrame
) -> DataFrame:
    """Count the edges between each ``community`` and ``partner``, including each community with itself.

    ``held`` counts edges from the community's playlists, and ``placed`` counts edges from its videos.
    """
    partners = videos.withColumnRenamed("community", "partner")
    labeled_edges = join_nodes(
        join_nodes(edges, playlists, "playlist"), partners, "video"
    )
    symmetrize_expr = "stack(2, community, partner, 1, 0, partner, community, 0, 1) as (community, partner, held, placed)"
    pairs = labeled_edges.selectExpr(symmetrize_expr).groupBy("community", "partner")
    return pairs.agg(F.sum("held").alias("held"), F.sum("placed").alias("placed"))


def _compute_modularity(community_edges: DataFrame, edge_count: float) -> float:
    internal_share = (
        F.sum(when(col("community") == col("partner"), col("held")).otherwise(0))
        / edge_count
    )
    expected_share = (F.sum("held") / edge_count) * (F.sum("placed") / edge_count)
    return (
        community_edges.groupBy("community")
        .agg((internal_share - expected_share).alias("share"))
        .agg(F.sum("share"))
        .first()[0]
        or 0.0
    )


def _find_community_merges(community_edges: DataFrame, edge_count: float) -> DataFrame:
    """Map each community to its highest-gain ``partner``, if that partner is larger and is not itself being merged."""
    shares = struct(
        *[(F.sum(name) / edge_count).alias(name) for name in ("held", "placed")]
    )
    volumes = community_edges.groupBy("community").agg(shares.alias("own"))
    cross_edges = community_edges.filter(col("community") != col("partner"))
    with_volumes = lookup(
        lookup(cross_edges, volumes, ["community"]),
        volumes.toDF("partner", "other"),
        ["partner"],
    )
    expected_share = col("own.held") * col("other.placed") + col("other.held") * col(
        "own.placed"
    )
    gain = (col("held") + col("placed")) / edge_count - expected_share
    own_size_key, partner_size_key = (
        struct(
            (col(f"{volume_col}.held") + col(f"{volume_col}.placed")).alias("size"),
            col(label_col).alias("label"),
        )
        for volume_col, label_col in (("own", "community"), ("other", "partner"))
    )
    candidate = struct(
        gain, "partner", (own_size_key < partner_size_key).alias("is_larger")
    )
    best_candidates = (
        with_volumes.filter(gain > 0)
        .groupBy("community")
        .agg(F.max(candidate).alias("offer"))
    )
    merges = best_candidates.filter("offer.is_larger").select(
        "community", "offer.partner"
    )
    return lookup(
        merges,
        merges.select(col("community").alias("partner")),
        ["partner"],
        "left_anti",
    )


def playlist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect playlist and video communities for use as a dashboard filter, since the feed has no genre field."""
    return detect_communities(PlaylistGraph.of(read_feed(spark, data_dir)))
