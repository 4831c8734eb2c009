"""Compute connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    xxhash64,
)

from spinlog.operators.joins import lookup
from spinlog.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by one of its nodes.

    In each iteration, every node selects the minimum of itself and its neighbours under a new hash ordering, then
    merges into the node that this minimum selected. Only edges between different contracted nodes are kept (based on
    Bögeholz, Brand and Todor, "In-database connected component analysis"). The graph is expected to shrink by a
    constant factor per iteration, so even a long chain converges in a logarithmic number of iterations, and fully
    contracted components need no further work. Adjacency lists are never collected in one place.
    """
    edges = materialize(_canonicalize_edges(edges))
    leader_mappings = []
    while not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, step=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = materialize(
            _canonicalize_edges(_relabel(_relabel(edges, "a", leaders), "b", leaders))
        )
    labels = edges.toDF("node", "component").limit(0)
    for leaders in reversed(leader_mappings):
        labels = _relabel(leaders, "component", labels)
    return labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_col`` to each row. An isolated node is its own component."""
    return _relabel(
        df.withColumn("component", col(node_col)),
        "component",
        connected_components(edges),
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _elect_leaders(edges: DataFrame, step: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        # Step 0 uses natural ordering, so a star centred on its smallest node contracts in a single iteration.
        return struct(
            (xxhash64(lit(step), node_col) if step else lit(0)).alias("draw"),
            col(node_col).alias("node"),
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("first"),
    )
    min_neighbours = (
        endpoints.groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
        .filter(isnotnull("node"))
    )
    return _relabel(min_neighbours, "component", min_neighbours)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined_df = lookup(df, labels.toDF(column, "_label"), [column], "left")
    return joined_df.withColumn(column, coalesce("_label", column)).select(*df.columns)
