"""Assign dense surrogate keys to natural keys, and map between the two."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from spinlog.model import YOUTUBE, Dimension
from spinlog.operators.heavy_values import find_heavy_hitters
from spinlog.operators.joins import lookup
from spinlog.operators.ranking import with_row_number
from spinlog.session import run_in_parallel

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
HOT_KEY_FRACTION = 0.01
_ROW_OVERHEAD_BYTES = 64


def build_dimension(
    observations: DataFrame, dimension: Dimension, source: str = YOUTUBE
) -> DataFrame:
    """Assign surrogate keys from 1 to N to the distinct non-null natural keys in ``observations``."""
    return _assign_surrogate_keys(
        _distinct_natural_keys(observations, dimension), dimension, source
    )


def build_new_members(
    observations: DataFrame,
    existing_members: DataFrame,
    dimension: Dimension,
    source: str = YOUTUBE,
) -> DataFrame:
    """Build rows for observed natural keys missing from the dimension, with ids continuing from its maximum id."""
    existing_keys = build_key_map(existing_members, dimension, source)
    new_keys = _distinct_natural_keys(observations, dimension).join(
        existing_keys, dimension.natural_column, "left_anti"
    )
    max_id = existing_members.agg(coalesce(F.max("id"), lit(0))).scalar()
    return _assign_surrogate_keys(new_keys, dimension, source).withColumn(
        "id", col("id") + max_id
    )


def deduplicated_key_map(
    members: DataFrame, dimension: Dimension, source: str = YOUTUBE
) -> DataFrame:
    """Like ``build_key_map``, but keep only the lowest id for each duplicated natural key."""
    key_map = build_key_map(members, dimension, source)
    return key_map.groupBy(dimension.natural_column).agg(
        F.min(dimension.id_column).alias(dimension.id_column)
    )


def build_key_map(
    members: DataFrame, dimension: Dimension, source: str = YOUTUBE
) -> DataFrame:
    """Return the natural keys and ids for one source, using the column names found in observations and logs."""
    source_members = (
        members.filter(col("source") == source) if dimension.has_source else members
    )
    return source_members.select(dimension.key_column, "id").toDF(
        dimension.natural_column, dimension.id_column
    )


def resolve_keys(rows: DataFrame, key_maps: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Add the surrogate id for each natural key column in ``rows``. Null keys get a null id."""
    for dimension, key_map in key_maps.items():
        if dimension.natural_column in rows.columns:
            rows = lookup(rows, key_map, [dimension.natural_column], "left")
    return rows


def resolve_raw_keys(
    rows: DataFrame,
    key_maps: Mapping[Dimension, DataFrame],
    broadcast_threshold_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Like ``resolve_keys``, but for unaggregated observations, which are shuffled at most once.

    Key maps with an estimated size of at most ``broadcast_threshold_bytes`` are broadcast. Larger ones are resolved
    against the distinct key combinations, which are then joined back to the rows with hot keys salted.
    """

    def estimate_size_bytes(dimension: Dimension) -> int:
        row_bytes = octet_length(dimension.natural_column) + _ROW_OVERHEAD_BYTES
        return key_maps[dimension].agg(F.sum(row_bytes)).first()[0] or 0

    sizes = run_in_parallel(rows.sparkSession, estimate_size_bytes, key_maps)
    large_key_maps = {
        dimension: key_map
        for dimension, key_map in key_maps.items()
        if sizes[dimension] > broadcast_threshold_bytes
    }
    if large_key_maps:
        rows = _resolve_key_combinations(rows, large_key_maps)
    for dimension, key_map in key_maps.items():
        if dimension not in large_key_maps:
            rows = rows.join(broadcast(key_map), dimension.natural_column, "left")
    return rows


def with_natural_keys(
    rows: DataFrame, key_maps: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add the natural key for each surrogate id column in ``rows``. Unknown ids get a null key."""
    for dimension, key_map in key_maps.items():
        if dimension.id_column in rows.columns:
            rows = lookup(rows, key_map, [dimension.id_column], "left")
    return rows


def _resolve_key_combinations(
    rows: DataFrame, key_maps: Mapping[Dimension, DataFrame]
) -> DataFrame:
    key_columns = [dimension.natural_column for dimension in key_maps]
    composite_key = struct(*key_columns)
    key_hash = xxhash64("_keys")
    resolved_keys = (
        resolve_keys(rows.select(*key_columns).distinct(), key_maps)
        .withColumn("_keys", composite_key)
        .drop(*key_columns)
    )
    keyed = rows.withColumn("_keys", composite_key)
    heavy_hitters = find_heavy_hitters(
        keyed.select(key_hash.alias("digest")),
        ["digest"],
        HOT_KEY_FRACTION,
        error=HOT_KEY_FRACTION / 2,
    )
    is_hot = key_hash.isin([row.value for row in heavy_hitters.collect()])
    return lookup(keyed, resolved_keys, ["_keys"], "left", is_hot).drop("_keys")


def _distinct_natural_keys(observations: DataFrame, dimension: Dimension) -> DataFrame:
    key_column = dimension.natural_column
    return (
        observations.select(key_column).filter(col(key_column).isNotNull()).distinct()
    )


def _assign_surrogate_keys(
    natural_keys: DataFrame, dimension: Dimension, source: str
) -> DataFrame:
    numbered = with_row_number(
        natural_keys.toDF(dimension.key_column), "id", identity=dimension.key_column
    )
    return numbered.withColumn("source", lit(source)).select(*dimension.columns)
