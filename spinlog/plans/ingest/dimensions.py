"""Build and extend the four dimension tables, and enrich the feed with their surrogate keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from spinlog.model import (
    ARTISTS,
    DIMENSIONS,
    MEDIA_ITEMS,
    PLAYLISTS,
    TIME_COLUMN,
    USERS,
    Dimension,
)
from spinlog.operators.bags import union_all
from spinlog.operators.dimensions import (
    BROADCAST_THRESHOLD_BYTES,
    build_dimension,
    deduplicated_key_map,
    build_key_map,
    build_new_members,
    resolve_raw_keys,
)
from spinlog.plans.ingest.observations import observations
from spinlog.session import run_in_parallel, materialize, new_scratch_path
from spinlog.sources.dataset import read_feed, read_tables
from spinlog.sources.store import TableStore, Transaction


def build_dimensions(feed: DataFrame) -> dict[Dimension, DataFrame]:
    """Build the four dimensions from a feed, materialized so that all downstream steps see the same ids."""
    observations_df = observations(feed)
    return run_in_parallel(
        feed.sparkSession,
        lambda dimension: materialize(build_dimension(observations_df, dimension)),
        DIMENSIONS,
    )


def build_key_maps(
    dimensions: Mapping[Dimension, DataFrame],
) -> dict[Dimension, DataFrame]:
    return {
        dimension: build_key_map(members, dimension)
        for dimension, members in dimensions.items()
    }


def add_dimension_members(
    txn: Transaction, feed: DataFrame, dimensions: Iterable[Dimension] = DIMENSIONS
) -> None:
    """Append a feed's new natural keys to the stored dimensions. Idempotent, and never modifies existing rows."""
    extend_dimensions(txn, dict.fromkeys(dimensions, observations(feed)))


def extend_dimensions(txn: Transaction, keys: Mapping[Dimension, DataFrame]) -> None:
    """Like ``add_dimension_members``, but takes one DataFrame per dimension containing its natural key column."""

    def append_new_members(dimension: Dimension) -> None:
        txn.append(
            dimension,
            build_new_members(keys[dimension], txn.read(dimension), dimension),
        )
        txn.consolidate(dimension)

    run_in_parallel(txn.spark, append_new_members, keys)


def enrich_with_ids(
    feed: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Return the rows that have both a playlist and a video, with a surrogate key for each of the four natural keys."""
    valid_observations = observations(feed).filter(
        isnotnull("playlist_key") & isnotnull("video_id")
    )
    return resolve_raw_keys(
        valid_observations, build_key_maps(build_dimensions(feed)), broadcast_bytes
    ).select(
        "playlist_id",
        "playlist_name",
        "cover_url",
        "user_id",
        "plays",
        "num_media_items",
        col(TIME_COLUMN).alias("timestp"),
        "media_item_id",
        "primary_title",
        "artist_id",
        "media_cover_url",
        "secondary_title",
        "position",
        *[dimension.natural_column for dimension in DIMENSIONS],
    )


def dim_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense surrogate key to each playlist in the feed, tagged with its source."""
    return build_dimension(observations(read_feed(spark, data_dir)), PLAYLISTS)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense surrogate key to each playlist owner in the feed, tagged with its source."""
    return build_dimension(observations(read_feed(spark, data_dir)), USERS)


def dim_media_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense surrogate key to each video in the feed, tagged with its source."""
    return build_dimension(observations(read_feed(spark, data_dir)), MEDIA_ITEMS)


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense surrogate key to each artist credit in the feed, without normalizing the name."""
    return build_dimension(observations(read_feed(spark, data_dir)), ARTISTS)


def enriched_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with the model's column names and surrogate keys alongside its natural keys."""
    return enrich_with_ids(read_feed(spark, data_dir))


def upsert_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's keys into a copy of the stored dimensions, and return each key's id before and after."""
    feed = read_feed(spark, data_dir)
    stored_dimensions = read_tables(spark, data_dir, DIMENSIONS)
    with TableStore(spark, new_scratch_path(spark, "dimensions")).transaction() as txn:
        run_in_parallel(
            spark,
            lambda dimension: txn.append(dimension, stored_dimensions[dimension]),
            DIMENSIONS,
        )
        add_dimension_members(txn, feed)
    observations_df = observations(feed)

    def compare_ids(dimension: Dimension) -> DataFrame:
        keys = observations_df.select(
            col(dimension.natural_column).alias("natural_key")
        ).distinct()
        before = deduplicated_key_map(stored_dimensions[dimension], dimension).toDF(
            "natural_key", "stored_id"
        )
        after = deduplicated_key_map(txn.read(dimension), dimension).toDF(
            "natural_key", "id"
        )
        ids = keys.join(before, "natural_key", "left").join(after, "natural_key")
        return ids.select(
            lit(dimension.name).alias("dimension"), "natural_key", "stored_id", "id"
        )

    return union_all(map(compare_ids, DIMENSIONS))
