"""The data directory that the named queries read: one Parquet file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from spinlog import model
from spinlog.model import Table

PLAYLIST_FEED = Table(
    "playlist_feed", {**model.FEED.columns, "received_at": "timestamp_ntz"}
)
FEED_FILES = Table(
    "feed_files",
    {"file_name": "string", "received_at": "timestamp_ntz", "content": "string"},
)
TRACK_CATALOG = Table(
    "track_catalog",
    {**model.ISRC_LOOKUP.columns, "genre": "string", "release_date": "string"},
)
REGIONAL_CATALOG = Table(
    "regional_catalog", dict.fromkeys(("track", "artist", "genre", "country"), "string")
)
MATCH_REVIEWS = Table(
    "match_reviews",
    {
        "review_id": "bigint",
        "queued_at": "timestamp_ntz",
        "title": "string",
        "track_title": "string",
        "artist_name": "string",
        "catalog_track": "string",
        "catalog_artist": "string",
        "is_match": "boolean",
    },
)

# Names of the previously loaded dimension and log tables in the data directory.
STORED_TABLE_NAMES: dict[Table, str] = {
    model.PLAYLISTS: "stored_playlists",
    model.USERS: "stored_users",
    model.MEDIA_ITEMS: "stored_media_items",
    model.ARTISTS: "stored_artists",
    model.PLAYLIST_METADATA: "stored_playlist_metadata",
    model.PLAYS: "stored_plays",
    model.POSITIONS: "stored_positions",
    model.ITEM_METADATA: "stored_item_metadata",
}


def get_table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{STORED_TABLE_NAMES.get(table, table.name)}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(get_table_path(data_dir, table))


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = model.TABLES
) -> dict[Table, DataFrame]:
    return {table: read_table(spark, data_dir, table) for table in tables}


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAYLIST_FEED)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRACK_CATALOG)
