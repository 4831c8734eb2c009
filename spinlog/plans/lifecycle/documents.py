"""Export one denormalized JSON document per playlist for a key-value store that serves dashboards without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_list,
    isnull,
    size,
    sort_array,
    struct,
    transform,
)

from spinlog.functions.feed import has_required_fields
from spinlog.model import Table
from spinlog.operators.changelog import latest_per_key
from spinlog.plans.lineups import get_current_lineups
from spinlog.session import new_scratch_path
from spinlog.sources.dataset import read_feed
from spinlog.sources.files import Folder

DOCUMENTS = Table(
    "playlist_documents",
    {
        "playlist_id": "string",
        "updated_at": "timestamp_ntz",
        "playlist_name": "string",
        "plays": "bigint",
        "tracks": "array<struct<position: int, video_id: string>>",
    },
)
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def playlist_documents(feed: DataFrame) -> DataFrame:
    """Return each playlist's latest name and play count, with the tracks from its last crawled day ordered by position.

    Each document must fit in a single row. It holds only that day's distinct videos, regardless of how often the
    playlist was polled.
    """
    latest_metadata = latest_per_key(
        feed.filter(has_required_fields()),
        ["playlist_id"],
        ["playlist_name", "views"],
        time="timestp",
    )
    track_struct = struct(
        isnull("position").alias("is_unplaced"), "position", "video_id"
    )
    sorted_tracks = transform(
        sort_array(collect_list(track_struct)),
        lambda track: track.dropFields("is_unplaced"),
    )
    playlist_tracks = (
        get_current_lineups(feed).groupBy("playlist_id").agg(sorted_tracks)
    )
    return latest_metadata.join(playlist_tracks, "playlist_id").toDF(*DOCUMENTS.columns)


def write_documents(feed: DataFrame, folder: str) -> None:
    """Overwrite the ``playlist_documents`` JSON Lines table in ``folder``."""
    with Folder(feed.sparkSession, folder).replacing(DOCUMENTS.name) as path:
        playlist_documents(feed).write.options(**_JSON_OPTIONS).json(path)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(DOCUMENTS.schema)
        .options(**_JSON_OPTIONS)
        .json(f"{folder}/{DOCUMENTS.name}")
    )


def export_playlist_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON document for each playlist and return a flat summary of the written documents."""
    folder = new_scratch_path(spark, "documents")
    write_documents(read_feed(spark, data_dir), folder)
    summary_columns = {
        "track_count": size("tracks").cast("bigint"),
        "video_ids": array_join("tracks.video_id", ","),
    }
    return read_documents(spark, folder).withColumns(summary_columns).drop("tracks")
