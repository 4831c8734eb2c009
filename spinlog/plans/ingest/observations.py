"""Map the raw feed to the model's column names and types."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spinlog.functions.feed import has_required_fields
from spinlog.model import FEED, TIME_COLUMN

MODEL_COLUMN_NAMES = {
    "playlist_id": "playlist_key",
    "artwork_url": "cover_url",
    "views": "plays",
    "num_videos": "num_media_items",
    "timestp": TIME_COLUMN,
    "title": "primary_title",
    "image_url": "media_cover_url",
    "track_title": "secondary_title",
}


def observations(feed: DataFrame) -> DataFrame:
    """Cast and rename the feed's fields, and drop all other columns. Natural keys are not yet resolved to ids."""
    fields = FEED.columns.items()
    return feed.selectExpr(
        *[
            f"cast({name} as {dtype}) as {MODEL_COLUMN_NAMES.get(name, name)}"
            for name, dtype in fields
        ]
    )


def filter_loggable_rows(feed: DataFrame) -> DataFrame:
    """Return the observations that have all required fields. Logs use only these; dimensions take keys from all rows."""
    return observations(feed.filter(has_required_fields()))
