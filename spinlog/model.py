"""Table definitions for the observation feed, four dimensions, four change logs and the ISRC lookup table."""

from __future__ import annotations

from dataclasses import dataclass

TIME_COLUMN = "ingest_timestamp"

# Source platforms for playlists, users and media items.
YOUTUBE = "YOUTUBE"
SPOTIFY = "SPOTIFY"
SOURCES = (YOUTUBE, SPOTIFY)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and Spark schema.

    Data is partitioned by the ``period`` of the ``time`` column and hash-bucketed by the ``bucket_by`` column, if set.
    """

    name: str
    columns: dict[str, str]
    time: str | None = None
    period: str = "day"
    bucket_by: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class Dimension(Table):
    """A dimension table that maps each natural key to a surrogate id.

    Observations store the natural key in ``natural_column``, and change logs store the surrogate id in ``id_column``.
    """

    natural_column: str
    id_column: str

    @property
    def has_source(self) -> bool:
        return "source" in self.columns

    @property
    def natural_key(self) -> list[str]:
        return [name for name in self.columns if name != "id"]

    @property
    def key_column(self) -> str:
        return self.natural_key[-1]

    @property
    def primary_key(self) -> list[str]:
        return ["id"]

    @property
    def required(self) -> list[str]:
        return self.natural_key


@dataclass(frozen=True, eq=False)
class ChangeLog(Table):
    """A change log table with columns in this order: keys, observation timestamp, tracked values.

    Each row is valid until the next row with the same key.
    """

    time: str = TIME_COLUMN

    def __post_init__(self) -> None:
        object.__setattr__(self, "bucket_by", self.keys[0])

    @property
    def keys(self) -> list[str]:
        names = list(self.columns)
        return names[: names.index(TIME_COLUMN)]

    @property
    def values(self) -> list[str]:
        return [name for name in self.columns if name not in self.primary_key]

    @property
    def primary_key(self) -> list[str]:
        return [*self.keys, TIME_COLUMN]

    @property
    def required(self) -> list[str]:
        return self.primary_key

    @property
    def dimensions(self) -> list[Dimension]:
        return [
            dimension for dimension in DIMENSIONS if dimension.id_column in self.columns
        ]

    @property
    def natural_keys(self) -> list[str]:
        return [_NATURAL_KEY_BY_ID_COLUMN[name] for name in self.keys]

    @property
    def natural_values(self) -> list[str]:
        return [_NATURAL_KEY_BY_ID_COLUMN.get(name, name) for name in self.values]


FEED = Table(
    "feed",
    {
        "playlist_id": "string",
        "playlist_name": "string",
        "artwork_url": "string",
        "channel_id": "string",
        "views": "bigint",
        "num_videos": "int",
        "timestp": "timestamp_ntz",
        "video_id": "string",
        "title": "string",
        "artist_name": "string",
        "image_url": "string",
        "track_title": "string",
        "position": "int",
    },
)
REQUIRED_FEED_FIELDS = ("playlist_id", "video_id", "timestp")

_SOURCE_DIMENSION_COLUMNS = {"id": "bigint", "source": "string", "source_id": "string"}
PLAYLISTS = Dimension(
    "playlists",
    _SOURCE_DIMENSION_COLUMNS,
    natural_column="playlist_key",
    id_column="playlist_id",
)
USERS = Dimension(
    "users", _SOURCE_DIMENSION_COLUMNS, natural_column="channel_id", id_column="user_id"
)
MEDIA_ITEMS = Dimension(
    "media_items",
    _SOURCE_DIMENSION_COLUMNS,
    natural_column="video_id",
    id_column="media_item_id",
)
ARTISTS = Dimension(
    "artists",
    {"id": "bigint", "name": "string"},
    natural_column="artist_name",
    id_column="artist_id",
)
DIMENSIONS = (PLAYLISTS, USERS, MEDIA_ITEMS, ARTISTS)
_NATURAL_KEY_BY_ID_COLUMN = {
    dimension.id_column: dimension.natural_column for dimension in DIMENSIONS
}

PLAYLIST_METADATA = ChangeLog(
    "playlist_metadata_log",
    {
        "playlist_id": "bigint",
        TIME_COLUMN: "timestamp_ntz",
        "playlist_name": "string",
        "cover_url": "string",
        "user_id": "bigint",
        "num_media_items": "int",
    },
)
PLAYS = ChangeLog(
    "playlist_plays_log",
    {"playlist_id": "bigint", TIME_COLUMN: "timestamp_ntz", "plays": "bigint"},
)
POSITIONS = ChangeLog(
    "playlist_positions_log",
    {
        "playlist_id": "bigint",
        "media_item_id": "bigint",
        TIME_COLUMN: "timestamp_ntz",
        "position": "int",
    },
)
ITEM_METADATA = ChangeLog(
    "media_item_metadata_log",
    {
        "media_item_id": "bigint",
        TIME_COLUMN: "timestamp_ntz",
        "primary_title": "string",
        "secondary_title": "string",
        "artist_id": "bigint",
        "media_cover_url": "string",
    },
)
LOGS = (PLAYLIST_METADATA, PLAYS, POSITIONS, ITEM_METADATA)
TABLES = (*DIMENSIONS, *LOGS)

ISRC_LOOKUP = Table(
    "isrc_lookup", {"track": "string", "artist": "string", "isrc": "string"}
)
