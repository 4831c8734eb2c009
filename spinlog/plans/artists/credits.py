"""Parse multi-artist credits and display titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    split,
    transform,
    trim,
    try_element_at,
)

from spinlog.functions.text import lower_trim, null_if_empty, strip_bracketed_tags
from spinlog.model import ARTISTS, ITEM_METADATA
from spinlog.operators.joins import lookup
from spinlog.plans.history.states import get_current_items
from spinlog.sources.dataset import read_table

# Delimiters between the members of a credit. An ampersand may also be part of a duo's name.
GUEST_SEPARATOR = r"(?i),| (?:feat\.|ft\.|featuring|x) "
DUO_SEPARATOR = " & "

# The hyphen or en dash that separates artist and song in a display title.
_TITLE_SEPARATOR = " [-\N{EN DASH}] "


def split_credit(credit: Column | str, separator: str) -> Column:
    """Split a credit into an array of trimmed, non-empty parts, preserving their order."""
    return array_remove(
        transform(split(credit, separator), lambda part: trim(part)), ""
    )


def explode_credit_members(artists: DataFrame) -> DataFrame:
    """Return one row per credit member, with the id of the artist whose name matches case-insensitively, if any."""
    exploded_members = posexplode(
        split_credit("name", f"{GUEST_SEPARATOR}|{DUO_SEPARATOR}")
    ).alias("index", "member")
    members = artists.select(col("id").alias("artist_id"), exploded_members).withColumn(
        "folded_name", lower("member")
    )
    with_member_ids = lookup(
        members, _get_artist_ids_by_folded_name(artists), ["folded_name"], "left"
    )
    return with_member_ids.select(
        "artist_id",
        (col("index") + 1).alias("member_no"),
        "member",
        col("id").alias("member_id"),
    )


def recover_missing_credits(item_metadata: DataFrame, artists: DataFrame) -> DataFrame:
    """Fill a video's missing song title or artist from a display title like ``Artist - Song (tag)``."""
    missing_count = isnull("secondary_title").cast("int") + isnull("artist_id").cast(
        "int"
    )
    incomplete_items = (
        get_current_items(item_metadata)
        .withColumn("missing", missing_count)
        .filter(isnotnull("primary_title") & (missing_count > 0))
    )
    title_parts = split(strip_bracketed_tags("primary_title"), _TITLE_SEPARATOR, 2)
    parsed_artist, parsed_song = (
        null_if_empty(trim(try_element_at(title_parts, lit(index))))
        for index in (-2, -1)
    )
    with_join_key = incomplete_items.withColumn("folded_name", lower(parsed_artist))
    with_artist_ids = lookup(
        with_join_key, _get_artist_ids_by_folded_name(artists), ["folded_name"], "left"
    )
    filled = with_artist_ids.withColumns(
        {
            "secondary_title": coalesce("secondary_title", parsed_song),
            "artist_id": coalesce("artist_id", "id"),
        }
    )
    return filled.select(
        "media_item_id",
        "secondary_title",
        "artist_id",
        (col("missing") - missing_count).alias("filled"),
    )


def _get_artist_ids_by_folded_name(artists: DataFrame) -> DataFrame:
    return artists.groupBy(lower_trim("name").alias("folded_name")).agg(
        F.min("id").alias("id")
    )


def split_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split stored credits into members and link each to its artist row, so that featured artists can be counted."""
    return explode_credit_members(read_table(spark, data_dir, ARTISTS))


def fill_missing_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored videos with a missing artist or song title, backfilled from the display title where possible."""
    return recover_missing_credits(
        read_table(spark, data_dir, ITEM_METADATA), read_table(spark, data_dir, ARTISTS)
    )
