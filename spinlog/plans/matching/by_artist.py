"""Match videos on title and artist, tolerating differences in case, punctuation and tags, and minor misspellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    struct,
    substr,
    when,
)

from spinlog.functions.feed import has_required_fields
from spinlog.functions.isrc import is_valid_isrc, normalize_isrc
from spinlog.functions.text import normalized
from spinlog.model import ARTISTS, ITEM_METADATA
from spinlog.operators.costly import (
    ensure_parallelism,
    repartition_by_keys,
    with_costly_columns,
)
from spinlog.operators.edit_distance import edit_distance_join
from spinlog.operators.joins import lookup
from spinlog.operators.sets import sum_weights_over_union
from spinlog.plans.history.states import get_current_credits
from spinlog.session import materialize, materialize_all
from spinlog.sources.dataset import read_catalog, read_feed, read_table


def assign_by_normalized_text(
    versions_df: DataFrame, artists_df: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each matched video's smallest valid ``isrc`` and its number of ``candidates``.

    The catalog track must equal either title, or the display title with its artist prefix removed.
    """
    artist_prefix = concat("artist", lit(" "))
    stripped_title = when(
        col("display").startswith(artist_prefix),
        substr("display", length(artist_prefix) + 1),
    )
    title_variants_df = _normalize_items(versions_df, artists_df).withColumn(
        "title",
        explode(
            array_distinct(array_compact(array("title", "display", stripped_title)))
        ),
    )
    song_key = struct("artist", "title").alias("member")
    catalog_codes_df = _normalize_catalog(catalog).select(
        song_key, col("code").alias("element")
    )
    songs_df, valid_codes_df = materialize_all(
        title_variants_df.select(col("media_item_id").alias("set_id"), song_key),
        catalog_codes_df.filter(is_valid_isrc("element")).distinct(),
    )
    matched_df = lookup(
        songs_df,
        valid_codes_df.groupBy("member").agg(F.min("element").alias("isrc")),
        ["member"],
    )
    min_isrc_df = matched_df.groupBy("set_id").agg(F.min("isrc").alias("isrc"))
    counts_df = sum_weights_over_union(
        songs_df, valid_codes_df.withColumn("candidates", lit(1)), ["candidates"]
    )
    return min_isrc_df.join(counts_df, "set_id").withColumnRenamed(
        "set_id", "media_item_id"
    )


def assign_by_edit_distance(
    versions_df: DataFrame,
    artists_df: DataFrame,
    catalog: DataFrame,
    max_distance: int = 2,
) -> DataFrame:
    """Return each video's closest catalog track by the same artist, within ``max_distance`` edits of its song title."""
    by_song = _normalize_catalog(catalog).groupBy("artist", col("title").alias("found"))
    items_df, tracks_df = materialize_all(
        _normalize_items(versions_df, artists_df).drop("display"),
        by_song.agg(F.min(struct("isrc", "track")).alias("entry")),
    )
    # An exact match is always the closest, so only unmatched titles go through the more expensive fuzzy join.
    exact_df = tracks_df.withColumns({"title": col("found"), "distance": lit(0)})
    titles_df = items_df.select("artist", "title").dropna().distinct()
    unmatched_df = materialize(
        titles_df.join(exact_df, ["artist", "title"], "left_anti")
    )
    candidates_df = lookup(
        tracks_df, unmatched_df.select("artist").distinct(), ["artist"], "left_semi"
    )
    matches_df = edit_distance_join(
        unmatched_df, "title", candidates_df, "found", ["artist"], max_distance
    ).unionByName(exact_df)
    best_match_df = matches_df.groupBy("artist", "title").agg(
        F.min(struct("distance", "entry")).alias("best")
    )
    return lookup(items_df, best_match_df, ["artist", "title"]).select(
        "media_item_id", "best.entry.*", "best.distance"
    )


def compute_catalog_coverage(feed_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each playlist's videos that match an ISRC, using lowercased text and using fully normalized text."""
    raw_columns = ["track_title", "artist_name"]
    normalizers = {"plain": lower, "normalized": normalized}

    def explode_text_variants(songs_df: DataFrame) -> DataFrame:
        variants = [
            struct(lit(name), *map(normalizer, raw_columns))
            for name, normalizer in normalizers.items()
        ]
        return songs_df.select(
            *raw_columns, inline(array(*variants)).alias("form", "track", "artist")
        )

    entries_df = materialize(
        feed_df.filter(has_required_fields())
        .select("playlist_id", "video_id", *raw_columns)
        .distinct()
    )
    feed_variants_df = explode_text_variants(
        repartition_by_keys(entries_df.select(*raw_columns).distinct(), *raw_columns)
    )
    catalog_variants_df = explode_text_variants(
        ensure_parallelism(
            catalog.filter(isnotnull("isrc"))
            .select("track", "artist")
            .toDF(*raw_columns)
        )
    )
    matched_df = lookup(
        feed_variants_df,
        catalog_variants_df.drop(*raw_columns).distinct(),
        ["form", "track", "artist"],
        "left_semi",
    )
    flags_df = matched_df.groupBy(*raw_columns).agg(
        *[F.max(col("form") == name).alias(name) for name in normalizers]
    )
    by_video = lookup(entries_df, flags_df, raw_columns, "left").groupBy(
        "playlist_id", "video_id"
    )
    by_playlist = by_video.agg(
        *[F.max(name).alias(name) for name in normalizers]
    ).groupBy("playlist_id")
    return by_playlist.agg(
        count("*").alias("videos"),
        count_if("plain").alias("plain_matches"),
        count_if("normalized").alias("normalized_matches"),
        (count_if("normalized") / count("*")).alias("coverage"),
    )


def _normalize_items(versions_df: DataFrame, artists_df: DataFrame) -> DataFrame:
    source_columns = {
        "artist": "artist_name",
        "title": "secondary_title",
        "display": "primary_title",
    }
    items_df = repartition_by_keys(
        get_current_credits(versions_df, artists_df), "media_item_id"
    )
    normalized_df = with_costly_columns(
        items_df, {name: normalized(source) for name, source in source_columns.items()}
    )
    return normalized_df.select("media_item_id", *source_columns).filter(
        isnotnull("artist")
    )


def _normalize_catalog(catalog: DataFrame) -> DataFrame:
    with_isrc_df = ensure_parallelism(
        catalog.select("track", "artist", "isrc").filter(isnotnull("isrc"))
    )
    normalized_columns = {
        "artist": normalized("artist"),
        "title": normalized("track"),
        "code": normalize_isrc("isrc"),
    }
    return with_costly_columns(with_isrc_df, normalized_columns)


def assign_isrc_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an ISRC to each stored video by title and artist, ignoring case, punctuation and bracketed tags."""
    versions_df = read_table(spark, data_dir, ITEM_METADATA)
    artists_df = read_table(spark, data_dir, ARTISTS)
    return assign_by_normalized_text(
        versions_df, artists_df, read_catalog(spark, data_dir)
    )


def assign_isrc_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stored video to the closest catalog track by the same artist, within an edit distance of two."""
    versions_df = read_table(spark, data_dir, ITEM_METADATA)
    artists_df = read_table(spark, data_dir, ARTISTS)
    return assign_by_edit_distance(
        versions_df, artists_df, read_catalog(spark, data_dir)
    )


def isrc_coverage_by_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog coverage per playlist, with and without text normalization."""
    return compute_catalog_coverage(
        read_feed(spark, data_dir), read_catalog(spark, data_dir)
    )
