"""Match videos to the catalog by treating titles and artist credits as case-insensitive LIKE patterns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from spinlog.model import ARTISTS, ISRC_LOOKUP, ITEM_METADATA, MEDIA_ITEMS, Table
from spinlog.operators.bags import count_copies, expand_copies
from spinlog.operators.joins import lookup, tiled_join
from spinlog.operators.pattern_join import join_on_like_patterns
from spinlog.operators.sets import sum_weights_over_union
from spinlog.session import run_in_parallel, materialize
from spinlog.sources.csv_tables import read_catalog_csv, read_export
from spinlog.sources.database import Database, connect
from spinlog.sources.dataset import read_catalog, read_table, read_tables

MATCH_INPUTS = (MEDIA_ITEMS, ITEM_METADATA, ARTISTS, ISRC_LOOKUP)


def match_catalog(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Join every title version to the catalog tracks that it matches, for catalog artists that match a known name.

    The titles are patterns for the track, and the catalog's artist is a pattern for the name. The video's own artist
    is ignored. Duplicate rows multiply the result; they are deduplicated for matching and expanded again at the end.
    """
    spark = tables[ISRC_LOOKUP].sparkSession
    match_steps = (_match_titles_to_tracks, _match_entries_to_artists)
    titles_df, entries_df = run_in_parallel(
        spark, lambda step: materialize(step(tables)), match_steps
    ).values()
    copies = (col("versions") * col("entries") * col("namesakes")).alias("copies")
    matched_df = tiled_join(titles_df, entries_df, ["text"])
    return expand_copies(
        matched_df.select(
            "artist", "name", "track", "secondary_title", "primary_title", copies
        )
    )


def match_database(spark: SparkSession, database: Database | str) -> DataFrame:
    """Run ``match_catalog`` on a database's tables, scanning each table once."""
    source = connect(spark, database)
    return match_catalog(
        run_in_parallel(
            spark, lambda table: materialize(source.read(table)), MATCH_INPUTS
        )
    )


def match_files(
    spark: SparkSession, export_folder: str, catalog_file: str
) -> DataFrame:
    """Run ``match_catalog`` on a CSV export and a catalog file, without a database."""
    tables = read_export(
        spark,
        export_folder,
        [table for table in MATCH_INPUTS if table is not ISRC_LOOKUP],
    )
    tables[ISRC_LOOKUP] = read_catalog_csv(spark, catalog_file)
    return match_catalog(
        run_in_parallel(spark, lambda table: materialize(tables[table]), MATCH_INPUTS)
    )


def count_title_candidates(versions_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the catalog rows, ISRCs and artists that each video's titles match. Unmatched videos are excluded.

    Each video has a set of patterns, and each pattern matches tracks, ISRCs and artists. Every distinct match is
    counted once per video in its own metric: a track is weighted by its row count, and an ISRC or artist by 1.
    """
    metrics = {"catalog_rows": "text", "isrc_count": "isrc", "artist_count": "artist"}
    metric_structs = [
        struct(lit(metric).alias("total"), col(source).alias("value"))
        for metric, source in metrics.items()
    ]
    entries_df = catalog.withColumn("text", lower("track"))
    elements_df = count_copies(
        entries_df.select("text", explode(array(*metric_structs)).alias("element"))
    )
    weight = when(col("element.total") == "catalog_rows", col("copies")).otherwise(1)
    weighted_df = elements_df.filter(isnotnull("element.value")).withColumns(
        {
            metric: when(col("element.total") == metric, weight).otherwise(0)
            for metric in metrics
        }
    )

    pairs_df = join_on_like_patterns(
        catalog.select("track"), versions_df.select(_explode_titles())
    ).toDF("member", "text")
    matched_df = materialize(
        lookup(weighted_df, pairs_df, ["text"])
        .select("member", "element", *metrics)
        .distinct()
    )
    patterns_df = (
        versions_df.select("media_item_id", _explode_titles())
        .distinct()
        .toDF("set_id", "member")
    )
    return sum_weights_over_union(
        patterns_df, matched_df, list(metrics)
    ).withColumnRenamed("set_id", "media_item_id")


def count_artist_matches(artists_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the catalog rows and spellings that match each artist's name, using the catalog's artist as the pattern."""
    by_pattern = catalog.groupBy(lower("artist").alias("pattern"))
    counts_df = by_pattern.agg(
        count("*").alias("catalog_rows"), count_distinct("artist").alias("spellings")
    )
    matched_df = lookup(
        join_on_like_patterns(artists_df.select("name"), catalog.select("artist")),
        counts_df,
        ["pattern"],
    )
    totals_df = matched_df.groupBy("text").agg(
        *[F.sum(name).alias(name) for name in ("catalog_rows", "spellings")]
    )
    names_df = artists_df.select(
        col("id").alias("artist_id"), "name", lower("name").alias("text")
    )
    return lookup(names_df, totals_df, ["text"], "left").drop("text").fillna(0)


def _match_titles_to_tracks(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each distinct title pair with its ``versions`` count and each lowercased track ``text`` that it matches."""
    item_ids_df = tables[MEDIA_ITEMS].select(col("id").alias("media_item_id"))
    versions_df = lookup(
        tables[ITEM_METADATA], item_ids_df, ["media_item_id"], "left_semi"
    )
    titles_df = count_copies(
        versions_df.select("secondary_title", "primary_title"), "versions"
    ).withColumn("pattern", _explode_titles())
    pairs_df = join_on_like_patterns(
        tables[ISRC_LOOKUP].select("track"),
        tables[ITEM_METADATA].select(_explode_titles()),
    )
    return tiled_join(titles_df, pairs_df, ["pattern"]).drop("pattern").distinct()


def _match_entries_to_artists(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Join distinct catalog entries to matching artist names, with duplicate counts in ``entries`` and ``namesakes``."""
    names_df = count_copies(tables[ARTISTS].select("name"), "namesakes").withColumn(
        "text", lower("name")
    )
    pairs_df = join_on_like_patterns(
        tables[ARTISTS].select("name"), tables[ISRC_LOOKUP].select("artist")
    )
    entries_df = count_copies(
        tables[ISRC_LOOKUP].select("track", "artist"), "entries"
    ).withColumn("pattern", lower("artist"))
    matched_df = tiled_join(
        entries_df, lookup(pairs_df, names_df, ["text"]).drop("text"), ["pattern"]
    )
    return matched_df.drop("pattern").withColumn("text", lower("track"))


def _explode_titles() -> Column:
    return explode(
        array_distinct(array(lower("primary_title"), lower("secondary_title")))
    )


def match_isrc_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every stored title version to its matching catalog tracks, limited to known catalog artists."""
    stored_tables = read_tables(spark, data_dir, [MEDIA_ITEMS, ITEM_METADATA, ARTISTS])
    return match_catalog({**stored_tables, ISRC_LOOKUP: read_catalog(spark, data_dir)})


def title_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog entries that each video's titles match, to show where a title alone is ambiguous."""
    return count_title_candidates(
        read_table(spark, data_dir, ITEM_METADATA), read_catalog(spark, data_dir)
    )


def artist_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored artists appear in the catalog, and under how many spellings."""
    return count_artist_matches(
        read_table(spark, data_dir, ARTISTS), read_catalog(spark, data_dir)
    )
