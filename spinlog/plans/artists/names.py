"""Group artist rows whose names are variants of one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct

from spinlog.functions.text import name_key, null_if_empty, spelling
from spinlog.model import ARTISTS
from spinlog.operators.components import with_component
from spinlog.operators.costly import with_costly_columns
from spinlog.operators.edit_distance import single_edit_edges
from spinlog.operators.joins import with_group_aggregates
from spinlog.sources.dataset import read_table

# Shorter names are too often one edit away from a different artist's name to fuzzy match safely.
MIN_MISSPELLED_LENGTH = 8


def canonicalize_names(artists: DataFrame) -> DataFrame:
    """Map names that differ only in case, punctuation, word order or "the" to the variant with the lowest id."""
    artist_struct = struct("id", "name")
    with_name_keys = with_costly_columns(artists, {"name_key": name_key("name")})
    grouped = with_group_aggregates(
        with_name_keys,
        ["name_key"],
        F.min(artist_struct).alias("first"),
        count("*").alias("variants"),
    )
    canonical = coalesce("first", artist_struct)
    return grouped.select(
        col("id").alias("artist_id"),
        "name_key",
        canonical["id"].alias("canonical_id"),
        canonical["name"].alias("canonical_name"),
        coalesce("variants", lit(1)).alias("variants"),
    )


def cluster_by_spelling(
    artists: DataFrame, min_length: int = MIN_MISSPELLED_LENGTH
) -> DataFrame:
    """Cluster names whose alphanumeric characters are identical or transitively linked by single-character edits."""
    spellings = with_costly_columns(
        artists, {"spelling": null_if_empty(spelling("name"))}
    ).drop("name")
    eligible_spellings = (
        spellings.select("spelling").filter(length("spelling") >= min_length).distinct()
    )
    clustered = with_component(
        spellings, "spelling", single_edit_edges(eligible_spellings, "spelling")
    )
    grouped = with_group_aggregates(
        clustered, ["component"], F.min("id").alias("lowest"), count("*").alias("size")
    )
    return grouped.select(
        col("id").alias("artist_id"),
        coalesce("lowest", "id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def canonical_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map stored artists that differ only in case, punctuation, word order or an article to one canonical row."""
    return canonicalize_names(read_table(spark, data_dir, ARTISTS))


def artist_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored artists whose names are transitively linked by single-character edits."""
    return cluster_by_spelling(read_table(spark, data_dir, ARTISTS))
