"""Validate the catalog's ISRC codes and cluster those that refer to the same song."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, struct, when

from spinlog.functions.isrc import is_valid_isrc, normalize_isrc
from spinlog.functions.text import lower_trim, null_if_empty
from spinlog.operators.components import with_component
from spinlog.operators.costly import with_costly_columns
from spinlog.operators.joins import with_group_aggregates
from spinlog.session import materialize
from spinlog.sources.dataset import read_catalog


def find_invalid_codes(catalog: DataFrame) -> DataFrame:
    """Return codes that are ``malformed``, or in ``conflict`` because they are assigned to multiple songs."""
    by_code = catalog.filter(isnotnull("isrc")).groupBy(
        normalize_isrc("isrc").alias("code")
    )
    song_key = struct(lower_trim("track"), lower_trim("artist"))
    counts_df = by_code.agg(
        count("*").alias("row_count"), count_distinct(song_key).alias("songs")
    )
    problem = when(~is_valid_isrc("code"), "malformed").when(
        col("songs") > 1, "conflict"
    )
    return counts_df.select(
        "code", problem.alias("problem"), "row_count", "songs"
    ).filter(isnotnull("problem"))


def cluster_codes(catalog: DataFrame) -> DataFrame:
    """Cluster valid codes into connected components, with an edge from each code to the smallest code of each of its songs."""
    normalized_columns = {
        "code": normalize_isrc("isrc"),
        "track": null_if_empty(lower_trim("track")),
        "artist": null_if_empty(lower_trim("artist")),
    }
    entries_df = materialize(
        with_costly_columns(catalog, normalized_columns)
        .select(*normalized_columns)
        .filter(is_valid_isrc("code"))
        .distinct()
    )
    edges_df = with_group_aggregates(
        entries_df, ["track", "artist"], F.min("code").alias("b")
    )
    components_df = with_component(
        entries_df.select("code").distinct(),
        "code",
        edges_df.select(col("code").alias("a"), "b"),
    )
    aggregates = [F.min("code").alias("cluster_code"), count("*").alias("cluster_size")]
    return with_group_aggregates(components_df, ["component"], *aggregates).drop(
        "component"
    )


def catalog_isrc_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog codes that are malformed or assigned to multiple songs, either of which makes a match unreliable."""
    return find_invalid_codes(read_catalog(spark, data_dir))


def recording_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the codes assigned to reissues of the same song."""
    return cluster_codes(read_catalog(spark, data_dir))
