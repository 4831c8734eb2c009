"""Find candidate catalog tracks for manual review, using title similarity alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinlog.functions.text import normalized
from spinlog.model import ITEM_METADATA
from spinlog.operators.costly import ensure_parallelism
from spinlog.operators.minhash import find_similar_texts
from spinlog.sources.dataset import read_catalog, read_table


def find_similar_titles(
    versions_df: DataFrame, catalog: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Pair normalized song titles and catalog tracks that differ but share most trigrams. MinHash may miss a few pairs."""
    titles_df = ensure_parallelism(versions_df.select("secondary_title")).select(
        normalized("secondary_title").alias("title")
    )
    tracks_df = ensure_parallelism(catalog.select("track")).select(
        normalized("track").alias("track")
    )
    return find_similar_texts(titles_df, tracks_df, threshold)


def approx_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog tracks with titles similar to a stored video's song title, regardless of artist."""
    return find_similar_titles(
        read_table(spark, data_dir, ITEM_METADATA), read_catalog(spark, data_dir)
    )
