"""End-to-end workflow: ingest crawls, load the catalog, and run matching against the database tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinlog.model import ISRC_LOOKUP
from spinlog.plans.ingest.crawls import PLAYLIST_YOUTUBE, ingest
from spinlog.plans.matching.by_pattern import match_database
from spinlog.session import new_scratch_path
from spinlog.sources.csv_tables import get_csv_path, read_catalog_csv, write_csv
from spinlog.sources.database import Database, connect
from spinlog.sources.dataset import (
    FEED_FILES,
    TRACK_CATALOG,
    read_catalog,
    get_table_path,
)


def ingest_and_match(
    spark: SparkSession,
    source_path: str,
    catalog_file: str,
    output_folder: str,
    database: Database | str,
) -> DataFrame:
    """Load crawl files and a catalog file into an empty database, and return the matches from the loaded tables.

    The eight tables and the dead letters are also written as CSV. A missing path, or a catalog without the required
    columns, raises ``ValueError`` before anything is written.
    """
    catalog_df = read_catalog_csv(spark, catalog_file)
    target = connect(spark, database)
    ingest(spark, source_path, PLAYLIST_YOUTUBE, output_folder, target)
    target.append(ISRC_LOOKUP, catalog_df)
    return match_database(spark, target)


def match_isrc_from_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crawl files and the catalog into an empty database, and match titles and artists from its tables."""
    catalog_dir, export_dir, database_dir = (
        new_scratch_path(spark, purpose)
        for purpose in ("catalog", "export", "database")
    )
    write_csv(read_catalog(spark, data_dir), catalog_dir, TRACK_CATALOG)
    crawls_path = get_table_path(data_dir, FEED_FILES)
    catalog_path = get_csv_path(catalog_dir, TRACK_CATALOG)
    return ingest_and_match(
        spark, crawls_path, catalog_path, export_dir, f"parquet:{database_dir}"
    )
