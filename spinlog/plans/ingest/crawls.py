"""The main ingest job, from crawl files to CSV and the database, plus standalone jobs for its initial stages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spinlog.functions.periods import validate_granularity
from spinlog.model import FEED, LOGS, Table
from spinlog.operators.bags import union_all
from spinlog.operators.constraints import validate_constraints
from spinlog.plans.ingest.normalize import normalize
from spinlog.session import run_in_parallel, materialize, new_scratch_path
from spinlog.sources import crawl_files
from spinlog.sources.crawl_files import (
    BAD_TYPE,
    DEAD_LETTERS,
    MALFORMED,
    MISSING_REQUIRED,
)
from spinlog.sources.csv_tables import write_export
from spinlog.sources.database import Database, connect, create_scratch_database
from spinlog.sources.dataset import FEED_FILES, get_table_path
from spinlog.sources.store import TableStore

logger = logging.getLogger(__name__)

PLAYLIST_YOUTUBE = "PLAYLIST_YOUTUBE"
INGESTOR_TYPES = (PLAYLIST_YOUTUBE,)

RECORDS = Table("records", {"file_name": "string", "record_no": "int", **FEED.columns})


def ingest(
    spark: SparkSession,
    source_path: str,
    ingestor_type: str,
    output_folder: str,
    database: Database | str,
    granularity: str = "day",
) -> DataFrame:
    """Normalize crawl files, overwrite the eight CSV tables and append them to a database.

    Malformed files and records with type errors are written to ``dead_letters.csv`` in the output folder. Records that
    are only missing a required field still contribute their keys to the dimensions. Ids start at 1, so the database
    must be empty; see ``spinlog.plans.ingest.incremental`` for incremental loads.

    Raises ``ValueError`` for an invalid argument before anything is written. Returns each table's ``row_count`` and
    ``last_logged`` as reported by the database.
    """
    if ingestor_type not in INGESTOR_TYPES:
        raise ValueError(
            f"unknown ingestor type {ingestor_type!r}; choose from {', '.join(INGESTOR_TYPES)}"
        )
    validate_granularity(granularity, allowed=("day",))
    files = crawl_files.read_crawl_files(spark, source_path)
    target_db = connect(spark, database)

    logger.info("Normalizing %s", source_path)
    records = materialize(crawl_files.parse_crawl_files(files))
    is_rejected = col("reason").isin(MALFORMED, BAD_TYPE).eqNullSafe(True)
    tables = normalize(records.filter(~is_rejected))
    tables.update(run_in_parallel(spark, lambda log: materialize(tables[log]), LOGS))
    validate_constraints(tables)

    logger.info("Writing %s and loading the database", output_folder)
    write_export(
        spark, {**tables, DEAD_LETTERS: records.filter(is_rejected)}, output_folder
    )
    target_db.load(tables)
    return union_all(
        target_db.summary(table).select(lit(table.name).alias("table_name"), "*")
        for table in tables
    )


def read_typed_records(spark: SparkSession, source_path: str) -> DataFrame:
    """Return all records from the parseable crawl files at a path. Raises ``ValueError`` if the path does not exist."""
    return crawl_files.select_all_records(
        crawl_files.parse_crawl_files(crawl_files.read_crawl_files(spark, source_path))
    )


def split_dead_letters(files: DataFrame, store: TableStore) -> dict[str, int]:
    """Parse crawl files into a store's ``RECORDS`` and ``DEAD_LETTERS`` tables. Returns dead-letter counts by reason."""
    records = materialize(crawl_files.parse_crawl_files(files))
    outputs = {
        RECORDS: crawl_files.select_valid_records(records),
        DEAD_LETTERS: crawl_files.dead_letters(records),
    }
    with store.transaction() as txn:
        run_in_parallel(
            store.spark, lambda table: txn.replace(table, outputs[table]), outputs
        )
    observed_counts = dict(txn.read(DEAD_LETTERS).groupBy("reason").count().collect())
    counts = {
        reason: observed_counts.get(reason, 0)
        for reason in (MALFORMED, BAD_TYPE, MISSING_REQUIRED)
    }
    logger.log(
        logging.WARNING if observed_counts else logging.INFO,
        "Dead letters by reason: %s",
        counts,
    )
    return counts


def ingest_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crawl files into a scratch CSV export and an empty database, and return the load summary."""
    source_path = get_table_path(data_dir, FEED_FILES)
    return ingest(
        spark,
        source_path,
        PLAYLIST_YOUTUBE,
        new_scratch_path(spark, "export"),
        create_scratch_database(spark),
    )


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all parseable crawl files as typed records. Values that do not match the schema become null."""
    return read_typed_records(spark, get_table_path(data_dir, FEED_FILES))


def dead_letter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the crawl files into valid records and dead letters, and return the dead letters."""
    store = TableStore(spark, new_scratch_path(spark, "records"))
    split_dead_letters(
        crawl_files.read_crawl_files(spark, get_table_path(data_dir, FEED_FILES)), store
    )
    return store.read(DEAD_LETTERS).drop("content")
