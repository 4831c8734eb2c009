"""Replay dead letters to recover the complete records from truncated crawl files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spinlog.model import REQUIRED_FEED_FIELDS
from spinlog.operators.bags import union_all
from spinlog.operators.joins import lookup
from spinlog.plans.ingest.crawls import RECORDS, split_dead_letters
from spinlog.plans.ingest.incremental import merge_batch, merge_feed
from spinlog.session import materialize, new_scratch_path
from spinlog.sources import crawl_files
from spinlog.sources.crawl_files import DEAD_LETTERS, MALFORMED
from spinlog.sources.dataset import FEED_FILES, get_table_path
from spinlog.sources.store import TableStore


def recover_truncated_files(store: TableStore) -> DataFrame:
    """Replay a store's malformed files in a single commit, using only the contents of ``DEAD_LETTERS``.

    Valid records before the truncation point are merged into the eight tables and appended to ``RECORDS``. The file's
    dead letter is replaced with one per invalid record. Files with no complete record keep their dead letter, so a
    second replay is a no-op.

    Returns each record's ``outcome``: ``recovered``, ``known`` if ``RECORDS`` already had its playlist, video and time,
    or ``rejected``. A file without records is ``unreadable``, with ``record_no`` 0.
    """
    with store.transaction() as txn:
        dead_letters_df = txn.read(DEAD_LETTERS)
        ingested_df = txn.read(RECORDS)
        malformed_df = dead_letters_df.filter(col("reason") == MALFORMED)
        parsed_df = crawl_files.parse_crawl_files(
            materialize(crawl_files.repair_truncated_files(malformed_df))
        )
        records_df = materialize(parsed_df.filter(col("record_no") > 0))
        valid_df = crawl_files.select_valid_records(records_df)
        invalid_df = crawl_files.dead_letters(records_df)
        replayed_df = records_df.select(
            "file_name", lit(MALFORMED).alias("reason")
        ).distinct()
        remaining_df = dead_letters_df.join(
            replayed_df, replayed_df.columns, "left_anti"
        )
        if not records_df.isEmpty():
            merge_feed(txn, valid_df)
            txn.append(RECORDS, valid_df)
            txn.replace(DEAD_LETTERS, remaining_df.unionByName(invalid_df))

    id_cols = ["file_name", "record_no"]
    join_keys = list(REQUIRED_FEED_FIELDS)
    known_df = (
        lookup(
            ingested_df, valid_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        .select(*join_keys)
        .distinct()
    )
    outcomes_df = lookup(
        valid_df.select(*id_cols, *join_keys),
        known_df.withColumn("outcome", lit("known")),
        join_keys,
        "left",
    )
    return union_all(
        [
            remaining_df.filter(col("reason") == MALFORMED).select(
                *id_cols, lit("unreadable").alias("outcome")
            ),
            invalid_df.select(*id_cols, lit("rejected").alias("outcome")),
            outcomes_df.fillna("recovered", ["outcome"]),
        ]
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crawl files, recover records from the truncated ones, and return each replayed record's outcome."""
    store = TableStore(spark, new_scratch_path(spark, "tables"))
    split_dead_letters(
        crawl_files.read_crawl_files(spark, get_table_path(data_dir, FEED_FILES)), store
    )
    merge_batch(store, store.read(RECORDS))
    return recover_truncated_files(store)
