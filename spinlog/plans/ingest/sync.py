"""Incrementally sync a store to a database by publishing only the rows that merges inserted and deleted."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from spinlog.functions.periods import timestamp_ntz_literal
from spinlog.model import DIMENSIONS, LOGS, TABLES, Dimension, ChangeLog, Table
from spinlog.operators.bags import union_all
from spinlog.operators.changelog import split_deletes_and_inserts
from spinlog.operators.dimensions import with_natural_keys
from spinlog.plans.ingest.dimensions import build_key_maps
from spinlog.plans.ingest.incremental import merge_batch, stored_difference
from spinlog.session import (
    run_in_parallel,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from spinlog.sources.database import Database, LakeDatabase, connect
from spinlog.sources.dataset import read_feed
from spinlog.sources.store import Snapshot, TableStore, WriteConflict

SECOND_DELIVERY_TIME = datetime(2024, 3, 4, 12)


def publish_store(
    store: TableStore, database: Database | str, name: str = "database"
) -> dict[Table, DataFrame]:
    """Apply a store's inserts and deletes to a database, starting from the last version published under ``name``.

    The first call populates an empty database. New dimension rows are written before any log row, and loaded ids never
    change. The store checkpoints the pending and completed versions, so a call with no changes writes nothing, and a
    call after a failure first completes the interrupted version. Run one publisher per database at a time, and retain
    the store's superseded folders until they are published.

    Returns each table's inserted and deleted rows with their ``action``. These may be backed by scratch space, which a
    process that publishes repeatedly can free by wrapping each call in a ``scratch_scope``.
    """
    target = connect(store.spark, database)
    checkpoint_key = f"published to {name}"
    latest = store.snapshot()
    completed, pending = map(store.as_of, latest.marks.get(checkpoint_key, (0, 0)))
    if checkpoint_key not in latest.marks and any(
        target.summary(dimension).first().row_count for dimension in DIMENSIONS
    ):
        raise ValueError(
            f"the database has ids that {store.root} did not publish to it as {name!r}"
        )
    if pending.version > completed.version:
        with scratch_scope(store.spark):
            _apply(target, _diff_snapshots(completed, pending), is_repeat=True)
        _record_publish_progress(store, checkpoint_key, pending, pending)
    if any(pending.folders_of(table) != latest.folders_of(table) for table in TABLES):
        _record_publish_progress(store, checkpoint_key, pending, latest)
        diffs = _diff_snapshots(pending, latest)
        _apply(target, diffs, is_repeat=False)
        _record_publish_progress(store, checkpoint_key, latest, latest)
        if pending.version == completed.version:
            return diffs
    return {table: stored_difference(completed, latest, table) for table in TABLES}


def _diff_snapshots(before: Snapshot, after: Snapshot) -> dict[Table, DataFrame]:
    """Return each table's inserted and deleted rows. Diffs are materialized, except append-only ones, which are read in place."""

    def diff_table(table: Table) -> DataFrame:
        diff_df = stored_difference(before, after, table)
        return materialize(diff_df) if before.folders_beyond(after, table) else diff_df

    return run_in_parallel(after.spark, diff_table, TABLES)


def _apply(target: Database, diffs: Mapping[Table, DataFrame], is_repeat: bool) -> None:
    """Apply the diffs between two versions to the database. On a retry, any of them may already have been applied."""

    def append_dimension_rows(dimension: Dimension) -> None:
        _, inserts_df = split_deletes_and_inserts(
            diffs[dimension], dimension.primary_key
        )
        if is_repeat:
            inserts_df = materialize(
                inserts_df.join(target.read(dimension), "id", "left_anti")
            )
        target.append(dimension, inserts_df)

    def apply_log_changes(log: ChangeLog) -> None:
        diff_df = diffs[log]
        deleted_keys_df, inserts_df = split_deletes_and_inserts(
            diff_df, log.primary_key
        )
        target.exchange(
            log,
            (
                diff_df.select(*log.primary_key).distinct()
                if is_repeat
                else deleted_keys_df
            ),
            inserts_df,
        )

    run_in_parallel(target.spark, append_dimension_rows, DIMENSIONS)
    run_in_parallel(target.spark, apply_log_changes, LOGS)


def _record_publish_progress(
    store: TableStore, checkpoint_key: str, completed: Snapshot, pending: Snapshot
) -> None:
    while True:
        try:
            with store.transaction() as txn:
                txn.marks[checkpoint_key] = (completed.version, pending.version)
            return
        except WriteConflict:
            continue  # A concurrent merge committed first, so retry.


def publish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a database from an initial batch, publish a second batch, and count each key's changed and final rows."""
    feed_df = read_feed(spark, data_dir)
    store = TableStore(spark, new_scratch_path(spark, "tables"))
    database = LakeDatabase(spark, new_scratch_path(spark, "database"))
    is_second_batch = col("received_at") >= timestamp_ntz_literal(SECOND_DELIVERY_TIME)
    for batch_df in (feed_df.filter(~is_second_batch), feed_df.filter(is_second_batch)):
        merge_batch(store, batch_df)
        published_diffs = publish_store(store, database)
    loaded_tables = {table: database.read(table) for table in TABLES}
    key_maps = build_key_maps(
        {dimension: loaded_tables[dimension] for dimension in DIMENSIONS}
    )

    def count_changes(table: Table) -> DataFrame:
        key, natural_key = (
            (table.keys[0], table.natural_keys[0])
            if table in LOGS
            else (table.key_column,) * 2
        )
        counts_df = (
            union_all([published_diffs[table], loaded_tables[table]])
            .groupBy(key)
            .agg(
                count_if(col("action") == "insert").alias("inserted"),
                count_if(col("action") == "delete").alias("deleted"),
                count_if(isnull("action")).alias("row_count"),
            )
        )
        keyed_df = with_natural_keys(counts_df, key_maps).withColumnRenamed(
            natural_key, "natural_key"
        )
        return keyed_df.select(
            lit(table.name).alias("table_name"),
            "natural_key",
            "inserted",
            "deleted",
            "row_count",
        )

    return union_all(map(count_changes, TABLES))
