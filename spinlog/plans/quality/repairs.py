"""Repair duplicate and conflicting rows that job reruns left in stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from spinlog.model import (
    ITEM_METADATA,
    MEDIA_ITEMS,
    POSITIONS,
    Dimension,
    ChangeLog,
    Table,
)
from spinlog.operators.bags import count_copies, subtract_counts, union_all
from spinlog.operators.changelog import build_change_log
from spinlog.operators.constraints import ConstraintViolation
from spinlog.operators.joins import lookup, with_group_aggregates
from spinlog.session import run_in_parallel, materialize, new_scratch_path
from spinlog.sources.dataset import read_table, read_tables
from spinlog.sources.store import TableStore


def get_repaired_table(table: Table) -> Table:
    return Table(f"{table.name}_repaired", table.columns)


def get_removed_table(log: ChangeLog) -> Table:
    return Table(f"{log.name}_removed", {**log.columns, "copies": "bigint"})


def repair_log(store: TableStore, log_df: DataFrame, log: ChangeLog) -> DataFrame:
    """Remove duplicate, conflicting and no-op rows from a change log, preserving each key's end-of-day state.

    Commits a new version of ``get_repaired_table(log)``, appends the removed rows to ``get_removed_table(log)`` and
    returns the repaired log.
    """
    repaired_table = get_repaired_table(log)
    with store.transaction() as txn:
        txn.replace(repaired_table, build_change_log(log_df, log.keys, log.values))
        txn.append(
            get_removed_table(log), subtract_counts(log_df, txn.read(repaired_table))
        )
    return txn.read(repaired_table)


def deduplicate_ids(
    store: TableStore,
    dimension_df: DataFrame,
    dimension: Dimension,
    logs: Mapping[ChangeLog, DataFrame],
) -> DataFrame:
    """Keep the lowest id for each natural key and remap the logs' foreign keys to it. No log rows are added or dropped.

    Commits the repaired table (see ``get_repaired_table``) for the dimension and each log, after validating that the
    written tables contain no retired ids. Returns the mapping from ``retired_id`` to ``kept_id``.
    """
    with_kept_id = with_group_aggregates(
        dimension_df, dimension.natural_key, F.min("id").alias("kept_id")
    )
    id_mapping = materialize(
        with_kept_id.filter(col("id") != col("kept_id")).select("id", "kept_id")
    )
    id_column = dimension.id_column
    repaired_dfs: dict[Table, DataFrame] = {
        dimension: dimension_df.join(id_mapping, "id", "left_anti")
    }
    for log, log_df in logs.items():
        joined_df = lookup(
            log_df, id_mapping.toDF(id_column, "kept_id"), [id_column], "left"
        )
        repaired_dfs[log] = joined_df.withColumn(
            id_column, coalesce("kept_id", id_column)
        )

    with store.transaction() as txn:
        run_in_parallel(
            store.spark,
            lambda table: txn.replace(get_repaired_table(table), repaired_dfs[table]),
            repaired_dfs,
        )
        log_id_dfs = [
            txn.read(get_repaired_table(log)).select(col(id_column).alias("id"))
            for log in logs
        ]
        ids_in_use = union_all(
            [txn.read(get_repaired_table(dimension)).select("id"), *log_id_dfs]
        ).distinct()
        if not ids_in_use.join(id_mapping, "id").isEmpty():
            raise ConstraintViolation(
                f"retired ids of {dimension.name} are still in use"
            )
    return id_mapping.toDF("retired_id", "kept_id")


def repair_replayed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored positions log without the duplicate, conflicting and no-op rows left by reruns."""
    store = TableStore(spark, new_scratch_path(spark, "repaired"))
    return repair_log(store, read_table(spark, data_dir, POSITIONS), POSITIONS)


def merge_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored videos that were assigned multiple ids, and count the log rows remapped from each retired id."""
    logs = read_tables(spark, data_dir, [POSITIONS, ITEM_METADATA])
    store = TableStore(spark, new_scratch_path(spark, "repaired"))
    report = deduplicate_ids(
        store, read_table(spark, data_dir, MEDIA_ITEMS), MEDIA_ITEMS, logs
    )
    for log, count_column in (
        (POSITIONS, "position_rows"),
        (ITEM_METADATA, "metadata_rows"),
    ):
        row_counts = count_copies(
            logs[log].select(col("media_item_id").alias("retired_id")), count_column
        )
        report = report.join(row_counts, "retired_id", "left")
    return report.fillna(0)
