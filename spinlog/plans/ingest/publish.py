"""Export tables as CSV, and load CSV into the database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from spinlog.model import (
    DIMENSIONS,
    ISRC_LOOKUP,
    ITEM_METADATA,
    LOGS,
    TABLES,
    Dimension,
    ChangeLog,
    Table,
)
from spinlog.operators.bags import subtract_counts, union_all
from spinlog.operators.constraints import has_unknown_source, is_missing_required
from spinlog.operators.joins import lookup, with_group_aggregates
from spinlog.operators.timeline import deduplicate_by_key_and_time
from spinlog.session import run_in_parallel, materialize, new_scratch_path
from spinlog.sources.crawl_files import MISSING_REQUIRED
from spinlog.sources.csv_tables import (
    get_csv_path,
    read_catalog_csv,
    read_csv,
    read_export,
    write_csv,
    write_export,
)
from spinlog.sources.database import (
    Database,
    connect,
    create_scratch_database,
    with_database_names,
)
from spinlog.sources.dataset import (
    STORED_TABLE_NAMES,
    TRACK_CATALOG,
    read_catalog,
    read_table,
    read_tables,
)
from spinlog.sources.store import TableStore


def get_rejects_table(table: Table) -> Table:
    """Return the table that stores each distinct rejected row with its ``reason`` and number of ``copies``."""
    return Table(
        f"{table.name}_rejects",
        {**table.columns, "reason": "string", "copies": "bigint"},
    )


def publish(
    spark: SparkSession,
    export_folder: str,
    database: Database | str,
    rejects_store: TableStore,
) -> DataFrame:
    """Append an export's eight CSV tables to an empty database, quarantining rows that violate its constraints.

    JDBC commits per task, so a constraint violation would leave a partial load. All tables are therefore validated
    before any is appended. Returns ``loaded_rows``, as counted by the database, and ``rejected_rows`` per table.
    """
    exported_dfs = read_export(spark, export_folder)
    target_db = connect(spark, database)
    valid_dfs: dict[Table, DataFrame] = {}
    rejected_dfs: dict[Table, DataFrame] = {}

    def validate_dimension(dimension: Dimension) -> None:
        valid_dfs[dimension], rejected_dfs[dimension] = split_dimension_rejects(
            exported_dfs[dimension], dimension
        )

    def validate_log(log: ChangeLog) -> None:
        valid_dfs[log], rejected_dfs[log] = split_log_rejects(
            exported_dfs[log], log, valid_dfs
        )

    run_in_parallel(spark, validate_dimension, DIMENSIONS)
    run_in_parallel(spark, validate_log, LOGS)
    with rejects_store.transaction() as txn:
        run_in_parallel(
            spark,
            lambda table: txn.replace(get_rejects_table(table), rejected_dfs[table]),
            TABLES,
        )
    target_db.load(valid_dfs)

    def count_rows(table: Table) -> DataFrame:
        rejected_count = (
            txn.read(get_rejects_table(table))
            .agg(coalesce(F.sum("copies"), lit(0)))
            .scalar()
        )
        return target_db.summary(table).select(
            lit(table.name), "row_count", rejected_count
        )

    return union_all(
        count_rows(table).toDF("table_name", "loaded_rows", "rejected_rows")
        for table in TABLES
    )


def split_dimension_rejects(
    df: DataFrame, dimension: Dimension
) -> tuple[DataFrame, DataFrame]:
    """Split a dimension with unique ids into valid and rejected rows, keeping the lowest id per natural key."""
    reason = when(is_missing_required(dimension) | isnull("id"), MISSING_REQUIRED)
    if dimension.has_source:
        reason = reason.when(has_unknown_source(), "unknown_source")
    reason = reason.when(col("id") > col("lowest_id"), "duplicate_natural_key")
    with_lowest_id_df = with_group_aggregates(
        df, dimension.natural_key, F.min("id").alias("lowest_id")
    )
    flagged_df = materialize(
        with_lowest_id_df.select(*dimension.columns, reason.alias("reason"))
    )
    is_valid = col("reason").isNull()
    return flagged_df.filter(is_valid).drop("reason"), flagged_df.filter(
        ~is_valid
    ).withColumn("copies", lit(1))


def split_log_rejects(
    df: DataFrame, log: ChangeLog, dimension_dfs: Mapping[Table, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split a log into valid and rejected rows, checking foreign keys against the dimension rows to be loaded."""
    reasons = [when(is_missing_required(log), MISSING_REQUIRED)]
    for dimension in log.dimensions:
        foreign_key = dimension.id_column
        ids_df = dimension_dfs[dimension].select(
            col("id").alias(foreign_key), lit(True).alias(f"has_{foreign_key}")
        )
        df = lookup(df, ids_df, [foreign_key], "left")
        reasons.append(
            when(
                isnotnull(foreign_key) & isnull(f"has_{foreign_key}"),
                f"unknown_{foreign_key}",
            )
        )
    flagged_df = materialize(
        df.select(*log.columns, coalesce(*reasons).alias("reason"))
    )
    valid_df = materialize(
        deduplicate_by_key_and_time(
            flagged_df.filter(isnull("reason")), log.keys, log.values
        )
    )
    rejected_df = subtract_counts(
        flagged_df, valid_df.withColumn("reason", lit(None).cast("string"))
    )
    return valid_df, rejected_df.fillna("duplicate_primary_key", ["reason"])


def load_catalog(spark: SparkSession, csv_file: str, database: Database | str) -> None:
    """Append a catalog file's tracks, artists and ISRCs to ``isrc_lookup``, without cleaning or deduplication."""
    connect(spark, database).append(ISRC_LOOKUP, read_catalog_csv(spark, csv_file))


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables, publish them to an empty database, and count loaded and rejected rows."""
    export_folder = new_scratch_path(spark, "export")
    write_export(spark, read_tables(spark, data_dir), export_folder)
    counts_df = publish(
        spark,
        export_folder,
        create_scratch_database(spark),
        TableStore(spark, new_scratch_path(spark, "rejects")),
    )
    return counts_df.replace(
        {table.name: stored_name for table, stored_name in STORED_TABLE_NAMES.items()},
        subset=["table_name"],
    )


def load_isrc_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as CSV, load it into an empty database, and read ``isrc_lookup`` back."""
    export_folder = new_scratch_path(spark, "export")
    database = create_scratch_database(spark, [ISRC_LOOKUP])
    write_csv(read_catalog(spark, data_dir), export_folder, TRACK_CATALOG)
    load_catalog(spark, get_csv_path(export_folder, TRACK_CATALOG), database)
    return database.read(ISRC_LOOKUP)


def export_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored video metadata log as CSV, and read it back with the database's column names."""
    export_folder = new_scratch_path(spark, "export")
    write_csv(read_table(spark, data_dir, ITEM_METADATA), export_folder, ITEM_METADATA)
    return with_database_names(
        read_csv(spark, export_folder, ITEM_METADATA, empty_as_null=True), ITEM_METADATA
    )
