"""Data quality checks that report stored rows violating the database's constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, to_json

from spinlog.model import DIMENSIONS, LOGS, TIME_COLUMN, Table
from spinlog.operators import constraints
from spinlog.operators.bags import union_all
from spinlog.session import new_scratch_path
from spinlog.sources.dataset import STORED_TABLE_NAMES, read_tables
from spinlog.sources.store import TableStore

INCOMPLETE_ROWS = Table(
    "incomplete_rows", {"table_name": "string", "content": "string"}
)


def quarantine_incomplete_rows(
    tables: Mapping[Table, DataFrame], store: TableStore
) -> None:
    """Overwrite the store's ``INCOMPLETE_ROWS`` with the rows that have a null required column, serialized as JSON."""
    json_options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    content = to_json(struct("*"), json_options).alias("content")
    incomplete_dfs = [
        tables[table]
        .filter(constraints.is_missing_required(table))
        .select(_table_name_column(table), content)
        for table in tables
    ]
    with store.transaction() as txn:
        txn.replace(INCOMPLETE_ROWS, union_all(incomplete_dfs))


def count_required_nulls(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the null count of every required column, including those with no nulls. Scans each table once."""

    def count_nulls(table: Table) -> DataFrame:
        null_counts = [count_if(isnull(name)).alias(name) for name in table.required]
        wide_df = tables[table].agg(count("*").alias("row_count"), *null_counts)
        long_df = wide_df.unpivot(
            "row_count", table.required, "column_name", "null_count"
        )
        return long_df.select(
            _table_name_column(table), "column_name", "row_count", "null_count"
        )

    return union_all(map(count_nulls, tables)).withColumn(
        "passed", col("null_count") == 0
    )


def _table_name_column(table: Table) -> Column:
    return lit(STORED_TABLE_NAMES[table]).alias("table_name")


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the change logs, distinguishing exact duplicates from conflicting rows."""
    logs = read_tables(spark, data_dir, LOGS)
    duplicates = union_all(
        constraints.find_duplicate_primary_keys(logs[log], log).select(
            _table_name_column(log), "*"
        )
        for log in LOGS
    )
    return duplicates.select(
        "table_name",
        "playlist_id",
        "media_item_id",
        TIME_COLUMN,
        "row_count",
        "variants",
    )


def check_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys that map to more than one id."""
    duplicates = union_all(
        constraints.find_duplicate_natural_keys(dimension_df, dimension)
        .withColumnRenamed(dimension.key_column, "natural_key")
        .select(_table_name_column(dimension), "*")
        for dimension, dimension_df in read_tables(spark, data_dir, DIMENSIONS).items()
    )
    return duplicates.select(
        "table_name", "source", "natural_key", "row_count", "lowest_id", "highest_id"
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every required column and quarantine the affected rows."""
    tables = read_tables(spark, data_dir)
    quarantine_incomplete_rows(
        tables, TableStore(spark, new_scratch_path(spark, "incomplete"))
    )
    return count_required_nulls(tables)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the change logs that have no matching dimension row."""
    tables = read_tables(spark, data_dir)
    return union_all(
        constraints.find_orphan_foreign_keys(
            tables[log], tables[parent], parent
        ).select(
            _table_name_column(log), lit(parent.id_column).alias("column_name"), "*"
        )
        for log in LOGS
        for parent in log.dimensions
    )


def check_source_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension rows with an unknown source."""
    tables = read_tables(
        spark, data_dir, [dimension for dimension in DIMENSIONS if dimension.has_source]
    )
    combined_df = union_all(
        df.select(_table_name_column(dimension), "*")
        for dimension, df in tables.items()
    )
    return combined_df.filter(constraints.has_unknown_source())
