"""Read and write database-compatible CSV: header row, doubled quotes, microsecond timestamps, preserved whitespace."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from spinlog.model import ISRC_LOOKUP, ITEM_METADATA, TABLES, Table
from spinlog.session import run_in_parallel
from spinlog.sources.files import Folder, require_path

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_READ_OPTIONS = {
    **_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "multiLine": True,
    "enforceSchema": False,
}

# Spark also reads a quoted empty field as null, unless ``nullValue`` is set to a string that never occurs in the data.
_NULL_SENTINEL = "\0null\0"

# Exports are named after their table unless overridden here.
_EXPORT_NAMES = {ITEM_METADATA: "media_item_metadata"}


def get_csv_path(folder: str, table: Table) -> str:
    """Return a table's path in an export directory, which is either a single file or a directory of part files."""
    return f"{folder}/{_get_export_name(table)}"


def write_csv(df: DataFrame, folder: str, table: Table) -> None:
    """Overwrite one table in an export directory. Nulls are written as empty fields, and empty strings are quoted."""
    with Folder(df.sparkSession, folder).replacing(_get_export_name(table)) as path:
        df.select(*table.columns).write.options(**_WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, folder: str, table: Table, empty_as_null: bool = False
) -> DataFrame:
    """Read one exported table using its declared schema. A header mismatch or malformed value fails the job."""
    path = get_csv_path(folder, table)
    require_path(spark, path)
    reader = spark.read.options(
        **_READ_OPTIONS,
        mode="FAILFAST",
        nullValue="" if empty_as_null else _NULL_SENTINEL,
    )
    return reader.schema(table.schema).csv(path)


def write_export(
    spark: SparkSession, tables: Mapping[Table, DataFrame], folder: str
) -> None:
    run_in_parallel(
        spark, lambda table: write_csv(tables[table], folder, table), tables
    )


def read_export(
    spark: SparkSession, folder: str, tables: Iterable[Table] = TABLES
) -> dict[Table, DataFrame]:
    return {table: read_csv(spark, folder, table) for table in tables}


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``track``, ``artist`` and ``isrc`` from a catalog file by header name, as strings. Empty fields are null.

    Multiline CSV is not splittable, so the rows are repartitioned across all cores after the read.
    """
    require_path(spark, path)
    catalog = spark.read.options(**_READ_OPTIONS).csv(path)
    missing_columns = [
        name for name in ISRC_LOOKUP.columns if name not in catalog.columns
    ]
    if missing_columns:
        raise ValueError(f"the header of {path} lacks {', '.join(missing_columns)}")
    return catalog.select(*ISRC_LOOKUP.columns).repartition(
        spark.sparkContext.defaultParallelism
    )


def _get_export_name(table: Table) -> str:
    return f"{_EXPORT_NAMES.get(table, table.name)}.csv"
