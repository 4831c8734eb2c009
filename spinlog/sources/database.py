"""The serving database that dimensions, logs and the catalog are published to."""

from __future__ import annotations

import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from spinlog.model import (
    DIMENSIONS,
    ITEM_METADATA,
    LOGS,
    PLAYLIST_METADATA,
    SOURCES,
    TABLES,
    Dimension,
    ChangeLog,
    Table,
)
from spinlog.session import run_in_parallel, is_single_process, new_scratch_path
from spinlog.sources.store import TableStore

# Maps model column names to database column names where they differ.
DATABASE_COLUMN_NAMES: dict[Table, dict[str, str]] = {
    PLAYLIST_METADATA: {"playlist_name": "name"},
    ITEM_METADATA: {"media_cover_url": "cover_url"},
}

_SQL_TYPES = {
    "string": "varchar",
    "bigint": "bigint",
    "int": "integer",
    "timestamp_ntz": "timestamp",
}


def with_database_names(rows: DataFrame, table: Table) -> DataFrame:
    return rows.select(*table.columns).withColumnsRenamed(
        DATABASE_COLUMN_NAMES.get(table, {})
    )


def get_database_columns(table: Table) -> dict[str, str]:
    column_mapping = DATABASE_COLUMN_NAMES.get(table, {})
    return {
        column_mapping.get(name, name): data_type
        for name, data_type in table.columns.items()
    }


class Database(ABC):
    """A target for published tables. Input and output DataFrames use the model's column names."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table."""

    @abstractmethod
    def exchange(
        self, table: Table, deleted_keys: DataFrame, inserted_rows: DataFrame
    ) -> None:
        """Delete any rows matching the given distinct primary keys, then insert the new rows."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read a table."""

    @abstractmethod
    def summary(self, table: Table) -> DataFrame:
        """Return one row with the table's ``row_count`` and ``last_logged``, its latest timestamp if it is a log."""

    def load(self, tables: Mapping[Table, DataFrame]) -> None:
        """Append all dimensions before the logs to satisfy foreign key constraints."""
        for table_group in (DIMENSIONS, LOGS):
            run_in_parallel(
                self.spark, lambda table: self.append(table, tables[table]), table_group
            )


class JdbcDatabase(Database):
    """A relational database, given as a JDBC URL or as ``postgresql://user:password@host:port/name``.

    ``connections`` limits the number of concurrent connections used to read or write each table.
    """

    def __init__(self, spark: SparkSession, connection: str, connections: int = 8):
        super().__init__(spark)
        self.url, credentials = parse_jdbc_connection(connection)
        self.connections = connections
        self.properties = {
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **credentials,
        }
        self._staging_lock = (
            threading.Lock()
        )  # Creating and dropping tables concurrently can deadlock the catalog.

    def create_tables(self, tables: Iterable[Table]) -> None:
        """Create empty tables with their constraints. Dimensions must come before the logs that reference them."""
        self._execute(*(build_create_table_sql(table, self.url) for table in tables))

    def append(self, table: Table, rows: DataFrame) -> None:
        if isinstance(table, ChangeLog):
            # Range-partition and sort so each connection inserts sequentially into its own primary key index range.
            partitioned_df = rows.repartitionByRange(
                self.connections, *table.primary_key
            )
            rows = partitioned_df.sortWithinPartitions(*table.primary_key)
        writer = with_database_names(rows, table).write.option(
            "numPartitions", self.connections
        )
        writer.jdbc(self.url, table.name, mode="append", properties=self.properties)

    def exchange(
        self, table: Table, deleted_keys: DataFrame, inserted_rows: DataFrame
    ) -> None:
        """Write the keys to a staging table, delete matching rows with a database-side join, then insert new rows."""
        key_types = {name: table.columns[name] for name in deleted_keys.columns}
        staging = Table(f"spinlog_keys_{uuid.uuid4().hex[:12]}", key_types)
        column_defs = ", ".join(
            f'"{name}" {_SQL_TYPES[data_type]} not null'
            for name, data_type in key_types.items()
        )
        key_match = " and ".join(
            f'{staging.name}."{name}" = {table.name}."{name}"' for name in key_types
        )
        with self._staging_lock:
            self._execute(
                f"create table {staging.name} ({column_defs}, primary key ({_quote_identifiers(key_types)}))"
            )
            try:
                self.append(staging, deleted_keys)
                self._execute(
                    f"delete from {table.name} where exists (select 1 from {staging.name} where {key_match})"
                )
            finally:
                self._execute(f"drop table {staging.name}")
        self.append(table, inserted_rows)

    def read(self, table: Table) -> DataFrame:
        """Read a table in parallel, range-partitioned by its first column, or by that column's length for strings."""
        name, data_type = next(iter(table.columns.items()))
        split_expr = f'length("{name}")' if data_type == "string" else f'"{name}"'
        subquery = f'(select {table.name}.*, {split_expr} as "split_by" from {table.name}) as numbered'
        bounds_sql = f'select min("split_by") as "low", cast(avg("split_by") as bigint) as "middle" from {subquery}'
        lower, mean = (bound or 0 for bound in self._query(bounds_sql).first())
        partition_options = {
            "lowerBound": lower,
            "upperBound": 2 * mean - lower,
            "numPartitions": self.connections,
        }
        df = self.spark.read.jdbc(
            self.url,
            subquery,
            "split_by",
            **partition_options,
            properties=self.properties,
        )
        return df.select(*get_database_columns(table)).toDF(*table.columns)

    def summary(self, table: Table) -> DataFrame:
        max_time = f'max("{table.time}")' if table.time else "cast(null as timestamp)"
        aggregates = (
            f'cast(count(*) as bigint) as "row_count", {max_time} as "last_logged"'
        )
        return self._query(f"select {aggregates} from {table.name}")

    def _execute(self, *statements: str) -> None:
        # Run a probe query first so that Spark registers a JDBC driver supplied with --jars.
        self._query("select * from (values (1)) as probe (one)")
        java = self.spark._jvm.java
        java_properties = java.util.Properties()
        java_properties.update(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, java_properties)
        try:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
        finally:
            connection.close()

    def _query(self, sql: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, query=sql, **self.properties)
            .load()
        )


class LakeDatabase(Database):
    """The serving tables stored as Parquet under one folder, for data too large for a single database server."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder

    def load(self, tables: Mapping[Table, DataFrame]) -> None:
        """Reject dimension ids that already exist before appending anything, since Parquet has no key constraints."""
        for dimension in DIMENSIONS:
            if not self.read(dimension).join(tables[dimension], "id").isEmpty():
                raise ValueError(
                    f"{dimension.name} in {self.folder} already has some of these ids"
                )
        super().load(tables)

    def append(self, table: Table, rows: DataFrame) -> None:
        with self._store(table).transaction() as txn:
            txn.append(self._layout(table), with_database_names(rows, table))

    def exchange(
        self, table: Table, deleted_keys: DataFrame, inserted_rows: DataFrame
    ) -> None:
        """Delete and insert in a single commit, rewriting only the weekly partitions that the keys map to."""
        with self._store(table).transaction() as txn:
            txn.exchange(
                self._layout(table),
                deleted_keys,
                with_database_names(inserted_rows, table),
            )

    def read(self, table: Table) -> DataFrame:
        return self._store(table).read(self._layout(table)).toDF(*table.columns)

    def summary(self, table: Table) -> DataFrame:
        max_time = F.max(table.time) if table.time else lit(None).cast("timestamp_ntz")
        return self.read(table).agg(
            count("*").alias("row_count"), max_time.alias("last_logged")
        )

    def _store(self, table: Table) -> TableStore:
        return TableStore(self.spark, f"{self.folder}/{table.name}")

    @staticmethod
    def _layout(table: Table) -> Table:
        return Table("rows", get_database_columns(table), table.time, "week")


def connect(spark: SparkSession, connection: Database | str) -> Database:
    """Connect to a JDBC URL, a PostgreSQL URL or ``parquet:<folder>``. A ``Database`` instance is returned as is."""
    if isinstance(connection, Database):
        return connection
    if connection.startswith(("jdbc:", "postgresql://", "postgres://")):
        return JdbcDatabase(spark, connection)
    if connection.startswith("parquet:"):
        return LakeDatabase(spark, connection.removeprefix("parquet:"))
    raise ValueError(
        "a database connection starts with jdbc:, postgresql:// or parquet:"
    )


def create_scratch_database(
    spark: SparkSession, tables: Iterable[Table] = TABLES
) -> Database:
    """Create an empty temporary database for a trial load. It lasts until the application exits.

    A single-process session uses embedded Derby, which enforces primary and foreign keys. Executors in other
    processes cannot connect to it, so a cluster uses Parquet tables in its shared folder instead.
    """
    folder = new_scratch_path(spark, "database")
    parsed_url = urlsplit(folder)
    if not is_single_process(spark) or parsed_url.scheme not in ("", "file"):
        return LakeDatabase(spark, folder)
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{parsed_url.path}.log"
    )
    database = JdbcDatabase(
        spark, f"jdbc:derby:{parsed_url.path};create=true", connections=4
    )
    database.create_tables(tables)
    return database


def parse_jdbc_connection(connection: str) -> tuple[str, dict[str, str]]:
    """Split a connection string into a JDBC URL and connection properties."""
    url, properties = connection, {}
    if not connection.startswith("jdbc:"):
        parts = urlsplit(connection)
        url = (
            "jdbc:"
            + parts._replace(
                scheme="postgresql", netloc=parts.netloc.rpartition("@")[2]
            ).geturl()
        )
        credentials = {"user": parts.username, "password": parts.password}
        properties = {
            name: unquote(value) for name, value in credentials.items() if value
        }
    if url.startswith("jdbc:postgresql:"):
        # Allow inserting strings into a source column that was declared as an enum.
        properties["stringtype"] = "unspecified"
    return url, properties


def build_create_table_sql(table: Table, url: str) -> str:
    """Build the ``create table`` statement for a model table, in the PostgreSQL or Derby dialect."""
    is_derby = url.startswith("jdbc:derby:")
    has_primary_key = isinstance(table, (Dimension, ChangeLog))
    required = {*table.primary_key, *table.required} if has_primary_key else set()
    parts = []
    for name, data_type in get_database_columns(table).items():
        sql_type = _SQL_TYPES[data_type]
        if is_derby and data_type == "string":
            # Spark binds a null string as a CLOB, which Derby rejects for any other column type.
            sql_type = "varchar(32672)" if name in required else "clob"
        parts.append(f'"{name}" {sql_type}' + (" not null" if name in required else ""))
    if has_primary_key:
        parts.append(f"primary key ({_quote_identifiers(table.primary_key)})")
    if isinstance(table, ChangeLog):
        parts += [
            f'foreign key ("{parent.id_column}") references {parent.name} ("id")'
            for parent in table.dimensions
        ]
    if isinstance(table, Dimension) and table.has_source:
        parts.append(f'check ("source" in {SOURCES})')
    # Derby ignores trailing spaces in string comparisons, so it would treat distinct natural keys as duplicates.
    if isinstance(table, Dimension) and not is_derby:
        parts.append(f"unique ({_quote_identifiers(table.natural_key)})")
    return f"create table {table.name} ({', '.join(parts)})"


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)
