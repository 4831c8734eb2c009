"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinlog.model import TABLES, Table
from spinlog.sources.dataset import (
    FEED_FILES,
    MATCH_REVIEWS,
    PLAYLIST_FEED,
    REGIONAL_CATALOG,
    TRACK_CATALOG,
    get_table_path,
)

DATA_TABLES = (
    PLAYLIST_FEED,
    FEED_FILES,
    TRACK_CATALOG,
    REGIONAL_CATALOG,
    MATCH_REVIEWS,
    *TABLES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(day: int, time_of_day: str = "12:00:00", month: int = 3) -> datetime:
    """Return a naive datetime in 2024."""
    return datetime.fromisoformat(f"2024-{month:02d}-{day:02d}T{time_of_day}")


def make_feed_row(timestp: datetime | None, **overrides) -> dict:
    """Build a feed row, defaulting to playlist ``p``, video ``v`` and no arrival delay."""
    return {
        "playlist_id": "p",
        "video_id": "v",
        "timestp": timestp,
        "received_at": timestp or at(1),
        **overrides,
    }


def create_arrow_table(table: Table, rows: Iterable[dict | Sequence]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples, or from dicts if ``schema`` is a Table. Missing fields are null."""
    if isinstance(schema, Table):
        return spark.createDataFrame(create_arrow_table(schema, rows), schema.schema)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def create_feed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, PLAYLIST_FEED, rows)


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts how many times Spark evaluates it."""
    scan_count = df.sparkSession.sparkContext.accumulator(0)

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    return df.coalesce(1).mapInArrow(count_scan, df.schema), scan_count


def capture_row_counts(monkeypatch, module, *function_names: str) -> list[int]:
    """Patch the named functions in ``module`` and return a list that records the row count of each result."""
    row_counts = []

    def record_row_count(func, *args):
        result = func(*args)
        row_counts.append(result.count())
        return result

    for name in function_names:
        monkeypatch.setattr(
            module, name, partial(record_row_count, getattr(module, name))
        )
    return row_counts


def capture_write_plans(monkeypatch, table_name: str) -> list[str]:
    """Patch the Parquet writer and return a list that records the physical plan of each write to the table."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        if f"/{table_name}/" in path:
            with redirect_stdout(io.StringIO()) as plan:
                writer._df.explain()
            plans.append(plan.getvalue())
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def write_data_folder(folder: Path, rows_by_table: dict[Table, list]) -> str:
    """Write every data table to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in DATA_TABLES:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table, [])),
            get_table_path(str(folder), table),
        )
    return str(folder)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def nulls_lowest(row: Sequence) -> list:
    """Return a row sort key that orders nulls first."""
    return [(value is not None, value) for value in row]


def group_by_label(pairs: Iterable[Sequence]) -> set[frozenset]:
    """Group ``(item, label)`` pairs by label and return the sets of items."""
    groups = defaultdict(set)
    for item, label in pairs:
        groups[label].add(item)
    return set(map(frozenset, groups.values()))


def reference_connected_components(edges: Iterable[Sequence]) -> set[frozenset]:
    """Compute the connected components of an edge list in plain Python."""
    component_by_node: dict = {}
    for src, dst in edges:
        merged = frozenset(
            {src, dst, *component_by_node.get(src, ()), *component_by_node.get(dst, ())}
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def normalize_text(text: str | None) -> str:
    """Lowercase the text, drop bracketed segments and join the remaining words with single spaces."""
    return " ".join(
        re.findall(r"[^\W_]+", re.sub(r"[(\[][^)\]]*[)\]]", "", (text or "").lower()))
    )


def run_sql(
    sql: str, data_dir: str, tables: Iterable[Table] = DATA_TABLES
) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(get_table_path(data_dir, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return run_sql(sql, data_dir)[1]


def assert_same_table(
    actual: pa.Table, expected: tuple[list[str], list[tuple]]
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding differences."""
    expected_columns, expected_rows = expected
    assert actual.column_names == expected_columns
    actual_counts = to_multiset(zip(*[column.to_pylist() for column in actual.columns]))
    expected_counts = to_multiset(expected_rows)
    extra, missing = (
        sorted(rows.elements(), key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(missing) and all(
        map(_rows_are_close, extra, missing)
    ), f"{len(extra)} unexpected rows such as {extra[:3]}; {len(missing)} missing rows such as {missing[:3]}"


def _rows_are_close(row: tuple, other: tuple) -> bool:
    return all(
        (
            math.isclose(left, right)
            if isinstance(left, float) and isinstance(right, float)
            else left == right
        )
        for left, right in zip(row, other)
    )
