"""Normalize a feed into the eight tables keyed by surrogate ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spinlog.functions.periods import validate_granularity
from spinlog.model import (
    DIMENSIONS,
    LOGS,
    POSITIONS,
    TIME_COLUMN,
    Dimension,
    ChangeLog,
    Table,
)
from spinlog.operators.bags import count_copies, union_all
from spinlog.operators.changelog import filter_changed_rows
from spinlog.operators.dimensions import (
    build_dimension,
    resolve_keys,
    with_natural_keys,
)
from spinlog.plans.ingest.dimensions import build_key_maps
from spinlog.plans.ingest.logs import build_natural_key_log
from spinlog.plans.ingest.reduction import ReducedFeed
from spinlog.session import run_in_parallel, materialize, new_scratch_path
from spinlog.sources.csv_tables import read_export, write_export
from spinlog.sources.dataset import read_feed


def normalize(feed: DataFrame, granularity: str = "day") -> dict[Table, DataFrame]:
    """Build the four dimensions and four change logs from any DataFrame that has the feed's columns.

    The feed is scanned three times: for playlists, for videos and for positions. Logs are aggregated on natural keys
    and get their surrogate ids last, so the raw feed is never joined.
    """
    validate_granularity(granularity)
    spark = feed.sparkSession
    other_logs = [log for log in LOGS if log is not POSITIONS]
    # Daily aggregation barely reduces the position rows, so only their final log is materialized.
    scans = (
        lambda: ReducedFeed(feed, other_logs, granularity),
        lambda: materialize(build_natural_key_log(feed, POSITIONS, granularity)),
    )
    reduced_feed, positions_df = run_in_parallel(
        spark, lambda scan: scan(), scans
    ).values()

    def materialize_dimension(dimension: Dimension) -> DataFrame:
        return materialize(build_dimension(reduced_feed.keys(dimension), dimension))

    def build_log(log: ChangeLog) -> DataFrame:
        return (
            positions_df
            if log is POSITIONS
            else filter_changed_rows(
                reduced_feed.lasts(log), log.natural_keys, log.natural_values
            )
        )

    dimensions = run_in_parallel(spark, materialize_dimension, DIMENSIONS)
    key_maps = build_key_maps(dimensions)
    return {
        **dimensions,
        **{
            log: resolve_keys(build_log(log), key_maps).select(*log.columns)
            for log in LOGS
        },
    }


def convert(feed: DataFrame, output_folder: str, granularity: str = "day") -> None:
    """Normalize a feed and overwrite the eight CSV tables in ``output_folder``, creating it if needed."""
    write_export(feed.sparkSession, normalize(feed, granularity), output_folder)


def count_rows_per_key(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count each table's rows by natural key. Logs are grouped by their first key and also report their time range."""
    key_maps = build_key_maps(
        {dimension: tables[dimension] for dimension in DIMENSIONS}
    )

    def summarize(table: Table) -> DataFrame:
        if not isinstance(table, ChangeLog):
            return count_copies(
                tables[table].select(col(table.key_column).alias("natural_key")),
                "row_count",
            )
        stats_df = (
            tables[table]
            .groupBy(table.keys[0])
            .agg(count("*"), F.min(TIME_COLUMN), F.max(TIME_COLUMN))
        )
        resolved_df = with_natural_keys(
            stats_df.toDF(table.keys[0], "row_count", "first_logged", "last_logged"),
            key_maps,
        )
        return resolved_df.withColumnRenamed(table.natural_keys[0], "natural_key").drop(
            table.keys[0]
        )

    return union_all(
        summarize(table).select(lit(table.name).alias("table_name"), "*")
        for table in tables
    )


def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's eight tables as CSV, read them back, and count the rows per natural key."""
    export_folder = new_scratch_path(spark, "export")
    convert(read_feed(spark, data_dir), export_folder)
    return count_rows_per_key(read_export(spark, export_folder))
