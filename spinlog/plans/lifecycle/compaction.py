"""Downsample a log by row age to daily, weekly or monthly granularity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, struct, to_date, when

from spinlog.functions.periods import timestamp_ntz_literal, month_start, week_start
from spinlog.model import PLAYS, TIME_COLUMN, ChangeLog, Table
from spinlog.session import new_scratch_path
from spinlog.sources.dataset import read_table
from spinlog.sources.store import TableStore

COMPACTION_DAY = date(2024, 2, 19)


def get_compacted_table(log: ChangeLog) -> Table:
    key_columns = {name: log.columns[name] for name in log.keys}
    columns = {
        **key_columns,
        "tier": "string",
        "period_start": "date",
        **log.columns,
        "source_rows": "bigint",
    }
    return Table(f"{log.name}_compacted", columns)


def compact(
    df: DataFrame,
    log: ChangeLog,
    as_of: date,
    weekly_after: int = 90,
    monthly_after: int = 365,
) -> DataFrame:
    """Keep each key's latest row per day, week or month, depending on the row's age in days on ``as_of``.

    A period that crosses an age threshold is split at the threshold. ``source_rows`` counts the original rows that each
    output row represents, and accumulates when a compacted log is compacted again.
    """
    if not 0 <= weekly_after <= monthly_after:
        raise ValueError("the ages must satisfy 0 <= weekly_after <= monthly_after")
    age_days = datediff(to_date(timestamp_ntz_literal(as_of)), to_date(TIME_COLUMN))
    within_daily_limit = age_days <= weekly_after
    within_weekly_limit = age_days <= monthly_after
    tier = (
        when(within_daily_limit, "day")
        .when(within_weekly_limit, "week")
        .otherwise("month")
    )
    period_start = (
        when(within_daily_limit, to_date(TIME_COLUMN))
        .when(within_weekly_limit, week_start(TIME_COLUMN))
        .otherwise(month_start(TIME_COLUMN))
    )
    source_row_count = (
        F.sum("source_rows") if "source_rows" in df.columns else count("*")
    )
    by_period = df.groupBy(
        *log.keys, tier.alias("tier"), period_start.alias("period_start")
    )
    latest_df = by_period.agg(
        F.max(struct(TIME_COLUMN, *log.values)).alias("last"),
        source_row_count.alias("source_rows"),
    )
    return latest_df.select(*log.keys, "tier", "period_start", "last.*", "source_rows")


def write_compacted(
    store: TableStore,
    df: DataFrame,
    log: ChangeLog,
    as_of: date,
    weekly_after: int = 90,
    monthly_after: int = 365,
) -> DataFrame:
    """Compact ``df``, commit the result as the new version of the store's compacted log, and return it.

    The input may include the previous version, which stays readable until the new one is complete.
    """
    table = get_compacted_table(log)
    with store.transaction() as txn:
        txn.replace(table, compact(df, log, as_of, weekly_after, monthly_after))
    return txn.read(table)


def compact_log_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the stored plays log to weekly rows after 90 days and to monthly rows after 365."""
    store = TableStore(spark, new_scratch_path(spark, "compacted"))
    return write_compacted(
        store, read_table(spark, data_dir, PLAYS), PLAYS, COMPACTION_DAY
    )
