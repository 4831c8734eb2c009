"""Tiered log storage, with a hot table of recent rows and a cold archive."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lead,
    lit,
    when,
)

from spinlog.functions.periods import timestamp_ntz_literal, month_start
from spinlog.model import PLAYS, POSITIONS, TIME_COLUMN, ChangeLog, Table
from spinlog.operators.bags import union_all
from spinlog.operators.changelog import latest_per_key, latest_per_period
from spinlog.session import run_in_parallel, new_scratch_path
from spinlog.sources.dataset import read_table
from spinlog.sources.store import Snapshot, TableStore, Transaction

HOT_DAYS = 90
ARCHIVE_DAYS = (date(2024, 1, 19), date(2024, 2, 19))
REPORTED_RANGE = (date(2023, 11, 1), date(2023, 12, 15))


class TieredLog:
    """Hot and cold tables in one store, each partitioned by month. Their folders can use different storage classes.

    A third table, ``closings``, holds month-end snapshots: each key's latest cold row as of the end of every cold month.
    Range reads use it instead of scanning all earlier partitions, so it belongs in hot storage.
    """

    def __init__(self, store: TableStore, log: ChangeLog, hot_days: int = HOT_DAYS):
        self.store = store
        self.log = log
        self.hot_days = hot_days
        self.hot = Table(
            f"{log.name}_hot", log.columns, time=TIME_COLUMN, period="month"
        )
        self.cold = Table(
            f"{log.name}_cold", log.columns, time=TIME_COLUMN, period="month"
        )
        self.closings = Table(
            f"{log.name}_closings",
            {**log.columns, "month": "date"},
            time="month",
            period="month",
        )

    def add(self, df: DataFrame, today: date | None = None) -> None:
        """Append rows to the hot table. If ``today`` is given, rows older than the cutoff go directly to the cold table."""
        with self.store.transaction() as txn:
            if today is None:
                txn.append(self.hot, df)
            else:
                self._append_by_age(txn, df, today)

    def archive(self, today: date) -> None:
        """Move rows older than the cutoff to the cold table. Only partitions that hold such rows are read and rewritten.

        Both tables are updated in one atomic commit, so a failure or rerun cannot lose or duplicate rows.
        """
        with self.store.transaction() as txn:
            expired_months = txn.periods(self.hot, before=self._cutoff(today))
            if expired_months:
                df = txn.read(self.hot, expired_months)
                txn.forget(self.hot, expired_months)
                self._append_by_age(txn, df, today)

    def rows(self) -> DataFrame:
        """Return the union of the hot and cold tables with a ``tier`` column."""
        snapshot = self.store.snapshot()
        return _union_tiers(hot=snapshot.read(self.hot), cold=snapshot.read(self.cold))

    def read_range(self, start: date, end: date) -> DataFrame:
        """Return the rows in ``[start, end)``, plus each key's latest earlier row, flagged as ``is_opening``.

        Rows with the same key and time are deduplicated by keeping the greatest values. Only cold partitions within the
        range are read, and none if the range starts after the last archived day.
        """
        snapshot = self.store.snapshot()
        first_day, last_day = (
            date.fromordinal(day.toordinal()) for day in (start, end)
        )
        hot_df = snapshot.read(
            self.hot,
            [month for month in snapshot.periods(self.hot) if month <= last_day],
        )
        combined_df = _union_tiers(
            hot=hot_df, cold=self._cold_rows(snapshot, first_day, last_day)
        ).filter(col(TIME_COLUMN) < timestamp_ntz_literal(end))
        slotted_df = combined_df.withColumn(
            "slot",
            when(col(TIME_COLUMN) >= timestamp_ntz_literal(start), col(TIME_COLUMN)),
        )
        deduplicated_df = latest_per_key(
            slotted_df, [*self.log.keys, "slot"], [*self.log.values, "tier"]
        )
        return deduplicated_df.select(
            *self.log.columns, isnull("slot").alias("is_opening"), "tier"
        )

    def _cutoff(self, today: date) -> date:
        return today - timedelta(days=self.hot_days)

    def _cold_rows(
        self, snapshot: Snapshot, first_day: date, last_day: date = date.max
    ) -> DataFrame:
        """Read the cold partitions that may overlap the date range, plus the preceding month-end snapshot."""
        starts_after_archive = first_day.isoformat() >= snapshot.marks.get(
            self.cold.name, ""
        )
        since = date.max if starts_after_archive else first_day.replace(day=1)
        month_end_df = snapshot.read(
            self.closings, snapshot.periods(self.closings, before=since)[-1:]
        ).drop("month")
        months = [
            month for month in snapshot.periods(self.cold, since) if month <= last_day
        ]
        return month_end_df.union(snapshot.read(self.cold, months))

    def _append_by_age(self, txn: Transaction, df: DataFrame, today: date) -> None:
        is_cold = col(TIME_COLUMN) < timestamp_ntz_literal(self._cutoff(today))
        tier_dfs = {self.hot: df.filter(~is_cold), self.cold: df.filter(is_cold)}
        appended_cold_months = run_in_parallel(
            txn.spark, lambda tier: txn.append(tier, tier_dfs[tier]), tier_dfs
        )[self.cold]
        if appended_cold_months:
            txn.marks[self.cold.name] = max(
                txn.marks.get(self.cold.name, ""), self._cutoff(today).isoformat()
            )
            self._close_months(txn, since=appended_cold_months[0])

    def _close_months(self, txn: Transaction, since: date) -> None:
        months = txn.periods(self.cold, since)
        monthly_latest_df = latest_per_period(
            self._cold_rows(txn, since), self.log.keys, self.log.values, "month"
        )
        valid_until = lead(month_start(TIME_COLUMN)).over(
            Window.partitionBy(*self.log.keys).orderBy(TIME_COLUMN)
        )
        exploded_df = monthly_latest_df.withColumn("until", valid_until).withColumn(
            "month", explode(lit(months))
        )
        is_valid = (col("month") >= month_start(TIME_COLUMN)) & (
            isnull("until") | (col("month") < col("until"))
        )
        txn.replace(self.closings, exploded_df.filter(is_valid), months)


def _union_tiers(**tier_dfs: DataFrame) -> DataFrame:
    return union_all(df.withColumn("tier", lit(tier)) for tier, df in tier_dfs.items())


def archive_cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored positions log on two dates a month apart, then summarize each tier by month."""
    tiered_log = TieredLog(
        TableStore(spark, new_scratch_path(spark, "tiers")), POSITIONS
    )
    tiered_log.add(read_table(spark, data_dir, POSITIONS))
    for today in ARCHIVE_DAYS:
        tiered_log.archive(today)
    by_tier_and_month = tiered_log.rows().groupBy(
        "tier", month_start(TIME_COLUMN).alias("month")
    )
    return by_tier_and_month.agg(
        count("*").alias("row_count"),
        count_distinct("playlist_id").alias("playlists"),
        F.min(TIME_COLUMN).alias("first_logged"),
        F.max(TIME_COLUMN).alias("last_logged"),
    )


def read_range_across_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier the stored plays log and read a range that spans both tiers, including the values in effect at its start."""
    tiered_log = TieredLog(TableStore(spark, new_scratch_path(spark, "tiers")), PLAYS)
    tiered_log.add(read_table(spark, data_dir, PLAYS), today=ARCHIVE_DAYS[-1])
    return tiered_log.read_range(*REPORTED_RANGE)
