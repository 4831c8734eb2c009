"""Pre-aggregate a feed into the inputs for dimensions and change logs, with one aggregation per distinct log key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when, xxhash64

from spinlog.functions.feed import has_required_fields
from spinlog.functions.periods import period_start, week_start
from spinlog.model import (
    DIMENSIONS,
    ITEM_METADATA,
    MEDIA_ITEMS,
    POSITIONS,
    TIME_COLUMN,
    Dimension,
    ChangeLog,
)
from spinlog.operators.changelog import latest_per_period
from spinlog.operators.ranges import SkewProfile, combine_in_ranges, measure_skew
from spinlog.plans.ingest.observations import observations
from spinlog.session import run_in_parallel, materialize


class ReducedFeed:
    """A feed's latest observations per key and period for the given logs, plus all natural keys for their dimensions.

    Logs with the same key share one materialized aggregate. It also groups by the logs' other natural keys and keeps
    invalid rows under a null period, so the dimensions need no separate scan.

    A playlist's rows are clustered by crawl and aggregate well map-side, but a video's rows become more scattered as
    the feed grows. With ``in_key_order``, logs keyed by video are therefore aggregated with ``combine_in_ranges``. They
    share one extra scan to detect skewed keys, which pays off when the caller goes on to shuffle and store every period
    of every key.
    """

    def __init__(
        self,
        feed: DataFrame,
        logs: Sequence[ChangeLog],
        granularity: str = "day",
        in_key_order: bool = False,
    ):
        self.logs, self._granularity = logs, granularity
        self.dimensions = [
            table
            for table in DIMENSIONS
            if any(table in log.dimensions for log in logs)
        ]
        self._ordered = [
            log for log in (POSITIONS, ITEM_METADATA) if in_key_order and log in logs
        ]
        observations_df = observations(
            feed.withColumn("timestp", when(has_required_fields(), col("timestp")))
        )
        with_period_df = observations_df.withColumn(
            "period", period_start(TIME_COLUMN, granularity)
        )
        skew_by_log = dict(
            zip(
                self._ordered,
                measure_skew(
                    with_period_df, [_get_leading_keys(log) for log in self._ordered]
                ),
            )
        )

        def aggregate_by_keys(keys: tuple[str, ...]) -> DataFrame:
            matching_logs = [log for log in logs if tuple(log.keys) == keys]
            if matching_logs[0] in self._ordered:
                (log,) = set(matching_logs)
                return materialize(
                    _reduce_in_key_order(with_period_df, log, skew_by_log[log])
                )
            natural_cols = dict.fromkeys(
                dimension.natural_column
                for log in matching_logs
                for dimension in log.dimensions
            )
            group_cols = [*natural_cols, period_start(TIME_COLUMN, granularity)]
            latest_aggs = [
                F.max(struct(TIME_COLUMN, *log.natural_values)).alias(log.name)
                for log in matching_logs
            ]
            # Spark uses a sort-based aggregate here. A leading hash column short-circuits most key comparisons.
            grouped = observations_df.groupBy(xxhash64(*group_cols), *group_cols)
            return materialize(
                grouped.agg(*latest_aggs).select(
                    *natural_cols, *[log.name for log in matching_logs]
                )
            )

        self._by_keys = run_in_parallel(
            feed.sparkSession,
            aggregate_by_keys,
            dict.fromkeys(tuple(log.keys) for log in logs),
        )

    def keys(self, dimension: Dimension) -> DataFrame:
        """Return the dimension's natural keys, including duplicates and nulls."""
        candidate_keys = [
            keys
            for keys, df in self._by_keys.items()
            if dimension.natural_column in df.columns
        ]
        return self._by_keys[min(candidate_keys, key=len)].select(
            dimension.natural_column
        )

    def count_weeks(self) -> int:
        """Count the weeks that have a latest observation. At daily or finer granularity, all logs give the same count."""
        if not self.logs:
            return 0
        smallest_log = min(
            self.logs, key=lambda log: (MEDIA_ITEMS in log.dimensions, len(log.keys))
        )
        weeks_df = self._by_keys[tuple(smallest_log.keys)].select(
            week_start(f"{smallest_log.name}.{TIME_COLUMN}").alias("week")
        )
        return weeks_df.dropna().distinct().count()

    def lasts(self, log: ChangeLog) -> DataFrame:
        """Return the log's latest observation per key and period, with natural keys."""
        aggregated_df = self._by_keys[tuple(log.keys)]
        entries_df = aggregated_df.select(*log.natural_keys, f"{log.name}.*").filter(
            isnotnull(TIME_COLUMN)
        )
        has_finer_grain = sum(
            dimension.natural_column in aggregated_df.columns
            for dimension in DIMENSIONS
        ) > len(log.keys)
        if has_finer_grain and log not in self._ordered:
            return latest_per_period(
                entries_df, log.natural_keys, log.natural_values, self._granularity
            )
        return entries_df


def _get_leading_keys(log: ChangeLog) -> list[str]:
    """Return the first two grouping columns: playlist and video, or video and period."""
    return [*log.natural_keys, "period"][:2]


def _reduce_in_key_order(df: DataFrame, log: ChangeLog, skew: SkewProfile) -> DataFrame:
    """Aggregate to one row per period and combination of natural keys.

    The log entry is null except on the row with the latest observation for its log key and period.
    """
    natural_cols = [dimension.natural_column for dimension in log.dimensions]
    key_period_cols = [*log.natural_keys, "period", "part"]
    group_cols = list(dict.fromkeys([*key_period_cols, *natural_cols]))
    value_cols = [
        name for name in (TIME_COLUMN, *log.natural_values) if name not in group_cols
    ]

    def aggregate_latest(input_df: DataFrame) -> DataFrame:
        return (
            input_df.groupBy(*group_cols)
            .agg(F.max(struct(*value_cols)).alias("last"))
            .select(*group_cols, "last.*")
        )

    # Each playlist or video stays in one range partition, unless it is skewed and must be split by the second key.
    first_key, second_key = _get_leading_keys(log)
    is_skewed = xxhash64(first_key).isin(skew.crowded)
    with_part_df = df.withColumn("part", when(is_skewed, col(second_key))).select(
        *group_cols, *value_cols
    )
    # Spark drops a constant "part" column from the grouping, so partitioning by it would cause a second shuffle.
    range_cols = [first_key, "part"] if skew.crowded else [first_key]
    combined_df = combine_in_ranges(
        with_part_df, [first_key, second_key], aggregate_latest, skew.hot, range_cols
    )
    entry = struct(TIME_COLUMN, *log.natural_values)
    if group_cols != key_period_cols:
        entry = when(
            entry == F.max(entry).over(Window.partitionBy(*key_period_cols)), entry
        )
    return combined_df.select(*natural_cols, entry.alias(log.name))
