"""Incrementally merge any slice of the feed into stored tables, matching a full rebuild from all rows merged so far.

A change log alone cannot handle late-arriving rows: if two days both observed A, the second was never logged, and a
late B between them must restore it. The store therefore keeps two auxiliary tables for each log:

* ``<log>_daily``: each batch's latest observation per key and day;
* ``<log>_openings``: checkpoints of each key's latest observation every few weeks, so merges avoid a full history scan.

Each batch is aggregated once. The merge then reads the batch's keys from their buckets, from its earliest week onward,
and computes the log rows to insert and delete. Inserts are appended, and only the partitions (one day of one key
bucket) with deletes are rewritten. Merging is idempotent and commutative, so batches, shards and backfills can be
replayed and applied in any order.
"""

from __future__ import annotations

import random
import threading
import time
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from datetime import date, timedelta
from itertools import chain, count, pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    max_by,
    ntile,
    struct,
    to_date,
    xxhash64,
)

from spinlog.functions.feed import has_required_fields
from spinlog.functions.periods import timestamp_ntz_literal, week_start
from spinlog.model import (
    ITEM_METADATA,
    LOGS,
    POSITIONS,
    REQUIRED_FEED_FIELDS,
    TABLES,
    TIME_COLUMN,
    ChangeLog,
    Table,
)
from spinlog.operators.bags import union_all
from spinlog.operators.changelog import (
    latest_per_key,
    latest_per_period,
    log_difference,
    log_revisions,
    split_deletes_and_inserts,
)
from spinlog.operators.dimensions import resolve_keys
from spinlog.operators.joins import possible_matches
from spinlog.plans.ingest.dimensions import extend_dimensions, build_key_maps
from spinlog.plans.ingest.logs import resolve_natural_keys
from spinlog.plans.ingest.reduction import ReducedFeed
from spinlog.session import (
    run_in_parallel,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from spinlog.sources.dataset import PLAYLIST_FEED, read_feed
from spinlog.sources.store import (
    Snapshot,
    TableStore,
    Transaction,
    WriteConflict,
    cell_of,
)

WEEKS_BETWEEN_OPENINGS = 4
# A batch that spans at most this many partitions is written directly from its tasks, without a shuffle.
FILES_PER_TASK = 32
SAMPLES_PER_RANGE = 250
NUM_SHARDS = 4
BACKFILL_WEEK = (date(2024, 2, 26), date(2024, 3, 4))

_DELIVERIES = Table(
    "deliveries", PLAYLIST_FEED.columns, time="received_at", period="week"
)

_merge_locks: dict[str, threading.Lock] = {}


def merge_feed(
    txn: Transaction, feed: DataFrame, logs: Sequence[ChangeLog] = LOGS
) -> None:
    """Merge feed rows into the given logs and their dimensions, as part of a transaction."""
    with scratch_scope(txn.spark):
        _merge_reduced(txn, ReducedFeed(feed, logs, in_key_order=True))


def merge_batch(
    store: TableStore, feed: DataFrame, logs: Sequence[ChangeLog] = LOGS, **marks: str
) -> Snapshot:
    """Merge feed rows into a store in a single commit, recording ``marks`` as commit metadata.

    Safe for concurrent jobs. Each aggregates its feed once, in parallel with the others, and a lock then serializes the
    merges within a process. On a write conflict with another process, a job backs off with jitter and retries only the
    merge of its aggregated rows. Every conflict means that another job committed, so all jobs eventually succeed.
    """
    with scratch_scope(store.spark):
        reduced_feed = ReducedFeed(feed, logs, in_key_order=True)
        for attempt in count(1):
            with _merge_locks.setdefault(store.root, threading.Lock()):
                start_time = time.monotonic()
                try:
                    with store.transaction() as txn:
                        _merge_reduced(txn, reduced_feed)
                        txn.marks.update(marks)
                    return txn
                except WriteConflict:
                    time.sleep(
                        random.uniform(0, attempt) * (time.monotonic() - start_time)
                    )


def merge_weekly_deliveries(
    store: TableStore, feed: DataFrame, logs: Sequence[ChangeLog] = LOGS
) -> dict[date, Snapshot]:
    """Merge a growing feed in weekly batches by ``received_at``, oldest first, and return the snapshot after each.

    A later run resumes from the last merged week inclusive, since that week may have received more rows.
    """
    resume_week = date.fromisoformat(
        store.snapshot().marks.get("delivery_week", date.min.isoformat())
    )
    batches = _split_into_weekly_batches(
        feed.filter(col("received_at") >= timestamp_ntz_literal(resume_week))
    )
    return {
        week: merge_batch(store, batch, logs, delivery_week=week.isoformat())
        for week, batch in batches.items()
    }


def compute_playlist_ranges(
    feed: DataFrame, num_shards: int
) -> list[tuple[str | None, str | None]]:
    """Split playlist ids into ranges with roughly equal row counts. ``None`` means unbounded.

    The boundaries are estimated from a sample, but every id, sampled or not, falls in exactly one range.
    """
    sample_df = (
        feed.filter(has_required_fields())
        .orderBy(xxhash64(*REQUIRED_FEED_FIELDS))
        .limit(SAMPLES_PER_RANGE * num_shards)
    )
    ranges = sample_df.withColumn(
        "range", ntile(num_shards).over(Window.orderBy("playlist_id"))
    ).groupBy("range")
    lower_bounds = sorted(
        min_id for _, min_id in ranges.agg(F.min("playlist_id")).collect()
    )
    return list(pairwise([None, *lower_bounds[1:], None]))


def merge_playlist_range(
    store: TableStore,
    feed: DataFrame,
    first: str | None,
    end: str | None,
    logs: Sequence[ChangeLog] = LOGS,
) -> Snapshot:
    """Merge the rows whose playlist id is in ``[first, end)``. Rows with a null id belong to the lowest range."""
    playlist_id = col("playlist_id")
    if first is not None:
        feed = feed.filter(playlist_id >= first)
    if end is not None:
        feed = feed.filter((playlist_id < end) | playlist_id.isNull())
    return merge_batch(store, feed, logs)


def backfill(
    store: TableStore,
    feed: DataFrame,
    start: date,
    end: date,
    logs: Sequence[ChangeLog] = LOGS,
) -> dict[ChangeLog, DataFrame]:
    """Merge the rows observed in ``[start, end)`` and return each log's inserted and deleted rows."""
    before = store.snapshot()
    after = merge_batch(store, feed.filter(_observed_between(start, end)), logs)
    return {
        log: resolve_natural_keys(
            stored_difference(before, after, log),
            log,
            after.read_all(log.dimensions),
            "action",
        )
        for log in logs
    }


def stored_difference(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    """Return the rows inserted and deleted between two snapshots of a table that has no duplicate rows.

    Folders shared by both snapshots are skipped. Only partitions with a removed folder are diffed, since folders added
    to any other partition can only contain inserts.
    """
    removed = before.folders_beyond(after, table)
    added = after.folders_beyond(before, table)
    rewritten_partitions = set(map(cell_of, removed))
    rewritten_df = after.scan(
        table, [folder for folder in added if cell_of(folder) in rewritten_partitions]
    )
    appended_df = after.scan(
        table,
        [folder for folder in added if cell_of(folder) not in rewritten_partitions],
    )
    return log_difference(before.scan(table, removed), rewritten_df).union(
        appended_df.withColumn("action", lit("insert"))
    )


def stored_log(tables: Snapshot, log: ChangeLog) -> DataFrame:
    """Read a log from a snapshot, with surrogate ids resolved to the feed's natural keys."""
    return resolve_natural_keys(tables.read(log), log, tables.read_all(log.dimensions))


def _split_into_weekly_batches(feed: DataFrame) -> dict[date, DataFrame]:
    """Split the feed by delivery week, oldest first, so that reading one batch scans no rows from other weeks.

    Files that contain a single week are read in place. All other rows are first staged in a table partitioned by week.
    """
    spark = feed.sparkSession
    week = week_start("received_at")
    dfs_by_week: dict[date, list[DataFrame]] = defaultdict(list)
    if (file_col := _get_source_file_column(feed)) is not None:
        spans_df = (
            feed.groupBy(file_col.alias("file"))
            .agg(F.min(week).alias("first"), F.max(week).alias("last"))
            .dropna()
        )
        single_week_files = dict(
            spans_df.filter("first = last")
            .groupBy("first")
            .agg(collect_list("file"))
            .collect()
        )
        typed_cols = [
            col(name).cast(dtype) for name, dtype in _DELIVERIES.columns.items()
        ]
        for batch_week, files in single_week_files.items():
            dfs_by_week[batch_week].append(
                feed.filter(file_col.isin(files)).select(*typed_cols)
            )
        feed = feed.filter(
            file_col.isNull() | ~file_col.isin(list(chain(*single_week_files.values())))
        )
    with TableStore(
        spark, new_scratch_path(spark, "deliveries")
    ).transaction() as staging_txn:
        for batch_week in staging_txn.append(_DELIVERIES, feed):
            dfs_by_week[batch_week].append(staging_txn.read(_DELIVERIES, [batch_week]))
    return {
        batch_week: union_all(dfs_by_week[batch_week])
        for batch_week in sorted(dfs_by_week)
    }


def _get_source_file_column(rows: DataFrame) -> Column | None:
    """Return a column with each row's source file path, or ``None`` if the rows are not from a single file source."""
    try:
        file_col = rows.metadataColumn("_metadata")["file_path"]
        rows.select(file_col)
    except AnalysisException:
        return None
    return file_col


def _merge_reduced(txn: Transaction, reduced_feed: ReducedFeed) -> None:
    extend_dimensions(
        txn,
        {
            dimension: reduced_feed.keys(dimension)
            for dimension in reduced_feed.dimensions
        },
    )
    skip_shuffle = reduced_feed.count_weeks() * txn.buckets <= FILES_PER_TASK
    run_in_parallel(
        txn.spark,
        lambda log: _LogMerge(txn, log).add(reduced_feed.lasts(log), skip_shuffle),
        reduced_feed.logs,
    )


class _LogMerge:
    """Merges observations into one change log and its daily and checkpoint tables within a transaction."""

    def __init__(self, txn: Transaction, log: ChangeLog):
        self._change, self._log = txn, log
        # Break ties on natural values, because surrogate ids depend on batch order.
        self._tie_order = list(dict.fromkeys([*log.natural_values, *log.values]))
        columns = {**dict.fromkeys(self._tie_order, "string"), **log.columns}
        self._daily = Table(
            f"{log.name}_daily", columns, TIME_COLUMN, "week", log.bucket_by
        )
        self._openings = Table(
            f"{log.name}_openings",
            {**columns, "week": "date"},
            "week",
            "week",
            log.bucket_by,
        )

    def add(self, latest_df: DataFrame, arranged: bool) -> None:
        txn = self._change
        log = self._log
        daily_table = self._daily
        existing_folders = set(txn.folders_of(daily_table))
        resolved_df = resolve_keys(
            latest_df, build_key_maps(txn.read_all(log.dimensions))
        )
        txn.append(daily_table, resolved_df, arranged=arranged)
        new_folders = [
            folder
            for folder in txn.folders_of(daily_table)
            if folder not in existing_folders
        ]
        if not new_folders:
            return
        new_df = txn.scan(daily_table, new_folders)
        weeks, buckets = map(set, zip(*map(cell_of, new_folders)))
        affected_folders = existing_folders.intersection(
            txn.folders_of(daily_table, txn.periods(daily_table, min(weeks)), buckets)
        )
        history_df = union_all(
            [
                self._states_before(min(weeks), buckets),
                txn.scan(daily_table, sorted(affected_folders)),
            ]
        )
        # False positives are harmless: a key with no new rows has the same log before and after, so yields no revisions.
        candidates_df = possible_matches(history_df, new_df, log.keys)

        revisions_df = materialize(
            log_revisions(candidates_df, new_df, log.keys, log.values, self._tie_order)
        )
        txn.exchange(log, *split_deletes_and_inserts(revisions_df, log.primary_key))
        self._add_to_openings(new_df, after=min(weeks))
        txn.consolidate(
            daily_table, lambda rows: latest_per_period(rows, log.keys, self._tie_order)
        )

    def _states_before(self, week: date, buckets: Collection[int]) -> DataFrame:
        """Return the latest checkpoint and the log rows since, which give each key's state at the start of ``week``.

        Writes a new checkpoint first if enough weeks have accumulated since the last one.
        """
        txn = self._change
        log = self._log
        checkpoints = self._openings
        base_week = max(
            (period for period in txn.periods(checkpoints) if period <= week),
            default=date.min,
        )
        weeks_since = txn.periods(self._daily, base_week, week)
        if len(weeks_since) >= WEEKS_BETWEEN_OPENINGS:
            history_df = (
                txn.read(checkpoints, [base_week])
                .drop("week")
                .unionByName(txn.read(self._daily, weeks_since))
            )
            txn.append(
                checkpoints,
                latest_per_key(history_df, log.keys, self._tie_order).withColumn(
                    "week", lit(week)
                ),
            )
            base_week = week
        log_df = txn.read(log, txn.periods(log, base_week, week), buckets)
        return union_all(
            [txn.read(checkpoints, [base_week], buckets).drop("week"), log_df]
        )

    def _add_to_openings(self, new_df: DataFrame, after: date) -> None:
        """Append late-arriving rows to later checkpoints to keep them correct. Readers take the latest row per key."""

        def deduplicate(rows: DataFrame) -> DataFrame:
            return latest_per_key(rows, [*self._log.keys, "week"], self._tie_order)

        if later_weeks := self._change.periods(
            self._openings, since=after + timedelta(days=1)
        ):
            late_df = new_df.withColumn("week", explode(lit(later_weeks))).filter(
                to_date(TIME_COLUMN) < col("week")
            )
            self._change.append(self._openings, deduplicate(late_df))
            self._change.consolidate(self._openings, deduplicate)


def _observed_between(start: date, end: date) -> Column:
    return (col("timestp") >= timestamp_ntz_literal(start)) & (
        col("timestp") < timestamp_ntz_literal(end)
    )


def _count_rows_per_folder(snapshots: Collection[Snapshot]) -> Counter[str]:
    """Count the rows in each table folder across snapshots of one store. Shared folders are read only once."""
    any_snapshot = next(iter(snapshots))

    def scan_file_paths(table: Table) -> DataFrame:
        folders = sorted(
            {folder for snapshot in snapshots for folder in snapshot.folders_of(table)}
        )
        file_col = col("_metadata.file_path") if folders else lit("")
        return any_snapshot.scan(table, folders).select(
            lit(table.name).alias("name"), file_col.alias("file")
        )

    folder_col = expr("regexp_extract(file, concat('.*/(', name, '/.+)/'))")
    return Counter(
        dict(
            union_all(map(scan_file_paths, TABLES))
            .groupBy("name", "file")
            .count()
            .groupBy(folder_col)
            .sum()
            .collect()
        )
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into eight empty tables week by week, and count each table's rows after every batch."""
    snapshots = merge_weekly_deliveries(
        TableStore(spark, new_scratch_path(spark, "tables")), read_feed(spark, data_dir)
    )
    report = Table(
        "batches", {"batch_week": "date", "table_name": "string", "row_count": "bigint"}
    )
    if not snapshots:
        return spark.createDataFrame([], report.schema)
    folder_counts = _count_rows_per_folder(snapshots.values())

    def build_report_row(week: date, table: Table) -> Column:
        row_count = sum(
            folder_counts[folder] for folder in snapshots[week].folders_of(table)
        )
        return struct(
            to_date(timestamp_ntz_literal(week)),
            lit(table.name),
            lit(row_count).cast("bigint"),
        )

    report_rows = array(
        *[build_report_row(week, table) for week in snapshots for table in TABLES]
    )
    return spark.range(0, 1, numPartitions=1).select(
        inline(report_rows).alias(*report.columns)
    )


def sharded_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge four playlist ranges in parallel into one video metadata log, and summarize each video's versions."""
    feed = read_feed(spark, data_dir)
    store = TableStore(spark, new_scratch_path(spark, "tables"))
    ranges = compute_playlist_ranges(feed, NUM_SHARDS)
    run_in_parallel(
        spark,
        lambda bounds: merge_playlist_range(store, feed, *bounds, [ITEM_METADATA]),
        set(ranges),
    )
    by_video = stored_log(store.snapshot(), ITEM_METADATA).groupBy("video_id")
    return by_video.agg(
        F.count("*").alias("versions"),
        F.min(TIME_COLUMN).alias("first_logged"),
        F.max(TIME_COLUMN).alias("last_logged"),
        max_by("primary_title", TIME_COLUMN).alias("title"),
        max_by("artist_name", TIME_COLUMN).alias("artist_name"),
    )


def backfill_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the positions log with one week excluded, backfill that week, and return the changed log rows."""
    feed = read_feed(spark, data_dir)
    store = TableStore(spark, new_scratch_path(spark, "tables"))
    merge_batch(store, feed.filter(~_observed_between(*BACKFILL_WEEK)), [POSITIONS])
    return backfill(store, feed, *BACKFILL_WEEK, [POSITIONS])[POSITIONS]
