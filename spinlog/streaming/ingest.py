"""Streaming ingestion: build change logs from observations or crawl files, and deduplicate the feed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, to_date, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from spinlog.functions.feed import is_late, has_required_fields
from spinlog.model import FEED, LOGS, PLAYLIST_METADATA, POSITIONS, ChangeLog, Table
from spinlog.operators.joins import possible_matches
from spinlog.operators.ranges import combine_in_ranges
from spinlog.plans.ingest.incremental import merge_feed, stored_log
from spinlog.session import materialize
from spinlog.sources.crawl_files import (
    DEAD_LETTERS,
    dead_letters,
    parse_crawl_files,
    select_valid_records,
)
from spinlog.sources.dataset import FEED_FILES, PLAYLIST_FEED
from spinlog.sources.store import Snapshot, TableStore, Transaction
from spinlog.streaming.replay import replay
from spinlog.streaming.sink import get_batch_days, into_store

LATE_ROWS = Table("late_rows", PLAYLIST_FEED.columns)
UNIQUE_OBSERVATIONS = Table("unique_observations", FEED.columns, time="timestp")


def keep_logs(
    feed: DataFrame,
    store: TableStore,
    logs: Sequence[ChangeLog] = LOGS,
    allowed_hours: int = 48,
) -> DataStreamWriter:
    """Maintain change logs and their dimensions. Rows received more than ``allowed_hours`` late go to ``LATE_ROWS``.

    A day becomes final ``allowed_hours`` after it ends; until then its log rows are visible but may be revised.
    Lateness is based on each row's own ``received_at``, so the result does not depend on micro-batch boundaries.
    """

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        is_too_late = is_late(allowed_hours).eqNullSafe(True)
        txn.append(LATE_ROWS, batch.filter(is_too_late))
        txn.consolidate(LATE_ROWS)
        merge_feed(txn, batch.filter(~is_too_late), logs)

    return into_store(feed.filter(has_required_fields()), store, "logs", merge_batch)


def keep_logs_from_files(
    files: DataFrame, store: TableStore, logs: Sequence[ChangeLog] = LOGS
) -> DataStreamWriter:
    """Parse streamed crawl files, route invalid records to ``DEAD_LETTERS`` and merge the rest, however late."""

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        records = materialize(batch)
        txn.append(DEAD_LETTERS, dead_letters(records))
        txn.consolidate(DEAD_LETTERS)
        merge_feed(txn, select_valid_records(records), logs)

    return into_store(parse_crawl_files(files), store, "crawl_files", merge_batch)


def keep_unique_observations(feed: DataFrame, store: TableStore) -> DataStreamWriter:
    """Deduplicate the feed into ``UNIQUE_OBSERVATIONS``, with no time limit between redeliveries.

    Each observation is appended on first arrival. Duplicates share a timestamp, so stored rows are read only for the
    days that a batch overlaps, and only candidate duplicates are compared with the batch.
    """

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        candidates = _find_duplicate_candidates(txn, batch)
        txn.append(
            UNIQUE_OBSERVATIONS, _deduplicate_batch(batch, candidates), arranged=True
        )
        txn.consolidate(UNIQUE_OBSERVATIONS)

    return into_store(
        feed.filter(has_required_fields()).select(*FEED.columns),
        store,
        "unique_observations",
        merge_batch,
    )


def _find_duplicate_candidates(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """Return all stored observations that the batch duplicates, plus a few false positives. Scans the batch once."""
    days = snapshot.periods(UNIQUE_OBSERVATIONS)
    if not days:
        return snapshot.read(UNIQUE_OBSERVATIONS)
    max_ts = (
        snapshot.read(UNIQUE_OBSERVATIONS, days[-1:]).agg(F.max("timestp")).scalar()
    )
    day = to_date("timestp")
    digest = xxhash64(*batch.columns).alias("digest")
    overlap = materialize(
        batch.filter(day.isin(days) & (col("timestp") <= max_ts)).select(
            day.alias("day"), digest
        )
    )
    existing = snapshot.read(UNIQUE_OBSERVATIONS, get_batch_days(overlap, "day"))
    return materialize(
        possible_matches(existing.select("*", digest), overlap, ["digest"]).drop(
            "digest"
        )
    )


def _deduplicate_batch(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of a batch that are not in ``existing``, range-partitioned by time."""

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*batch.columns).agg(every("is_new").alias("is_new"))

    flagged = batch.withColumn("is_new", lit(True)).unionByName(
        existing.withColumn("is_new", lit(False))
    )
    deduplicated = combine_in_ranges(
        flagged, ["timestp", "playlist_id", "video_id"], merge_duplicates
    )
    return deduplicated.filter("is_new").drop("is_new")


def stream_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions log built from the streamed feed, excluding rows that arrived over two days late."""
    return stored_log(
        replay(spark, data_dir, PLAYLIST_FEED, partial(keep_logs, logs=[POSITIONS])),
        POSITIONS,
    )


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist metadata log built from the streamed crawl files."""
    snapshot = replay(
        spark,
        data_dir,
        FEED_FILES,
        partial(keep_logs_from_files, logs=[PLAYLIST_METADATA]),
    )
    return stored_log(snapshot, PLAYLIST_METADATA)


def stream_dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed feed with duplicate observations removed."""
    return replay(spark, data_dir, PLAYLIST_FEED, keep_unique_observations).read(
        UNIQUE_OBSERVATIONS
    )
