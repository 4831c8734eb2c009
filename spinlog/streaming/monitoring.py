"""Monitor the crawlers by sessionizing their feed and raising data quality alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
    to_date,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from spinlog.functions.feed import has_required_fields
from spinlog.model import Table
from spinlog.operators.changelog import log_difference, split_deletes_and_inserts
from spinlog.session import materialize
from spinlog.sources.store import TableStore, Transaction
from spinlog.streaming.replay import replay_feed
from spinlog.streaming.sink import into_store

CRAWLS = Table(
    "crawls",
    {
        "playlist_id": "string",
        "started": "timestamp_ntz",
        "ended": "timestamp_ntz",
        "observations": "bigint",
        "last_position": "int",
    },
    time="ended",
    bucket_by="playlist_id",
)
ALERTS = Table(
    "bad_data_alerts",
    {
        "window_start": "timestamp_ntz",
        "row_count": "bigint",
        "bad_rows": "bigint",
        "no_playlist": "bigint",
        "no_video": "bigint",
        "no_time": "bigint",
    },
)


def keep_crawls(
    feed: DataFrame, store: TableStore, gap_seconds: int = 60
) -> DataStreamWriter:
    """Maintain ``CRAWLS`` by sessionizing each playlist's rows. A gap of over ``gap_seconds`` starts a new session.

    A late row may extend a stored session or merge two. Each batch is compared with the stored sessions for its own
    playlists and days, and only partitions with a changed session are rewritten.
    """
    gap = timedelta(seconds=gap_seconds)
    session_days = explode(
        sequence(to_date(col("started") - gap), to_date("ended"))
    ).alias("day")

    def merge_batch(txn: Transaction, batch: DataFrame) -> None:
        incoming = materialize(merge_crawl_sessions(batch, gap))
        if partitions := txn.cells(
            CRAWLS, incoming.withColumn("ended", col("started") - gap)
        ):
            days, buckets = map(set, zip(*partitions))
            existing = txn.read(
                CRAWLS, txn.periods(CRAWLS, since=min(days)), buckets
            ).select("*", session_days)
            batch_keys = incoming.select("playlist_id", session_days).distinct()
            affected = (
                existing.join(batch_keys, batch_keys.columns, "left_semi")
                .drop("day")
                .distinct()
            )
            diff = materialize(
                log_difference(
                    affected, merge_crawl_sessions(affected.unionByName(incoming), gap)
                )
            )
            txn.exchange(
                CRAWLS, *split_deletes_and_inserts(diff, ["playlist_id", "ended"])
            )

    events = feed.filter(has_required_fields()).select(
        "playlist_id", "timestp", "timestp", lit(1), "position"
    )
    return into_store(events.toDF(*CRAWLS.columns), store, "crawls", merge_batch)


def merge_crawl_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial crawl sessions that overlap or are at most ``gap`` apart.

    Sessions that start in the same tumbling window of length ``gap`` always merge, so they are pre-aggregated before
    the shuffle. The window functions then see at most one row per tumbling window, even for a playlist that is polled
    continuously.
    """

    def aggregate_sessions(df: DataFrame, group_key: Column | str) -> DataFrame:
        aggregated = df.groupBy("playlist_id", group_key).agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("observations").alias("observations"),
            F.max("last_position").alias("last_position"),
        )
        return aggregated.select(*CRAWLS.columns)

    binned = aggregate_sessions(
        sessions, window("started", f"{gap.total_seconds()} seconds")
    )
    playlist_window = Window.partitionBy("playlist_id").orderBy("started")
    session_cutoff = (
        F.max("ended").over(playlist_window.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    session_id = count_if("follows_pause").over(
        playlist_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return aggregate_sessions(
        binned.withColumn("follows_pause", col("started") > session_cutoff).withColumn(
            "crawl", session_id
        ),
        "crawl",
    )


def keep_alerts(
    feed: DataFrame, store: TableStore, tolerated_percent: int = 2
) -> DataStreamWriter:
    """Maintain ``ALERTS``: two-hour arrival-time windows, sliding hourly, with over ``tolerated_percent`` invalid rows.

    The state is only one row of counts per hour, so windows never expire and a late row can raise or clear an alert.
    Spark opens one state store per shuffle partition, so run this job in a session with few shuffle partitions.
    """
    window_counts = feed.groupBy(window("received_at", "2 hours", "1 hour")).agg(
        count("*").alias("row_count"),
        count_if(~has_required_fields()).alias("bad_rows"),
        count_if(isnull("playlist_id")).alias("no_playlist"),
        count_if(isnull("video_id")).alias("no_video"),
        count_if(isnull("timestp")).alias("no_time"),
    )
    alerts = window_counts.filter(
        col("bad_rows") * 100 > col("row_count") * tolerated_percent
    )
    alerts_with_start = alerts.withColumn("window_start", col("window.start"))
    writer = into_store(
        alerts_with_start,
        store,
        "alerts",
        lambda txn, batch: txn.replace(ALERTS, batch),
    )
    return writer.outputMode("complete")


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct crawls by sessionizing the streamed feed, since a crawl's rows share no crawl id or timestamp."""
    return replay_feed(spark, data_dir, keep_crawls, "position").read(CRAWLS)


def stream_bad_data_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-hour windows in which over 2% of the streamed rows were missing a required field."""
    return replay_feed(spark, data_dir, keep_alerts, "received_at").read(ALERTS)
