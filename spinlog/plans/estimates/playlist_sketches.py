"""Approximate distinct playlists per artist over any date range, using one HyperLogLog sketch per artist and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    xxhash64,
)

from spinlog.functions.periods import week_start
from spinlog.model import Table
from spinlog.plans.lineups import get_valid_observations
from spinlog.session import new_scratch_path
from spinlog.sources.dataset import read_feed
from spinlog.sources.store import TableStore

ARTIST_SKETCHES = Table(
    "artist_playlist_sketches",
    {"artist_name": "string", "day": "date", "sketch": "binary"},
    time="day",
    period="week",
)

# 2^14 buckets: at most 16 KiB per sketch, with a standard error of 0.8%. Small counts use less space and are exact.
SKETCH_PRECISION = 14


def merge_sketches(store: TableStore, feed: DataFrame) -> None:
    """Merge a feed into the stored sketches. Idempotent: merging the same rows again has no effect."""
    by_artist_day = (
        get_valid_observations(feed)
        .filter(isnotnull("artist_name"))
        .groupBy("artist_name", "day")
    )
    # Hash the ids first because hll_sketch_agg ignores empty strings.
    new_sketches = by_artist_day.agg(
        hll_sketch_agg(xxhash64("playlist_id"), SKETCH_PRECISION).alias("sketch")
    )
    with store.transaction() as txn:
        txn.append(ARTIST_SKETCHES, new_sketches)
        txn.consolidate(ARTIST_SKETCHES, _union_daily_sketches, max_folders=1)


def estimate_weekly_playlists(sketches: DataFrame) -> DataFrame:
    """Estimate each artist's weekly and cumulative distinct playlist counts for every week in which it appears."""
    weekly_sketches = sketches.groupBy(
        "artist_name", week_start("day").alias("week")
    ).agg(hll_union_agg("sketch").alias("sketch"))
    cumulative_window = (
        Window.partitionBy("artist_name")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return weekly_sketches.select(
        "artist_name",
        "week",
        hll_sketch_estimate("sketch").alias("week_playlists"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "playlists_to_date"
        ),
    )


def _union_daily_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("artist_name", "day").agg(
        hll_union_agg("sketch").alias("sketch")
    )


def approx_artist_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's weekly and cumulative distinct playlist counts using only stored daily sketches."""
    store = TableStore(spark, new_scratch_path(spark, "sketches"))
    merge_sketches(store, read_feed(spark, data_dir))
    return estimate_weekly_playlists(store.read(ARTIST_SKETCHES))
