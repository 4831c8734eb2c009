"""Playlist membership history: when videos were added and dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from spinlog.operators.joins import lookup
from spinlog.plans.lineups import get_crawled_days, daily_lineups
from spinlog.sources.dataset import read_feed


def find_adds_and_drops(feed: DataFrame) -> DataFrame:
    """Return an add or drop event for each video present on only one of a playlist's two consecutive crawled days."""
    add_event = when(
        col("arrives") & isnotnull("previous_day"),
        struct("day", lit("add"), "previous_day"),
    )
    drop_struct = struct(
        col("next_day").alias("day"), lit("drop"), col("day").alias("previous_day")
    )
    drop_event = when(col("leaves") & isnotnull("next_day"), drop_struct)
    events = inline(array_compact(array(add_event, drop_event))).alias(
        "day", "change", "previous_day"
    )
    changes = _flag_stint_boundaries(feed).select(
        "playlist_id", "video_id", "position", events
    )
    return changes.select(
        "playlist_id", "day", "video_id", "change", "previous_day", "position"
    )


def compute_stints(feed: DataFrame) -> DataFrame:
    """Return one row per stint, a continuous period during which a video is in a playlist.

    Days on which the playlist was not crawled do not end a stint.
    """
    cumulative_window = _playlist_video_window().rowsBetween(
        Window.unboundedPreceding, 0
    )
    numbered = _flag_stint_boundaries(feed).withColumn(
        "stint_no", count_if("arrives").over(cumulative_window).cast("int")
    )
    return numbered.groupBy("playlist_id", "video_id", "stint_no").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").alias("days_seen"),
        F.min("position").alias("best_position"),
        bool_or(isnull("next_day")).alias("ongoing"),
    )


def _flag_stint_boundaries(feed: DataFrame) -> DataFrame:
    """Return daily lineups with flags for the start (``arrives``) and end (``leaves``) of each stint.

    A flag is set if the playlist's previous or next crawled day, respectively, lacks the video or does not exist.
    """
    lineups = lookup(
        daily_lineups(feed), get_crawled_days(feed), ["playlist_id", "day"]
    )
    in_previous_crawl = lag("day").over(_playlist_video_window()) == col("previous_day")
    in_next_crawl = lead("day").over(_playlist_video_window()) == col("next_day")
    return lineups.withColumns(
        {
            "arrives": ~in_previous_crawl.eqNullSafe(True),
            "leaves": ~in_next_crawl.eqNullSafe(True),
        }
    )


def _playlist_video_window() -> WindowSpec:
    return Window.partitionBy("playlist_id", "video_id").orderBy("day")


def playlist_adds_and_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos added to or dropped from each playlist between consecutive crawled days."""
    return find_adds_and_drops(read_feed(spark, data_dir))


def playlist_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous period a video spent in a playlist, with its length and best position."""
    return compute_stints(read_feed(spark, data_dir))
