"""Song charts, ranked by the number of playlists that contain each video."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    date_sub,
    desc,
    isnotnull,
    row_number,
    struct,
    to_date,
    when,
)

from spinlog.functions.periods import week_start
from spinlog.model import ARTISTS, ITEM_METADATA, POSITIONS
from spinlog.operators.bags import count_copies
from spinlog.operators.changelog import latest_per_key
from spinlog.operators.ranking import top_n, top_n_per_group
from spinlog.plans.history.states import get_current_credits, get_latest_state
from spinlog.plans.lineups import get_current_lineups, get_valid_observations
from spinlog.session import materialize
from spinlog.sources.dataset import read_feed, read_table


def get_chart_sort_order(id_col: str = "video_id") -> list[Column]:
    """Return the chart sort order: playlist count descending, then best position, then id."""
    return [desc("playlists"), asc_nulls_last("best_position"), asc(id_col)]


def aggregate_placements(placements: DataFrame, *keys: str) -> DataFrame:
    """Compute the ``playlists`` count and ``best_position`` per key. Expects one row per playlist and key."""
    best_position = F.min(when(col("position") > 0, col("position")))
    return placements.groupBy(*keys).agg(
        count("*").alias("playlists"), best_position.alias("best_position")
    )


def build_overall_chart(
    positions: DataFrame, item_metadata: DataFrame, artists: DataFrame, size: int = 100
) -> DataFrame:
    """Return the top videos by playlist count in the latest logged state, with their current title and artist."""
    chart = top_n(
        aggregate_placements(get_latest_state(positions, POSITIONS), "media_item_id"),
        get_chart_sort_order("media_item_id"),
        size,
    )
    chart_metadata = item_metadata.join(
        broadcast(chart), "media_item_id", "left_semi"
    )  # The broadcast has at most ``size`` rows.
    return chart.join(
        get_current_credits(chart_metadata, artists), "media_item_id", "left"
    ).select(
        "rank",
        "media_item_id",
        "playlists",
        "best_position",
        "primary_title",
        "artist_name",
    )


def build_artist_charts(feed: DataFrame, size: int = 5) -> DataFrame:
    """Return each artist's top videos by number of current lineups. A video is attributed to its latest credit."""
    latest_credits = latest_per_key(
        get_valid_observations(feed),
        ["video_id"],
        ["artist_name", "title"],
        time="timestp",
    )
    videos = aggregate_placements(get_current_lineups(feed), "video_id").join(
        latest_credits.filter(isnotnull("artist_name")), "video_id"
    )
    ranked = top_n_per_group(videos, ["artist_name"], get_chart_sort_order(), size)
    return ranked.select(
        "artist_name", "rank", "video_id", "title", "playlists", "best_position"
    )


def summarize_chart_runs(feed: DataFrame) -> DataFrame:
    """Summarize each video's first and last day, playlist count, top-ten days and earliest peak across all playlists."""
    top_ten_day = when(col("position") <= 10, col("day")).alias("top_ten_day")
    by_placement = get_valid_observations(feed).groupBy(
        "video_id", "playlist_id", "position", top_ten_day
    )
    time_ranges = by_placement.agg(
        F.min("timestp").alias("since"), F.max("timestp").alias("until")
    )
    peak = F.min(
        when(isnotnull("position"), struct("position", "since", "playlist_id"))
    )
    return time_ranges.groupBy("video_id").agg(
        to_date(F.min("since")).alias("first_day"),
        to_date(F.max("until")).alias("last_day"),
        count_distinct("playlist_id").alias("playlists"),
        F.size(collect_set("top_ten_day")).cast("bigint").alias("top_ten_days"),
        peak["position"].alias("peak_position"),
        peak["since"].alias("peak_time"),
        peak["playlist_id"].alias("peak_playlist"),
    )


def count_weekly_playlists(feed: DataFrame) -> DataFrame:
    """Count the distinct ``playlists`` that contained each video in each week."""
    placements = (
        get_valid_observations(feed)
        .select(week_start("timestp").alias("week"), "video_id", "playlist_id")
        .distinct()
    )
    return count_copies(placements.drop("playlist_id"), "playlists")


def build_weekly_charts(feed: DataFrame, size: int = 100) -> DataFrame:
    """Return each week's top videos with their previous week's rank, even if that rank was outside the chart.

    To avoid fully sorting each week, the previous rank is computed as one plus the number of videos ranked higher:
    those in more playlists, counted from a histogram, and those with the same playlist count and a smaller id.
    """
    weekly_counts = materialize(count_weekly_playlists(feed))
    chart = top_n_per_group(
        weekly_counts, ["week"], [desc("playlists"), "video_id"], size
    )

    # Both broadcasts have at most ``size`` rows per calendar week.
    previous_week_keys = broadcast(
        chart.select(date_sub("week", 7).alias("week"), "video_id")
    )
    previous_counts = broadcast(
        weekly_counts.join(previous_week_keys, ["week", "video_id"]).withColumnRenamed(
            "video_id", "charted"
        )
    )
    histogram_keys = ["week", "playlists"]
    tie_ranks = (
        weekly_counts.join(previous_counts, histogram_keys)
        .filter(col("video_id") <= col("charted"))
        .groupBy(*histogram_keys, "charted")
        .count()
    )
    cumulative_window = Window.partitionBy("week").orderBy(desc("playlists"))
    histogram = count_copies(weekly_counts.select(*histogram_keys)).withColumn(
        "ahead", F.sum("copies").over(cumulative_window) - col("copies")
    )
    previous_ranks = tie_ranks.join(histogram, histogram_keys).select(
        date_add("week", 7).alias("week"),
        col("charted").alias("video_id"),
        (col("ahead") + col("count")).cast("int").alias("previous_rank"),
    )
    return chart.join(previous_ranks, ["week", "video_id"], "left").select(
        "week",
        "rank",
        "video_id",
        "playlists",
        "previous_rank",
        (col("previous_rank") - col("rank")).alias("movement"),
        row_number()
        .over(Window.partitionBy("video_id").orderBy("week"))
        .alias("weeks_on_chart"),
    )


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 videos by number of playlists in which they have a known position, from the stored logs."""
    return build_overall_chart(
        *[
            read_table(spark, data_dir, table)
            for table in (POSITIONS, ITEM_METADATA, ARTISTS)
        ]
    )


def top_songs_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top five videos by current playlist count."""
    return build_artist_charts(read_feed(spark, data_dir))


def song_chart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each video's chart run across all playlists: debut, playlist count, peak and days in a top ten."""
    return summarize_chart_runs(read_feed(spark, data_dir))


def weekly_chart_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 100 videos, with week-over-week rank changes and new entries."""
    return build_weekly_charts(read_feed(spark, data_dir))
