"""Growth metrics and anomaly detection for cumulative playlist play counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    get,
    grouping,
    isnotnull,
    lag,
    lit,
    sort_array,
    struct,
    try_divide,
    try_multiply,
    when,
)

from spinlog.functions.periods import timestamp_ntz_literal, month_start
from spinlog.model import PLAYLIST_METADATA, PLAYS, TIME_COLUMN
from spinlog.operators.ranking import top_n
from spinlog.plans.history.daily import compute_play_gains, build_daily_playlist_state
from spinlog.sources.dataset import read_table

TRENDING_DAY = date(2024, 2, 18)


def rank_fastest_growing(
    plays: DataFrame, end_date: date, min_previous_gain: int = 100, size: int = 100
) -> DataFrame:
    """Rank playlists by the ratio of plays gained in the week ending on ``end_date`` to the previous week's gain."""

    def is_before_cutoff(weeks_ago: int) -> Column:
        return col(TIME_COLUMN) < timestamp_ntz_literal(
            end_date + timedelta(days=1, weeks=-weeks_ago)
        )

    plays_now, plays_1w_ago, plays_2w_ago = (
        F.max(when(is_before_cutoff(weeks_ago), struct(TIME_COLUMN, "plays")))["plays"]
        for weeks_ago in range(3)
    )
    by_playlist = plays.filter(isnotnull("plays") & is_before_cutoff(0)).groupBy(
        "playlist_id"
    )
    gains = by_playlist.agg(
        (plays_now - plays_1w_ago).alias("gain"),
        (plays_1w_ago - plays_2w_ago).alias("previous_gain"),
    )
    eligible = gains.filter(col("previous_gain") >= min_previous_gain)
    with_growth = eligible.withColumn("growth", try_divide("gain", "previous_gain"))
    return top_n(with_growth, [desc("growth"), "playlist_id"], size).select(
        "rank", *with_growth.columns
    )


def aggregate_gains_by_owner(plays: DataFrame, metadata: DataFrame) -> DataFrame:
    """Attribute gains to each day's owner and roll up by owner and month, by owner and overall, labeled by ``level``."""
    daily_state = build_daily_playlist_state(
        metadata, plays.filter(isnotnull("plays")), described_by=["user_id"]
    )
    gain = col("plays") - lag("plays").over(
        Window.partitionBy("playlist_id").orderBy("day")
    )
    daily_gains = (
        daily_state.filter(col("logged_in") != "metadata")
        .withColumn("gain", gain)
        .filter(isnotnull("gain"))
    )
    monthly_gains = daily_gains.groupBy(
        "playlist_id", "user_id", month_start("day").alias("month")
    ).agg(F.sum("gain").alias("gain"))
    level = (
        when(grouping("user_id") == 1, "total")
        .when(grouping("month") == 1, "owner")
        .otherwise("owner_month")
    )
    totals = monthly_gains.rollup("user_id", "month").agg(
        level.alias("level"),
        F.sum("gain").alias("plays_gained"),
        count_distinct("playlist_id").alias("playlists"),
    )
    return totals.select("level", "user_id", "month", "plays_gained", "playlists")


def detect_play_anomalies(
    plays: DataFrame, lookback_rows: int = 15, spike_factor: int = 10
) -> DataFrame:
    """Return days on which total plays fell, or grew at more than ``spike_factor`` times the trailing median rate."""
    daily_rate = expr("gain div datediff(day, previous_day)")
    gains = (
        compute_play_gains(plays)
        .filter(isnotnull("gain"))
        .withColumn("rate", daily_rate)
    )
    lookback_window = (
        Window.partitionBy("playlist_id").orderBy("day").rowsBetween(-lookback_rows, -1)
    )
    median_rate = when(
        F.size("rates") == lookback_rows, get(sort_array("rates"), lookback_rows // 2)
    )
    with_baseline = gains.withColumn(
        "rates", collect_list("rate").over(lookback_window)
    ).withColumn("usual_rate", median_rate)
    is_spike = (col("usual_rate") > 0) & (
        col("rate") > try_multiply("usual_rate", lit(spike_factor))
    )
    anomaly_type = when(col("gain") < 0, "fall").when(is_spike, "spike")
    return with_baseline.select(
        "playlist_id", "day", anomaly_type.alias("kind"), "gain", "rate", "usual_rate"
    ).dropna(subset=["kind"])


def trending_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 playlists by week-over-week growth in plays for the last stored week."""
    return rank_fastest_growing(read_table(spark, data_dir, PLAYS), TRENDING_DAY)


def owner_monthly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly play gains attributed to each playlist's owner at the time, with rollup totals."""
    return aggregate_gains_by_owner(
        read_table(spark, data_dir, PLAYS),
        read_table(spark, data_dir, PLAYLIST_METADATA),
    )


def plays_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a playlist's total plays fell or spiked far above its baseline growth rate."""
    return detect_play_anomalies(read_table(spark, data_dir, PLAYS))
