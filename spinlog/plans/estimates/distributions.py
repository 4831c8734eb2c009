"""Approximate distribution statistics: play gain quantiles and heavy-hitter keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, datediff, percentile_approx

from spinlog.functions.periods import month_start
from spinlog.model import PLAYS
from spinlog.operators.heavy_values import find_heavy_hitters
from spinlog.plans.history.daily import compute_play_gains
from spinlog.sources.dataset import read_feed, read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
KEY_FIELDS = ("playlist_id", "channel_id", "video_id", "artist_name")


def compute_gain_quantiles(plays: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate monthly quantiles of one-day gains. Each is an observed gain within ``rank_error`` of the true rank."""
    gains = compute_play_gains(plays).filter(datediff("day", "previous_day") == 1)
    quantiles = percentile_approx(
        "gain", list(QUANTILES.values()), round(1 / rank_error)
    )
    return gains.groupBy(month_start("day").alias("month")).agg(
        count("*").alias("gains"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def approx_play_gain_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of daily play gains, for benchmarking a playlist against all others."""
    return compute_gain_quantiles(read_table(spark, data_dir, PLAYS))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find playlists, owners, videos and artists with at least 0.5% of feed rows, to guide ingest partitioning."""
    return find_heavy_hitters(
        read_feed(spark, data_dir), KEY_FIELDS, share=0.005, error=0.001
    )
