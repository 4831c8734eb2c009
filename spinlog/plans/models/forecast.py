"""Forecast each playlist's total plays from its recent growth rate and the weekly seasonality across all playlists.

Totals can plateau, spike, decrease or be reported as zero, so estimates use medians for robustness to outliers.
"""

from __future__ import annotations

from datetime import date, timedelta
from itertools import accumulate
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    median,
    min_by,
    percentile_approx,
    pmod,
    sequence,
    to_date,
    unix_date,
    when,
)

from spinlog.functions.periods import timestamp_ntz_literal
from spinlog.model import PLAYS, TIME_COLUMN
from spinlog.operators.ranking import top_n_per_group
from spinlog.plans.history.daily import compute_play_gains
from spinlog.session import materialize
from spinlog.sources.dataset import read_table

LAST_KNOWN_DAY = date(2024, 2, 11)
RATE_WINDOW_STEPS = 7
LEVEL_WINDOW_STEPS = 3


def forecast_plays(plays_df: DataFrame, last_day: date, horizon: int = 7) -> DataFrame:
    """Return each playlist's ``forecast`` total for the ``horizon`` days after ``last_day``. Later input rows are ignored."""
    playlist_window = Window.partitionBy("playlist_id").orderBy("day")
    history_df = compute_play_gains(
        plays_df.filter(
            col(TIME_COLUMN) < timestamp_ntz_literal(last_day + timedelta(days=1))
        )
    )
    gains_df = materialize(
        history_df.withColumn(
            "usual_gain",
            avg(_daily(col("gain"))).over(playlist_window.rowsBetween(-3, 3)),
        )
    )
    weekday_weights, default_growth_rate = _estimate_global_priors(gains_df)

    def to_weighted_days(date_column: str) -> Column:
        """Return the days since the epoch, with each day scaled by its weekday weight."""
        weekday = pmod(unix_date(date_column), lit(7))
        return (
            unix_date(date_column)
            - weekday
            + get(lit(list(accumulate(weekday_weights))), weekday)
        )

    rate = when(
        col("gain") >= 0,
        col("gain") / (to_weighted_days("day") - to_weighted_days("previous_day")),
    )
    recent_df = top_n_per_group(
        gains_df, ["playlist_id"], [desc("day")], RATE_WINDOW_STEPS
    )
    median_rate = median(rate).over(Window.partitionBy("playlist_id"))
    rates_df = recent_df.withColumn(
        "pace", coalesce(median_rate, F.abs("plays") * default_growth_rate)
    )

    forecast_start = to_date(timestamp_ntz_literal(last_day + timedelta(days=1)))
    horizon_df = rates_df.filter(col("rank") <= LEVEL_WINDOW_STEPS).withColumn(
        "target",
        explode(sequence(forecast_start, date_add(forecast_start, horizon - 1))),
    )
    projected_plays = col("plays") + col("pace") * (
        to_weighted_days("target") - to_weighted_days("day")
    )
    # A jump persists in a cumulative total, while a dip is usually a bad reading, so floor the latest projection at the median.
    forecast = greatest(
        min_by(projected_plays, "rank"), median(projected_plays), lit(0.0)
    )
    return horizon_df.groupBy("playlist_id", col("target").alias("day")).agg(
        min_by("plays", "rank").alias("last_plays"), forecast.alias("forecast")
    )


def _daily(amount: Column) -> Column:
    return amount / datediff("day", "previous_day")


def _estimate_global_priors(gains_df: DataFrame) -> tuple[list[float], float]:
    """Estimate seven weekday weights with mean 1, and the default daily growth rate for playlists observed only once."""
    positive_gains_df = gains_df.filter(
        (datediff("day", "previous_day") == 1)
        & (least("gain", "usual_gain", "plays") > 0)
    )
    weekday_stats_df = positive_gains_df.groupBy(
        pmod(unix_date("day"), lit(7)).alias("weekday")
    ).agg(
        percentile_approx(col("gain") / col("usual_gain"), 0.5).alias("weight"),
        percentile_approx(col("gain") / col("plays"), 0.5).alias("growth"),
    )
    stats_by_weekday = {row.weekday: row for row in weekday_stats_df.collect()}
    weights = [
        stats_by_weekday[weekday].weight if weekday in stats_by_weekday else 1.0
        for weekday in range(7)
    ]
    return [weight / fmean(weights) for weight in weights], fmean(
        [row.growth for row in stats_by_weekday.values()] or [0.0]
    )


def forecast_playlist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each playlist's total plays for the last stored week, using only earlier data."""
    return forecast_plays(read_table(spark, data_dir, PLAYS), LAST_KNOWN_DAY)
