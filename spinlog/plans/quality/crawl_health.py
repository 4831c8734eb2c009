"""Feed health checks for detecting crawler failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    trim,
    when,
)

from spinlog.model import FEED
from spinlog.operators.bags import count_copies, union_all
from spinlog.plans.lineups import get_crawled_days, get_valid_observations
from spinlog.sources.dataset import read_feed

# Positions per bitmap word, kept low enough that arithmetic on a word cannot overflow 64 bits.
BITMAP_WORD_BITS = 60


def build_calendar(feed: DataFrame) -> DataFrame:
    """Return observation statistics for every day in the feed's date range."""
    by_day = get_valid_observations(feed).groupBy("day")
    daily_stats = by_day.agg(
        count("*").alias("observations"),
        count_distinct("playlist_id").alias("playlists"),
        count_distinct("video_id").alias("videos"),
        F.min("timestp").alias("first_seen"),
        F.max("timestp").alias("last_seen"),
    )
    # Expand each observed day to cover the empty days after it. The unpartitioned window has only one row per day.
    fill_until = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    date_spine = daily_stats.withColumn("until", fill_until).withColumn(
        "listed", explode(sequence("day", "until"))
    )
    metrics = [
        when(col("listed") == col("day"), col(name)).alias(name)
        for name in daily_stats.columns[1:]
    ]
    return date_spine.select(col("listed").alias("day"), *metrics).fillna(0)


def profile_fields(feed: DataFrame) -> DataFrame:
    """Count null, blank and distinct values per feed field and arrival date, using one pass per data type."""

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    def profile_fields_of_type(data_type: str) -> DataFrame:
        fields = [name for name in FEED.columns if FEED.columns[name] == data_type]
        value_counts = count_copies(
            feed.unpivot(to_date("received_at").alias("day"), fields, "field", "value")
        )
        return value_counts.groupBy("day", "field").agg(
            F.sum("copies").alias("row_count"),
            count_rows_where(isnull("value")).alias("null_count"),
            count_rows_where(
                trim("value") == "" if data_type == "string" else lit(False)
            ).alias("blank_count"),
            count("value").alias("distinct_count"),
        )

    return union_all(map(profile_fields_of_type, dict.fromkeys(FEED.columns.values())))


def find_incomplete_crawls(feed: DataFrame) -> DataFrame:
    """Find the days on which a playlist had fewer observed positions than its last declared length that day.

    Positions are packed into bitmap words before the shuffle, so each crawl typically shuffles only one or two rows.
    """
    offset = col("position") - 1
    by_word = get_valid_observations(feed).groupBy(
        "playlist_id",
        "day",
        (offset - offset % BITMAP_WORD_BITS).cast("bigint").alias("base"),
    )
    bitmap_words = by_word.agg(
        bit_or(_power_of_two(offset % BITMAP_WORD_BITS)).alias("bits"),
        F.max(struct("timestp", "num_videos")).alias("last"),
    )
    crawl_window = Window.partitionBy("playlist_id", "day")
    declared_count = F.max("last").over(crawl_window)["num_videos"]
    bitmap_words = bitmap_words.withColumns(
        {
            "declared": declared_count,
            "next_base": lead("base").over(crawl_window.orderBy("base")),
        }
    )

    # Bit i of a word represents position base + i + 1. A word's run of set bits from bit 0 ends at ``run_end``, and
    # positions are contiguous as long as each run ends exactly where the next word begins.
    bits, base = col("bits"), col("base")
    expected_bit_count = least(
        greatest(col("declared") - base, lit(0)), lit(BITMAP_WORD_BITS)
    )
    run_end = base + bit_count(bits.bitwiseAND(bitwise_not(bits + 1)))
    first_gap = F.min(when(~run_end.eqNullSafe(col("next_base")), run_end + 1))
    crawls = bitmap_words.groupBy("playlist_id", "day", "declared").agg(
        coalesce(
            F.sum(bit_count(bits.bitwiseAND(_power_of_two(expected_bit_count) - 1))),
            lit(0),
        ).alias("observed"),
        when(F.min(base) == 0, first_gap)
        .otherwise(1)
        .cast("int")
        .alias("first_missing"),
    )
    return crawls.filter(col("declared") > col("observed"))


def find_crawl_gaps(feed: DataFrame) -> DataFrame:
    """Find the date ranges in which a playlist was not observed, between its first crawl and the end of the feed."""
    crawled_days = get_crawled_days(feed)
    feed_end = crawled_days.filter(isnull("next_day")).agg(F.max("day")).scalar()
    gaps = crawled_days.select(
        "playlist_id",
        date_add("day", 1).alias("gap_start"),
        coalesce(date_sub("next_day", 1), feed_end).alias("gap_end"),
        isnull("next_day").alias("ongoing"),
    )
    gaps_with_length = gaps.withColumn("days", datediff("gap_end", "gap_start") + 1)
    return gaps_with_length.filter(col("days") > 0).select(
        "playlist_id", "gap_start", "gap_end", "days", "ongoing"
    )


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), exponent.cast("int"))


def feed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily observation statistics for the feed's date range, including days with no data."""
    return build_calendar(read_feed(spark, data_dir))


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values per feed field and arrival date."""
    return profile_fields(read_feed(spark, data_dir))


def incomplete_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the playlists and days that need a recrawl because positions are missing."""
    return find_incomplete_crawls(read_feed(spark, data_dir))


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a playlist was not observed, which a change log cannot distinguish from unchanged days."""
    return find_crawl_gaps(read_feed(spark, data_dir))
