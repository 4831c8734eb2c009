"""Data skew tests: a key holding a third of the rows gives correct results and is spread across tasks."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from spinlog.model import ITEM_METADATA, POSITIONS
from spinlog.operators.bags import count_copies, subtract_counts, expand_copies
from spinlog.operators.changelog import latest_per_period
from spinlog.operators.joins import lookup, possible_matches, tiled_join
from spinlog.operators.ranges import combine_in_ranges
from spinlog.operators.ranking import with_row_number, top_n_per_group
from spinlog.plans.ingest import reduction
from spinlog.plans.ingest.observations import filter_loggable_rows
from spinlog.queries import get_named_queries
from tests.support import at, to_multiset, create_feed_df, create_df, make_feed_row


def create_skewed_df(spark, num_rows):
    """Create a DataFrame in which a third of the rows have key 0 and a few have a null key."""
    key = when(col("id") < num_rows / 3, 0).when(col("id") < num_rows - 5, col("id"))
    return spark.range(0, num_rows, 1, 8).withColumn("key", key)


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(cluster_like, how):
    df = create_skewed_df(cluster_like, 300)
    lookup_df = cluster_like.range(0, 300, 2).selectExpr("id as key", "-id as found")
    assert to_multiset(
        lookup(df, lookup_df, ["key"], how, hot=col("key") == 0)
    ) == to_multiset(df.join(lookup_df, "key", how))


def test_salting_spreads_hot_key_across_partitions(cluster_like):
    df = create_skewed_df(cluster_like, 30_000)
    lookup_df = cluster_like.range(30_000).toDF("key")
    assert largest_partition_fraction(df.join(lookup_df, "key")) > 0.33
    assert (
        largest_partition_fraction(lookup(df, lookup_df, ["key"], hot=col("key") == 0))
        < 0.17
    )


def test_aqe_skew_join_applies_to_lookup_between_aggregations(cluster_like, capsys):
    cluster_like.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    cluster_like.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    cluster_like.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    cluster_like.conf.set("spark.sql.shuffle.partitions", "64")
    df = create_skewed_df(cluster_like, 100_000)
    totals_df = (
        lookup(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.sum(col("id") / col("count")))
    )
    totals_df.collect()
    assert "skew=true" in get_query_plan(totals_df, capsys)


def test_tiled_join_matches_plain_join_and_balances_partitions(cluster_like):
    left_df = create_skewed_df(cluster_like, 450)
    right_df = create_skewed_df(cluster_like, 300).toDF("other", "key")
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=10)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    assert largest_partition_fraction(joined_df) < 0.25


def test_possible_matches_has_no_false_negatives_when_filter_is_saturated(cluster_like):
    df = create_skewed_df(cluster_like, 3000)
    target_df = df.filter("key % 10 = 0 or key is null")
    assert to_multiset(possible_matches(df, target_df, ["key"])) == to_multiset(
        target_df
    )
    assert (
        to_multiset(target_df)
        < to_multiset(possible_matches(df, target_df, ["key"], words=4))
        <= to_multiset(df)
    )


def test_combine_in_ranges_pre_aggregates_hot_key_before_shuffle(cluster_like):
    df = create_skewed_df(cluster_like, 30_000)
    captured_inputs = []

    def sum_by_key(input_df):
        captured_inputs.append(input_df)
        return input_df.groupBy("key").agg(F.sum("id").alias("id"))

    combined_df = combine_in_ranges(df, ["key"], sum_by_key)
    assert largest_partition_fraction(captured_inputs[-1]) < 0.2
    assert to_multiset(combined_df) == to_multiset(sum_by_key(df))


def test_feed_reduction_balances_hot_playlists_hot_videos_and_duplicates(
    cluster_like, monkeypatch
):
    hot_playlist_rows = [
        make_feed_row(at(1), playlist_id="long", video_id=str(n)) for n in range(3000)
    ]
    hot_video_rows = [
        make_feed_row(
            at(1 + n % 28, month=1 + n % 11), playlist_id=str(n), video_id="hit"
        )
        for n in range(3000)
    ]
    duplicate_rows = [
        make_feed_row(at(2)),
        make_feed_row(None, playlist_id=None, video_id=None),
    ] * 3000
    feed_df = create_feed_df(
        cluster_like, [*hot_playlist_rows, *hot_video_rows, *duplicate_rows]
    )
    partition_fractions = []

    def spy_combine_in_ranges(df, keys, combine, *args, **kwargs):
        captured_inputs = []
        combined_df = combine_in_ranges(
            df,
            keys,
            lambda input_df: captured_inputs.append(input_df) or combine(input_df),
            *args,
            **kwargs,
        )
        partition_fractions.append(largest_partition_fraction(captured_inputs[-1]))
        return combined_df

    monkeypatch.setattr(reduction, "combine_in_ranges", spy_combine_in_ranges)
    reduced_feed = reduction.ReducedFeed(
        feed_df, [POSITIONS, ITEM_METADATA], in_key_order=True
    )
    assert len(partition_fractions) == 2 and max(partition_fractions) < 0.2
    for log in reduced_feed.logs:
        assert to_multiset(reduced_feed.lasts(log)) == to_multiset(
            latest_per_period(
                filter_loggable_rows(feed_df), log.natural_keys, log.natural_values
            )
        )


@pytest.mark.parametrize("log", [POSITIONS, ITEM_METADATA])
@pytest.mark.parametrize("size", [10, 1500])
def test_log_reduction_uses_one_shuffle_with_or_without_hot_keys(
    cluster_like, monkeypatch, capsys, log, size
):
    rows = [
        make_feed_row(at(1 + n % 28), **{key: str(n)})
        for n in range(size)
        for key in ("playlist_id", "video_id")
    ]
    monkeypatch.setattr(reduction, "materialize", lambda df: df.explain())
    reduction.ReducedFeed(create_feed_df(cluster_like, rows), [log], in_key_order=True)
    assert capsys.readouterr().out.count("Exchange") == 1


def test_row_numbers_are_consecutive_ordered_and_deterministic(spark):
    rng = random.Random(1)
    df = create_df(
        spark,
        "id int, team int, level int",
        [(n, rng.randrange(2), rng.randrange(4)) for n in range(9000)],
    )
    numbered_df = with_row_number(
        df, "number", identity="id", groups=["team"], order=["level"]
    )
    for team in (0, 1):
        team_rows = sorted(
            (row.number, row.level) for row in numbered_df.collect() if row.team == team
        )
        assert [number for number, _ in team_rows] == list(range(1, len(team_rows) + 1))
        assert [level for _, level in team_rows] == sorted(
            level for _, level in team_rows
        )
    assert to_multiset(numbered_df) == to_multiset(
        with_row_number(df.repartition(3), "number", "id", ["team"], ["level"])
    )


def test_global_row_numbering_is_spread_across_partitions(cluster_like):
    numbered_df = with_row_number(cluster_like.range(20_000), "number", identity="id")
    assert largest_partition_fraction(numbered_df.filter(col("number") > 0)) < 0.17


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    assert "Partial" in get_query_plan(
        top_n_per_group(create_skewed_df(spark, 100), ["key"], ["id"], 5), capsys
    )


def test_duplicates_are_counted_and_expanded_across_partitions(spark):
    df = create_skewed_df(spark, 3000).select("key")
    expanded_df = expand_copies(count_copies(df), copies_per_run=7)
    assert to_multiset(expanded_df) == to_multiset(df)
    assert largest_partition_fraction(expanded_df) < 0.2
    assert to_multiset(subtract_counts(df, df.distinct())) == to_multiset(
        [(0, 999), (None, 4)]
    )


def test_log_query_uses_column_pruning_and_predicate_pushdown(spark, folders, capsys):
    plan = get_query_plan(
        get_named_queries()["playlist_plays_log"](spark, folders["small"]), capsys
    )
    assert (
        "ReadSchema: struct<playlist_id:string,views:bigint,timestp:timestamp_ntz,video_id:string>"
        in plan
    )
    assert (
        "PushedFilters: [IsNotNull(playlist_id), IsNotNull(video_id), IsNotNull(timestp)]"
        in plan
    )
