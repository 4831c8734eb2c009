"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from spinlog.operators.heavy_values import find_heavy_hitters
from spinlog.plans.estimates.distributions import (
    KEY_FIELDS,
    QUANTILES,
    approx_heavy_keys,
    approx_play_gain_quantiles,
)
from spinlog.plans.estimates.playlist_sketches import (
    ARTIST_SKETCHES,
    merge_sketches,
    approx_artist_playlists,
    estimate_weekly_playlists,
)
from tests.support import at, create_feed_df, make_feed_row, fetch_sql_rows

PARAMETRIZE_DATASETS = pytest.mark.parametrize("folder", ["large", "awkward", "empty"])


@PARAMETRIZE_DATASETS
def test_finds_all_heavy_hitters_with_counts_within_error_bound(spark, folders, folder):
    data_dir = folders[folder]
    ((total,),) = fetch_sql_rows("SELECT count(*) FROM playlist_feed", data_dir)
    unpivot_sql = (
        f"playlist_feed UNPIVOT (value FOR field IN ({', '.join(KEY_FIELDS)}))"
    )
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(
            f"SELECT field, value, count(*) FROM {unpivot_sql} GROUP BY ALL", data_dir
        )
    }
    estimates = {
        row[:2]: row[2] for row in approx_heavy_keys(spark, data_dir).collect()
    }
    assert estimates.keys() >= {
        key for key, count in exact.items() if count >= 0.005 * total
    }
    assert all(
        exact[key] >= 0.004 * total and abs(count - exact[key]) <= 0.001 * total
        for key, count in estimates.items()
    )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counter_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "case when id % 50 = 0 then -1 when id % 125 = 1 then -2 else id end as key"
    )
    ((field, value, count),) = find_heavy_hitters(
        df, ["key"], share=0.02, error=0.01
    ).collect()
    assert (field, value) == ("key", -1) and abs(count - 6_000) <= 3_000


@PARAMETRIZE_DATASETS
def test_gain_quantiles_are_observed_values_within_rank_error(spark, folders, folder):
    sql = """
        WITH daily AS (
            SELECT playlist_id, ingest_timestamp::DATE AS day, last(plays ORDER BY ingest_timestamp, plays) AS total
            FROM stored_plays WHERE plays IS NOT NULL GROUP BY ALL
        )
        SELECT date_trunc('month', b.day)::DATE, list_sort(list(b.total - a.total))
        FROM daily a JOIN daily b ON a.playlist_id = b.playlist_id AND b.day = a.day + 1 GROUP BY ALL"""
    exact = dict(fetch_sql_rows(sql, folders[folder]))
    estimates = approx_play_gain_quantiles(spark, folders[folder]).collect()
    assert {row.month: row.gains for row in estimates} == {
        month: len(gains) for month, gains in exact.items()
    }
    for row in estimates:
        gains, tolerance = exact[row.month], 0.005 * row.gains + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(gains, row[name]) + 1
            max_rank = bisect_right(gains, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.gains <= max_rank + tolerance
            )


@PARAMETRIZE_DATASETS
def test_distinct_playlist_estimates_are_within_tolerance(spark, folders, folder):
    sql = """
        WITH seen AS (
            SELECT DISTINCT artist_name, date_trunc('week', timestp)::DATE AS week, playlist_id
            FROM playlist_feed WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL
        )
        SELECT a.artist_name, a.week, count(DISTINCT playlist_id) FILTER (b.week = a.week), count(DISTINCT playlist_id)
        FROM (SELECT DISTINCT artist_name, week FROM seen) a
        JOIN seen b ON b.artist_name = a.artist_name AND b.week <= a.week GROUP BY ALL"""
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(sql, folders[folder])}
    estimates = {
        row[:2]: row[2:]
        for row in approx_artist_playlists(spark, folders[folder]).collect()
    }
    assert estimates.keys() == exact.keys()
    assert all(
        estimates[key] == pytest.approx(counts, rel=0.05, abs=1)
        for key, counts in exact.items()
    )


def test_sketches_stay_small_and_merge_overlapping_feeds_without_double_counting(
    spark, store
):
    def build_feed(day, playlist_ids):
        return create_feed_df(
            spark,
            [
                make_feed_row(at(day), playlist_id=str(id_), artist_name="a")
                for id_ in playlist_ids
            ],
        )

    for day, playlist_ids in (
        (4, range(30_000)),
        (4, range(20_000, 40_000)),
        (11, range(30_000, 50_000)),
    ):
        merge_sketches(store, build_feed(day, playlist_ids))
    sketches_df = store.read(ARTIST_SKETCHES)
    assert [len(row.sketch) < 17_000 for row in sketches_df.collect()] == [True, True]
    estimates = [
        count
        for row in sorted(estimate_weekly_playlists(sketches_df).collect())
        for count in row[2:]
    ]
    assert estimates == pytest.approx([40_000, 40_000, 20_000, 50_000], rel=0.03)
