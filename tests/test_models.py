"""Tests for the ML and graph models, evaluated on held-out data or with independently computed quality metrics."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean, median

import pytest

from spinlog.model import PLAYS
from spinlog.plans.discovery.exposure import compute_exposure_scores
from spinlog.plans.discovery.graph import PlaylistGraph
from spinlog.plans.discovery.scenes import playlist_communities
from spinlog.plans.models.forecast import forecast_playlist_plays, forecast_plays
from spinlog.plans.models.matcher import (
    learned_isrc_matcher,
    score_pairs,
    train_matcher,
)
from spinlog.plans.models.recommender import recommend_playlist_songs
from spinlog.sources.dataset import MATCH_REVIEWS, PLAYLIST_FEED
from tests.support import (
    at,
    to_multiset,
    create_feed_df,
    create_df,
    group_by_label,
    make_feed_row,
    fetch_sql_rows,
    write_data_folder,
)

FIRST_SEEN_SQL = """
    SELECT playlist_id, video_id, min(timestp) FROM playlist_feed
    WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL AND timestp IS NOT NULL GROUP BY ALL"""
DAILY_PLAYS_SQL = """
    SELECT playlist_id, ingest_timestamp::DATE AS day, last(plays ORDER BY ingest_timestamp, plays)
    FROM stored_plays WHERE plays IS NOT NULL GROUP BY ALL ORDER BY day"""


def make_playlist_feed_rows(playlists):
    return [
        make_feed_row(at(1), playlist_id=name, video_id=video)
        for name in playlists
        for video in playlists[name]
    ]


def test_matcher_has_high_auc_on_held_out_labels(spark, folders):
    labels = dict(
        fetch_sql_rows(
            "SELECT review_id, is_match FROM match_reviews", folders["large"]
        )
    )
    rows = learned_isrc_matcher(spark, folders["large"]).collect()
    assert sorted(row.review_id for row in rows) == sorted(labels)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    pos_scores, neg_scores = (
        [row.score for row in held_out if labels[row.review_id] is label]
        for label in (True, False)
    )
    assert (
        fmean(
            (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
        )
        >= 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    match = ("A - Song", "Song", "A", "song", "a")
    non_match = ("A - Song", "Song", "A", "Other", "B")
    all_null = (None,) * 5

    def compute_scores(held_out_label):
        train_rows = [
            (at(1, month=1), *pair)
            for pair in [(*match, True), (*non_match, False), (*all_null, None)] * 3
        ]
        held_out_row = (at(19, "00:00", month=2), *match, held_out_label)
        reviews = [
            (review_id, *row)
            for review_id, row in enumerate([*train_rows, held_out_row])
        ]
        data_dir = write_data_folder(
            tmp_path_factory.mktemp("queue"), {MATCH_REVIEWS: reviews}
        )
        return [
            row.score for row in sorted(learned_isrc_matcher(spark, data_dir).collect())
        ]

    scores = compute_scores(False)
    assert scores == compute_scores(True)
    assert scores[-1] == scores[0] > 0.5 > scores[1]


def test_matcher_trained_without_labels_returns_neutral_score(spark, tmp_path):
    pairs_df = create_df(
        spark, MATCH_REVIEWS, [(1, at(1), "", "()", None, "x" * 3000, "%")]
    )
    train_matcher(pairs_df, str(tmp_path / "model"))
    assert score_pairs(
        pairs_df, str(tmp_path / "model")
    ).first().score == pytest.approx(0.5)


@pytest.mark.parametrize("folder", ["medium", "large", "awkward", "empty"])
def test_forecast_covers_every_playlist_with_low_error(spark, folders, folder):
    daily_plays = {
        row[:2]: row[2] for row in fetch_sql_rows(DAILY_PLAYS_SQL, folders[folder])
    }
    last_plays = {
        playlist: plays
        for (playlist, day), plays in daily_plays.items()
        if day <= date(2024, 2, 11)
    }
    rows = forecast_playlist_plays(spark, folders[folder]).collect()
    forecast_days = [date(2024, 2, day) for day in range(12, 19)]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (playlist, day, last_plays[playlist])
        for playlist in last_plays
        for day in forecast_days
    )
    assert all(math.isfinite(row.forecast) and row.forecast >= 0 for row in rows)
    if folder in ("medium", "large"):
        rows_with_growth = [
            (row, daily_plays[row[:2]])
            for row in rows
            if daily_plays.get(row[:2], -1) > row.last_plays
        ]
        assert (
            median(
                abs(row.forecast - plays) / (plays - row.last_plays)
                for row, plays in rows_with_growth
            )
            <= 0.25
        )


def test_forecast_ignores_zero_outlier_and_data_after_cutoff(spark):
    linear_rows = [(1, at(day), 1000 + 10 * day) for day in range(1, 20)]
    forecast_df = forecast_plays(
        create_df(spark, PLAYS, [*linear_rows, (1, at(20), 0), (1, at(21), 10**9)]),
        date(2024, 3, 20),
        2,
    )
    assert [row[2:] for row in sorted(forecast_df.collect())] == [
        (0, pytest.approx(1210)),
        (0, pytest.approx(1220)),
    ]


@pytest.mark.parametrize("folder", ["large", "awkward", "empty"])
def test_recommendations_are_unseen_ranked_and_beat_popularity_baseline(
    spark, folders, folder
):
    train_videos = defaultdict(set)
    held_out_pairs = set()
    for playlist, video, first_seen in fetch_sql_rows(FIRST_SEEN_SQL, folders[folder]):
        if first_seen < at(11, "00:00"):
            train_videos[playlist].add(video)
        else:
            held_out_pairs.add((playlist, video))
    popularity = Counter(video for videos in train_videos.values() for video in videos)
    recommendations = defaultdict(list)
    for row in sorted(recommend_playlist_songs(spark, folders[folder]).collect()):
        recommendations[row.playlist_id].append(row)
    assert recommendations.keys() <= train_videos.keys()
    for playlist, videos in train_videos.items():
        rows, candidate_videos = recommendations[playlist], popularity.keys() - videos
        assert [row.rank for row in rows] == list(
            range(1, min(10, len(candidate_videos)) + 1)
        )
        assert len({row.video_id for row in rows} & candidate_videos) == len(rows)
        scores = [row.score for row in rows]
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )
    if folder == "large":
        ranked_videos = sorted(
            popularity, key=lambda video: (-popularity[video], video)
        )
        unseen_videos = {
            name: [video for video in ranked_videos if video not in train_videos[name]]
            for name in train_videos
        }
        baseline = {
            (name, video) for name in train_videos for video in unseen_videos[name][:10]
        }
        recommended = {
            (name, row.video_id)
            for name in recommendations
            for row in recommendations[name]
        }
        assert len(recommended & held_out_pairs) > 2 * len(baseline & held_out_pairs)


@pytest.mark.parametrize(
    "folder, least_modularity", [("medium", 0.5), ("awkward", 0), ("empty", 0)]
)
def test_communities_cover_every_node_and_meet_minimum_modularity(
    spark, folders, folder, least_modularity
):
    edges = [
        (("playlist", playlist), ("video", video))
        for playlist, video, _ in fetch_sql_rows(FIRST_SEEN_SQL, folders[folder])
    ]
    rows = playlist_communities(spark, folders[folder]).collect()
    degrees = Counter(node for edge in edges for node in edge)
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*node, degree) for node, degree in degrees.items()
    )
    community_by_node = {row[:2]: int(row.community) for row in rows}
    playlist_degree_sums, video_degree_sums = (
        Counter(community_by_node[edge[side]] for edge in edges) for side in (0, 1)
    )
    internal_fraction = sum(
        (community_by_node[playlist] == community_by_node[video]) / len(edges)
        for playlist, video in edges
    )
    assert (
        internal_fraction
        - sum(
            playlist_degree_sums[label] * video_degree_sums[label] / len(edges) ** 2
            for label in playlist_degree_sums
        )
        >= least_modularity
    )


def test_communities_sharing_only_one_popular_video_are_not_merged(spark, tmp_path):
    playlists = {"rock1": "abcd!", "rock2": "bcde", "rock3": "acde!"}
    playlists |= {"jazz1": "vwxy!", "jazz2": "wxyz", "jazz3": "vxyz"}
    communities_df = playlist_communities(
        spark,
        write_data_folder(
            tmp_path, {PLAYLIST_FEED: make_playlist_feed_rows(playlists) * 2}
        ),
    )
    communities = group_by_label(
        communities_df.filter("kind = 'playlist'")
        .select("natural_key", "community")
        .collect()
    )
    assert communities == {
        frozenset(name for name in playlists if name.startswith(genre))
        for genre in ("rock", "jazz")
    }


@pytest.mark.parametrize("iterations", [1, 2, 5])
def test_exposure_scores_match_synchronous_pagerank(spark, iterations):
    playlists = {"P": "abc", "Q": "cd", "R": "e"}
    feed_rows = [
        *make_playlist_feed_rows(playlists),
        make_feed_row(
            at(1) + timedelta(hours=1), playlist_id="P", video_id="a", views=8
        ),
    ]
    neighbours = {
        **playlists,
        **{
            video: [name for name in playlists if video in playlists[name]]
            for video in "abcde"
        },
    }
    scores = personalization = defaultdict(float, P=0.8, Q=0.1, R=0.1)
    for _ in range(iterations):
        contributions = {
            node: scores[node] / len(neighbours[node]) for node in neighbours
        }
        inflow = {
            node: sum(contributions[neighbour] for neighbour in neighbours[node])
            for node in neighbours
        }
        scores = {
            node: 0.15 * personalization[node] + 0.85 * inflow[node]
            for node in neighbours
        }
    actual = compute_exposure_scores(
        PlaylistGraph.of(create_feed_df(spark, feed_rows)), iterations
    ).collect()
    assert {row.video_id: row.score for row in actual} == pytest.approx(
        {video: scores[video] for video in "abcde"}
    )
