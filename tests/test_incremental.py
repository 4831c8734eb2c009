"""Incremental merges must match a full rebuild, however the feed is batched, replayed or interrupted."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from spinlog.cli import main
from spinlog.model import (
    ARTISTS,
    DIMENSIONS,
    ITEM_METADATA,
    LOGS,
    MEDIA_ITEMS,
    PLAYLISTS,
    PLAYS,
    POSITIONS,
    TABLES,
)
from spinlog.plans.ingest import incremental
from spinlog.plans.ingest.incremental import (
    backfill,
    merge_batch,
    merge_playlist_range,
    merge_weekly_deliveries,
    stored_log,
)
from spinlog.plans.ingest.logs import (
    append_changes,
    get_append_only_table,
    build_natural_key_log,
)
from spinlog.session import run_in_parallel
from spinlog.sources.dataset import PLAYLIST_FEED, read_feed
from spinlog.sources.store import Snapshot, TableStore, Transaction, cell_of
from tests.support import (
    create_arrow_table,
    at,
    to_multiset,
    create_feed_df,
    create_df,
    make_feed_row,
    capture_write_plans,
    with_scan_counter,
    write_data_folder,
)


def plays(spark, *observations):
    return create_feed_df(
        spark,
        [make_feed_row(timestamp, views=views) for timestamp, views in observations],
    )


def logged(store):
    return sorted(row[1:] for row in store.read(PLAYS).collect())


def test_late_arriving_rows_insert_replace_and_delete_log_rows(spark, store):
    merge_batch(store, plays(spark, (at(1), 1), (at(3), 1)), [PLAYS])
    assert logged(store) == [(at(1), 1)]
    merge_batch(store, plays(spark, (at(2), 2)), [PLAYS])
    assert logged(store) == [(at(1), 1), (at(2), 2), (at(3), 1)]
    merge_batch(store, plays(spark, (at(2, "13:00"), 1), (at(1, "13:00"), 1)), [PLAYS])
    assert logged(store) == [(at(1, "13:00"), 1)]


@pytest.mark.parametrize("weeks_between_openings", [1, 2])
def test_opening_snapshots_carry_state_forward_and_reflect_late_data(
    spark, store, monkeypatch, weeks_between_openings
):
    monkeypatch.setattr(incremental, "WEEKS_BETWEEN_OPENINGS", weeks_between_openings)
    observations = []
    for month, day, views in [
        (1, 5, 1),
        (3, 5, 1),
        (3, 9, 1),
        (2, 1, 2),
        (5, 1, 1),
        (3, 31, 3),
        (5, 2, 1),
        (7, 1, 3),
    ]:
        observations.append((at(day, month=month), views))
        snapshot = merge_batch(store, plays(spark, observations[-1]), [PLAYS])
        assert to_multiset(stored_log(snapshot, PLAYS)) == to_multiset(
            build_natural_key_log(plays(spark, *observations), PLAYS)
        )


def test_overlapping_batches_match_rebuild_and_replay_is_idempotent(
    spark, folders, store
):
    feed_df = read_feed(spark, folders["awkward"])
    first = merge_batch(store, feed_df.filter("position > 2"))
    second = merge_batch(store, feed_df.filter("position is null or position < 4"))
    replayed = merge_batch(store, feed_df.filter("position > 2"))
    assert all(
        to_multiset(stored_log(second, log))
        == to_multiset(build_natural_key_log(feed_df, log))
        for log in LOGS
    )
    assert all(
        to_multiset(first.read(dimension)) <= to_multiset(second.read(dimension))
        for dimension in DIMENSIONS
    )
    assert all(
        to_multiset(replayed.read(table)) == to_multiset(second.read(table))
        for table in TABLES
    )


def test_interrupted_batch_commits_nothing_and_can_be_retried(
    spark, store, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    batch_df = plays(spark, (at(1), 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "log_revisions", raise_interrupted)
        merge_batch(store, batch_df, [PLAYS])
    assert store.read(PLAYLISTS).isEmpty() and not logged(store)
    merge_batch(store, batch_df, [PLAYS])
    assert logged(store) == [(at(1), 1)]


def test_weekly_deliveries_resume_from_last_merged_week(spark, store):
    observations = [(at(1), 1), (at(4), 2), (at(5), 3), (at(11), 4)]
    merge_weekly_deliveries(store, plays(spark, *observations[:2]), [PLAYS])
    assert list(
        merge_weekly_deliveries(store, plays(spark, *observations), [PLAYS])
    ) == [date(2024, 3, 4), date(2024, 3, 11)]
    assert logged(store) == observations


def test_weekly_deliveries_copy_only_files_spanning_multiple_weeks(
    spark, store, tmp_path, monkeypatch
):
    (feed_dir := tmp_path / "the feed").mkdir()
    for days in [(1, 2), (3, 4), (5, 6), (11, 12)]:
        arrow_table = create_arrow_table(
            PLAYLIST_FEED, [make_feed_row(at(day), views=day) for day in days]
        )
        pq.write_table(arrow_table, feed_dir / f"from {days[0]}%.parquet")
    copied_views = []
    original_append = Transaction.append

    def spy_append(txn, table, df, **kwargs):
        if table.name == "deliveries":
            copied_views.extend(row.views for row in df.collect())
        return original_append(txn, table, df, **kwargs)

    monkeypatch.setattr(Transaction, "append", spy_append)
    snapshots_by_week = merge_weekly_deliveries(
        store, spark.read.parquet(str(feed_dir)), [PLAYS]
    )
    assert [
        (week.day, snapshot.read(PLAYS).count())
        for week, snapshot in snapshots_by_week.items()
    ] == [(26, 3), (4, 6), (11, 8)]
    assert sorted(copied_views) == [3, 4]


def test_weekly_counts_scan_folders_shared_between_snapshots_once(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path / PLAYLISTS.name / "100% odd"))
    with store.transaction() as first_txn:
        first_txn.append(PLAYLISTS, create_df(spark, PLAYLISTS, [(1, None, None)] * 2))
        first_txn.append(
            PLAYS,
            create_df(spark, PLAYS, [(1, at(1), None), (1, at(2), 2), (2, at(2), 2)]),
        )
    with store.transaction() as second_txn:
        second_txn.append(ARTISTS, create_df(spark, ARTISTS, []))
        second_txn.replace(
            PLAYS, create_df(spark, PLAYS, [(1, at(2), 3)]), [date(2024, 3, 2)]
        )
    snapshots_by_week = {date(2024, 2, 26): first_txn, date(2024, 3, 4): second_txn}
    scanned_folders = []
    original_scan = Snapshot.scan

    def spy_scan(snapshot, table, folders):
        scanned_folders.extend(folders)
        return original_scan(snapshot, table, folders)

    expected = to_multiset(
        (week, table.name, snapshot.read(table).count())
        for week, snapshot in snapshots_by_week.items()
        for table in TABLES
    )
    monkeypatch.setattr(
        incremental, "merge_weekly_deliveries", lambda *_: snapshots_by_week
    )
    monkeypatch.setattr(Snapshot, "scan", spy_scan)
    assert (
        to_multiset(
            incremental.incremental_ingest(spark, write_data_folder(tmp_path, {}))
        )
        == expected
    )
    assert len(scanned_folders) == len(set(scanned_folders))


def test_merge_clusters_rows_by_video_and_keeps_all_artists(spark, store, monkeypatch):
    video_days = [(video_id, at(day)) for video_id in "abcdef" for day in (1, 2, 3)]
    feed_rows = [
        make_feed_row(timestamp, video_id=video_id, artist_name=artist)
        for artist in "xy"
        for video_id, timestamp in video_days[::-1]
    ]
    reduced_rows = []
    original_resolve_keys = incremental.resolve_keys

    def spy_resolve_keys(df, ids):
        reduced_rows.extend(
            df.select("video_id", "ingest_timestamp", "artist_name").collect()
        )
        return original_resolve_keys(df, ids)

    monkeypatch.setattr(incremental, "resolve_keys", spy_resolve_keys)
    merge_batch(store, create_feed_df(spark, feed_rows), [ITEM_METADATA])
    assert reduced_rows == [
        (video_id, timestamp, "y") for video_id, timestamp in video_days
    ]
    assert to_multiset(store.read(ARTISTS).select("name")) == to_multiset(["x", "y"])


def test_merging_all_logs_scans_feed_four_times_and_keeps_dimensions_from_incomplete_rows(
    spark, store
):
    incomplete_rows = [
        make_feed_row(None, video_id="w"),
        make_feed_row(at(1), playlist_id=None, video_id=None, artist_name="x"),
    ]
    source_df = create_feed_df(
        spark,
        [
            make_feed_row(at(1)),
            make_feed_row(at(2), title="", position=1),
            *incomplete_rows,
        ]
        * 2,
    )
    feed_df, scan_count = with_scan_counter(source_df)
    snapshot = merge_batch(store, feed_df)
    assert scan_count.value == 4
    assert all(
        to_multiset(stored_log(snapshot, log))
        == to_multiset(build_natural_key_log(source_df, log))
        for log in LOGS
    )
    assert (snapshot.read(MEDIA_ITEMS).count(), snapshot.read(ARTISTS).count()) == (
        2,
        1,
    )


def test_concurrent_shards_share_one_id_per_video(spark, store):
    feed_df = create_feed_df(
        spark,
        [
            make_feed_row(at(day), playlist_id=name, title=name)
            for day, name in enumerate("aza", 1)
        ],
    )
    shard_ranges = [(None, "m"), ("m", None)]
    run_in_parallel(
        spark,
        lambda bounds: merge_playlist_range(store, feed_df, *bounds, [ITEM_METADATA]),
        shard_ranges,
    )
    assert to_multiset(store.read(MEDIA_ITEMS)) == to_multiset([(1, "YOUTUBE", "v")])
    assert [
        row.primary_title for row in sorted(store.read(ITEM_METADATA).collect())
    ] == ["a", "z", "a"]


def test_backfill_preserves_earlier_partitions_and_is_idempotent(spark, store):
    initial_snapshot = merge_batch(store, plays(spark, (at(1), 1), (at(9), 2)), [PLAYS])
    feed_df = plays(spark, (at(2), 7), (at(5), 2), (at(8, "00:00"), 7))
    backfill_range = (date(2024, 3, 4), date(2024, 3, 8))
    diff_df = backfill(store, feed_df, *backfill_range, [PLAYS])[PLAYS]
    assert to_multiset(diff_df) == to_multiset(
        [("p", at(5), 2, "insert"), ("p", at(9), 2, "delete")]
    )
    earlier_periods = initial_snapshot.periods(PLAYS, before=backfill_range[0])
    assert (
        store.snapshot().folders_of(PLAYS, earlier_periods)
        == initial_snapshot.folders_of(PLAYS, earlier_periods)
        != []
    )
    assert backfill(store, feed_df, *backfill_range, [PLAYS])[PLAYS].isEmpty()


def test_single_row_backfill_rewrites_only_partition_with_deleted_row(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=4)
    week_rows = [
        make_feed_row(at(day), playlist_id=name, views=day)
        for day in (4, 5, 6, 8, 9)
        for name in "abcdefghp"
    ]
    initial_snapshot = merge_batch(store, create_feed_df(spark, week_rows), [PLAYS])
    diff_df = backfill(
        store, plays(spark, (at(7), 8)), date(2024, 3, 7), date(2024, 3, 8), [PLAYS]
    )[PLAYS]
    assert to_multiset(diff_df) == to_multiset(
        [("p", at(7), 8, "insert"), ("p", at(8), 8, "delete")]
    )

    old_folders = set(initial_snapshot.folders_of(PLAYS))
    new_folders = set(store.snapshot().folders_of(PLAYS))
    ((day, bucket),) = map(cell_of, old_folders - new_folders)
    assert day == date(2024, 3, 8) and len(old_folders) >= 15
    assert set(map(cell_of, new_folders - old_folders)) == {
        (date(2024, 3, 7), bucket),
        (day, bucket),
    }


def test_merge_compares_only_keys_in_batch(spark, store, monkeypatch):
    merge_batch(
        store,
        create_feed_df(
            spark, [make_feed_row(at(1), playlist_id=name) for name in "abcdefghp"]
        ),
        [PLAYS],
    )
    compared_counts = []
    original_log_revisions = incremental.log_revisions

    def spy_log_revisions(existing_df, *args):
        compared_counts.append(existing_df.count())
        return original_log_revisions(existing_df, *args)

    monkeypatch.setattr(incremental, "log_revisions", spy_log_revisions)
    merge_batch(store, plays(spark, (at(9), 1)), [PLAYS])
    assert compared_counts == [1]


def test_shard_looks_up_existing_rows_with_broadcast_join(
    cluster_like, tmp_path, monkeypatch, capsys
):
    store = TableStore(cluster_like, str(tmp_path))
    original_log_revisions = incremental.log_revisions
    feed_rows = [
        make_feed_row(at(day), playlist_id=name, title=name)
        for day, name in enumerate("aza", 1)
    ]
    merge_playlist_range(
        store, create_feed_df(cluster_like, feed_rows), None, "m", [ITEM_METADATA]
    )

    def spy_log_revisions(existing_df, *args):
        existing_df.explain()
        return original_log_revisions(existing_df, *args)

    monkeypatch.setattr(incremental, "log_revisions", spy_log_revisions)
    merge_playlist_range(
        store, create_feed_df(cluster_like, feed_rows), "m", None, [ITEM_METADATA]
    )
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [
        row.primary_title for row in sorted(store.read(ITEM_METADATA).collect())
    ] == ["a", "z", "a"]


@pytest.mark.parametrize("buckets, is_shuffled", [(2, False), (64, True)])
def test_observations_are_repartitioned_only_when_writing_many_partitions(
    spark, tmp_path, monkeypatch, buckets, is_shuffled
):
    store = TableStore(spark, str(tmp_path), buckets)
    plans = capture_write_plans(monkeypatch, f"{PLAYS.name}_daily")
    merge_batch(store, plays(spark, (at(1), 1), (at(9), 2)), [PLAYS])
    assert ["REPARTITION" in plan for plan in plans] == [is_shuffled]
    assert logged(store) == [(at(1), 1), (at(9), 2)]


def test_twelve_concurrent_shards_each_commit_and_scan_feed_once(spark, store):
    playlist_ids = "abcdefghijkl"
    feed_df, scan_count = with_scan_counter(
        create_feed_df(
            spark, [make_feed_row(at(1), playlist_id=name) for name in playlist_ids]
        )
    )
    run_in_parallel(
        spark,
        lambda name: merge_playlist_range(store, feed_df, name, name + "~", [PLAYS]),
        playlist_ids,
    )
    assert (store.snapshot().version, scan_count.value) == (12, 12)
    assert to_multiset(stored_log(store.snapshot(), PLAYS)) == to_multiset(
        (name, at(1), None) for name in playlist_ids
    )


def test_merge_does_not_rescan_feed_after_concurrent_commit(spark, store, monkeypatch):
    original_log_revisions = incremental.log_revisions

    def log_revisions_with_concurrent_commit(*args):
        with store.transaction() as concurrent_txn:
            concurrent_txn.marks["other job"] = "done"
        return original_log_revisions(*args)

    monkeypatch.setattr(
        incremental, "log_revisions", log_revisions_with_concurrent_commit
    )
    feed_df, scan_count = with_scan_counter(plays(spark, (at(1), 1)))
    assert (
        merge_batch(store, feed_df, [PLAYS]).version,
        scan_count.value,
        logged(store),
    ) == (2, 1, [(at(1), 1)])


def test_append_changes_writes_only_changes_and_is_idempotent(spark, store):
    def create_positions_feed(*observations):
        return create_feed_df(
            spark,
            [
                make_feed_row(at(day), video_id=video_id, position=position)
                for day, video_id, position in observations
            ],
        )

    append_changes(store, create_positions_feed((1, "v", 1)), POSITIONS)
    next_batch_df = create_positions_feed(
        (1, "v", 9), (2, "v", 1), (3, "v", 2), (3, "w", None)
    )
    assert append_changes(store, next_batch_df, POSITIONS).count() == 2
    assert append_changes(store, next_batch_df, POSITIONS).isEmpty()
    assert to_multiset(store.read(get_append_only_table(POSITIONS))) == to_multiset(
        [(1, 1, at(1), 1), (1, 1, at(3), 2), (1, 2, at(3), None)]
    )


def test_cli_merges_and_backfills(spark, store, tmp_path):
    feed_path = str(tmp_path / "feed")
    create_feed_df(
        spark,
        [make_feed_row(at(day), playlist_id=name) for day, name in enumerate("azz", 1)],
    ).write.parquet(feed_path)
    main(["merge", feed_path, store.root, "--before-playlist", "m"])
    main(["backfill", feed_path, store.root, "2024-03-03", "2024-03-04"])
    assert to_multiset(stored_log(store.snapshot(), PLAYS)) == to_multiset(
        [("a", at(1), None), ("z", at(3), None)]
    )
