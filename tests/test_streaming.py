"""Tests that streaming jobs restart without losing or duplicating rows, regardless of arrival order."""

import json
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spinlog.cli import main
from spinlog.model import PLAYLIST_METADATA, PLAYLISTS, PLAYS, POSITIONS
from spinlog.plans.ingest.incremental import stored_log
from spinlog.session import CHECKPOINT_SETTING
from spinlog.sources.crawl_files import DEAD_LETTERS
from spinlog.sources.dataset import (
    PLAYLIST_FEED,
    TRACK_CATALOG,
    read_feed,
    get_table_path,
)
from spinlog.streaming import ingest, monitoring, serving
from spinlog.streaming.replay import replay
from spinlog.streaming.sink import into_store, run_until_caught_up
from tests.support import (
    create_arrow_table,
    at,
    to_multiset,
    capture_row_counts,
    create_feed_df,
    create_df,
    make_feed_row,
    capture_write_plans,
    with_scan_counter,
)

# Maps each named query to its streaming job and a function that reads its result from the store.
JOBS = {
    "stream_change_log": (
        partial(ingest.keep_logs, logs=[POSITIONS]),
        partial(stored_log, log=POSITIONS),
    ),
    "stream_ingest_files": (
        partial(ingest.keep_logs_from_files, logs=[PLAYLIST_METADATA]),
        partial(stored_log, log=PLAYLIST_METADATA),
    ),
    "stream_dedup_observations": (
        ingest.keep_unique_observations,
        lambda tables: tables.read(ingest.UNIQUE_OBSERVATIONS),
    ),
    "stream_current_positions": (
        serving.keep_current_positions,
        lambda tables: tables.read(serving.CURRENT_POSITIONS),
    ),
    "stream_isrc_placements": (
        serving.keep_placements,
        lambda tables: tables.read(serving.PLACEMENTS),
    ),
    "stream_daily_top_songs": (
        serving.keep_daily_charts,
        lambda tables: tables.read(serving.DAILY_CHARTS),
    ),
    "stream_crawl_sessions": (
        monitoring.keep_crawls,
        lambda tables: tables.read(monitoring.CRAWLS),
    ),
    "stream_bad_data_alerts": (
        monitoring.keep_alerts,
        lambda tables: tables.read(monitoring.ALERTS),
    ),
}


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that writes any given rows to the input directory and runs a job until it has caught up."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_job(job, rows=None, table=PLAYLIST_FEED):
        if rows is not None:
            pq.write_table(
                rows, input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
            )
        run_until_caught_up(
            job(spark.readStream.schema(table.schema).parquet(str(input_dir)), store)
        )

    return run_job


def test_restart_with_new_checkpoint_fails_instead_of_skipping_batches(
    deliver, tmp_path
):
    def with_new_checkpoint(feed_df, store):
        return serving.keep_current_positions(feed_df, store).option(
            "checkpointLocation", str(tmp_path / "new")
        )

    deliver(
        serving.keep_current_positions,
        create_arrow_table(PLAYLIST_FEED, [make_feed_row(at(1))]),
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        deliver(
            with_new_checkpoint,
            create_arrow_table(PLAYLIST_FEED, [make_feed_row(at(2))]),
        )


def test_late_rows_are_routed_to_separate_table(store, deliver):
    rows = [
        make_feed_row(at(1), received_at=at(3)),
        make_feed_row(at(2), views=1, received_at=at(4, "12:00:00.000001")),
    ]
    deliver(
        partial(ingest.keep_logs, logs=[PLAYS]), create_arrow_table(PLAYLIST_FEED, rows)
    )
    assert to_multiset(store.read(PLAYS)) == to_multiset([(1, at(1), None)])
    assert to_multiset(
        store.read(ingest.LATE_ROWS).select("timestp", "views")
    ) == to_multiset([(at(2), 1)])


def test_deduplication_shuffles_once_and_compares_only_matching_stored_rows(
    store, deliver, monkeypatch
):
    plans = capture_write_plans(monkeypatch, ingest.UNIQUE_OBSERVATIONS.name)
    first_batch = [make_feed_row(at(1), position=position) for position in range(50)]
    deliver(
        ingest.keep_unique_observations, create_arrow_table(PLAYLIST_FEED, first_batch)
    )
    assert plans.pop().count("Exchange") == 1

    candidate_counts = capture_row_counts(monkeypatch, ingest, "possible_matches")
    second_batch = [
        make_feed_row(at(1), position=7),
        make_feed_row(at(1), position=7, title=""),
        make_feed_row(at(2)),
    ]
    deliver(
        ingest.keep_unique_observations,
        create_arrow_table(PLAYLIST_FEED, second_batch * 2),
    )
    assert plans.pop().count("Exchange") == 1 and candidate_counts == [1]
    deduplicated_df = store.read(ingest.UNIQUE_OBSERVATIONS).select(
        "timestp", "position", "title"
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        [
            *((at(1), position, None) for position in range(50)),
            (at(1), 7, ""),
            (at(2), None, None),
        ]
    )


def test_duplicate_lookup_adds_one_scan_except_on_first_batch(
    spark, store, monkeypatch
):
    def merge_as_single_batch(batch_df, store, _, merge):
        with store.transaction() as txn:
            merge(txn, batch_df)

    def count_scans(*rows):
        feed_df, scan_counter = with_scan_counter(
            create_feed_df(spark, [*rows, *rows, make_feed_row(None)])
        )
        ingest.keep_unique_observations(feed_df, store)
        return scan_counter.value

    monkeypatch.setattr(ingest, "into_store", merge_as_single_batch)
    # These two rows collide because the hash function skips nulls.
    title_row = make_feed_row(at(2), title="a")
    artist_row = make_feed_row(at(2), artist_name="a")
    assert count_scans(title_row, make_feed_row(at(4))) == 3
    assert (
        count_scans(
            title_row, artist_row, *[make_feed_row(at(day)) for day in (1, 3, 4, 5)]
        )
        == 4
    )
    count_scans()
    deduplicated_df = store.read(ingest.UNIQUE_OBSERVATIONS).select(
        "timestp", "title", "artist_name"
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        [
            (at(2), "a", None),
            (at(2), None, "a"),
            *[(at(day), None, None) for day in (1, 3, 4, 5)],
        ]
    )


def test_late_row_merges_two_crawl_sessions_across_midnight(store, deliver):
    start, end = at(1, "23:59:30"), at(2, "00:01:30")
    deliver(
        monitoring.keep_crawls,
        create_arrow_table(
            PLAYLIST_FEED, [make_feed_row(start, position=1), make_feed_row(end)]
        ),
    )
    assert store.read(monitoring.CRAWLS).count() == 2
    deliver(
        monitoring.keep_crawls,
        create_arrow_table(
            PLAYLIST_FEED, [make_feed_row(at(2, "00:00:30"), position=2)]
        ),
    )
    assert to_multiset(store.read(monitoring.CRAWLS)) == to_multiset(
        [("p", start, end, 3, 2)]
    )


@pytest.mark.parametrize(
    "job, table, rows",
    [
        (monitoring.keep_crawls, monitoring.CRAWLS, 27),
        (serving.keep_current_positions, serving.CURRENT_POSITIONS, 9),
    ],
)
def test_batch_rewrites_only_affected_partition(
    spark, store, deliver, job, table, rows
):
    feed_rows = [
        make_feed_row(at(day), playlist_id=name)
        for day in (1, 2, 3)
        for name in "abcdefghp"
    ]
    deliver(job, create_arrow_table(PLAYLIST_FEED, feed_rows))
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    folders_before = set(store.snapshot().folders_of(table))
    scratch_files = set(checkpoint_dir.rglob("*.parquet"))
    deliver(job, create_arrow_table(PLAYLIST_FEED, [make_feed_row(at(1, "11:59:59"))]))
    assert (
        len(folders_before - set(store.snapshot().folders_of(table)))
        == 1
        < len(folders_before)
    )
    assert (
        store.read(table).count() == rows
        and set(checkpoint_dir.rglob("*.parquet")) == scratch_files
    )


def test_song_with_thousands_of_isrcs_gets_a_placement_for_each(spark, store, deliver):
    catalog_df = create_df(
        spark,
        TRACK_CATALOG,
        [("Intro", "Vela", f"XAAAA24{serial:05d}") for serial in range(6000)],
    )
    song = {"track_title": "INTRO", "artist_name": "vela"}
    feed_rows = [
        make_feed_row(at(day), playlist_id=name, **song)
        for day, name in enumerate("aba", 1)
    ]
    deliver(
        partial(serving.keep_placements, catalog=catalog_df),
        create_arrow_table(PLAYLIST_FEED, feed_rows),
    )
    result_df = (
        store.read(serving.PLACEMENTS).groupBy("playlist_id", "first_seen").count()
    )
    assert to_multiset(result_df) == to_multiset(
        [("a", at(1), 6000), ("b", at(2), 6000)]
    )


def test_later_valid_rows_clear_alerts(store, deliver):
    deliver(
        monitoring.keep_alerts, create_arrow_table(PLAYLIST_FEED, [make_feed_row(None)])
    )
    assert store.read(monitoring.ALERTS).count() == 2
    deliver(
        monitoring.keep_alerts,
        create_arrow_table(PLAYLIST_FEED, [make_feed_row(at(1))] * 49),
    )
    assert store.read(monitoring.ALERTS).isEmpty()


def get_replay_batch_timestamps(spark, data_dir):
    """Replay the feed and return the sorted arrival timestamps of each micro-batch."""
    batches = []

    def job(feed_df, store):
        return into_store(
            feed_df,
            store,
            "noting",
            lambda _, batch_df: batches.append(sorted(batch_df.collect())),
        )

    replay(spark, data_dir, PLAYLIST_FEED, job, ["received_at"])
    return batches


def test_replay_splits_single_file_into_batches_in_arrival_order(spark, folders):
    batches = get_replay_batch_timestamps(spark, folders["awkward"])
    assert len(batches) == 3
    assert sum(batches, []) == sorted(
        read_feed(spark, folders["awkward"]).select("received_at").collect()
    )


def test_replay_includes_all_rows_of_multi_file_table(spark, folders, tmp_path):
    feed_df = read_feed(spark, folders["awkward"])
    feed_df.repartition(8).write.parquet(get_table_path(str(tmp_path), PLAYLIST_FEED))
    batches = get_replay_batch_timestamps(spark, str(tmp_path))
    assert len(batches) == 3 and to_multiset(sum(batches, [])) == to_multiset(
        feed_df.select("received_at")
    )


def test_cli_watch_ingests_folder_and_keeps_ids_stable(spark, store, tmp_path):
    # All crawl files, including the truncated one, are synthetic.
    input_dir = tmp_path / "crawls"
    input_dir.mkdir()
    (input_dir / "cut.json").write_text('[{"playlist_id": ')
    for playlist in "za":
        record = {
            "playlist_id": playlist,
            "video_id": "v",
            "timestp": "2024-03-01T12:00:00",
        }
        (input_dir / f"{playlist}.json").write_text(json.dumps([record]))
        main(["watch", str(input_dir), store.root, "--once"])
    assert to_multiset(store.read(PLAYLISTS)) == to_multiset(
        [(1, "YOUTUBE", "z"), (2, "YOUTUBE", "a")]
    )
    assert to_multiset(store.read(DEAD_LETTERS)) == to_multiset(
        [("cut.json", 0, "malformed", None, '[{"playlist_id": ')]
    )
