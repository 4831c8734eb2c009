"""Tests that repeated publishing keeps the target database in sync with the store."""

import pytest

from spinlog.cli import main
from spinlog.model import PLAYLISTS, PLAYS, TABLES
from spinlog.plans.ingest import incremental, sync
from spinlog.plans.ingest.incremental import merge_batch
from spinlog.plans.ingest.sync import publish_store
from spinlog.sources.database import LakeDatabase
from tests.support import (
    at,
    to_multiset,
    capture_row_counts,
    create_feed_df,
    create_df,
    make_feed_row,
)

FIRST_BATCH = [
    make_feed_row(at(1), views=1, title="a"),
    make_feed_row(at(3), views=2, title="b", playlist_name="Mix"),
]
SECOND_BATCH = [
    make_feed_row(at(2), views=2, title="b", artist_name="new"),
    make_feed_row(at(2), playlist_id="q", image_url="i"),
]
THIRD_BATCH = [make_feed_row(at(2, "13:00"), views=1)]


def stop(*_, **__):
    raise InterruptedError


def test_interrupted_publish_resumes_and_rerun_writes_nothing(
    spark, store, database, monkeypatch
):
    merge_batch(store, create_feed_df(spark, FIRST_BATCH))
    publish_store(store, database)
    merge_batch(store, create_feed_df(spark, SECOND_BATCH))
    original_exchange = database.exchange
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            database,
            "exchange",
            lambda log, *args: (
                original_exchange(log, *args) if log is PLAYS else stop()
            ),
        )
        publish_store(store, database)

    # This batch retracts a row that the interrupted publish has already inserted.
    merge_batch(store, create_feed_df(spark, THIRD_BATCH), [PLAYS])
    assert to_multiset(publish_store(store, database)[PLAYS]) == to_multiset(
        [(2, at(2), None, "insert")]
    )
    assert all(
        to_multiset(database.read(table)) == to_multiset(store.read(table))
        for table in TABLES
    )

    monkeypatch.setattr(sync, "_apply", stop)
    assert publish_store(store, database)[PLAYS].isEmpty()


def test_publish_diffs_only_partitions_with_deleted_rows(
    spark, store, tmp_path, monkeypatch
):
    database = LakeDatabase(spark, str(tmp_path / "lake"))
    diff_row_counts = capture_row_counts(monkeypatch, incremental, "log_difference")
    merge_batch(
        store,
        create_feed_df(spark, [make_feed_row(at(day), views=day) for day in (1, 3)]),
        [PLAYS],
    )
    assert publish_store(store, database)[PLAYS].count() == 2 and not any(
        diff_row_counts
    )

    merge_batch(
        store,
        create_feed_df(
            spark, [make_feed_row(at(2), views=3), make_feed_row(at(9), views=9)]
        ),
        [PLAYS],
    )
    published_df = publish_store(store, database)[PLAYS]
    assert to_multiset(published_df) == to_multiset(
        [(1, at(2), 3, "insert"), (1, at(3), 3, "delete"), (1, at(9), 9, "insert")]
    )
    assert max(diff_row_counts) == 1 and to_multiset(
        database.read(PLAYS)
    ) == to_multiset(store.read(PLAYS))


def test_diff_is_computed_once_and_append_only_changes_are_not_materialized(
    spark, store, tmp_path, monkeypatch
):
    database = LakeDatabase(spark, str(tmp_path / "lake"))
    materialized_row_counts = capture_row_counts(monkeypatch, sync, "materialize")
    with store.transaction() as txn:
        txn.append(PLAYS, create_df(spark, PLAYS, [(1, at(1), None)]))
    assert (
        to_multiset(publish_store(store, database)[PLAYS])
        == to_multiset([(1, at(1), None, "insert")])
        and not materialized_row_counts
    )

    diff_row_counts = capture_row_counts(monkeypatch, sync, "stored_difference")
    with store.transaction() as txn:
        txn.replace(PLAYS, create_df(spark, PLAYS, [(1, at(1), 2)]))
    assert to_multiset(publish_store(store, database)[PLAYS]) == to_multiset(
        [(1, at(1), None, "delete"), (1, at(1), 2, "insert")]
    )
    assert len(diff_row_counts) == len(TABLES) and materialized_row_counts == [2]


def test_publish_rejects_externally_populated_database(spark, store, tmp_path, capsys):
    LakeDatabase(spark, str(tmp_path)).append(
        PLAYLISTS, create_df(spark, PLAYLISTS, [(1, "YOUTUBE", "other")])
    )
    with pytest.raises(SystemExit):
        main(["publish-changes", store.root, f"parquet:{tmp_path}"])
    assert "did not publish" in capsys.readouterr().err
