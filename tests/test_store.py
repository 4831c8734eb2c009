"""Tests for atomic table updates and shared scratch storage."""

from datetime import date
from pathlib import Path

import pytest

from spinlog.model import PLAYLISTS, PLAYS
from spinlog.session import (
    CHECKPOINT_SETTING,
    run_in_parallel,
    materialize,
    materialize_job,
    new_scratch_path,
)
from spinlog.sources.store import WriteConflict
from tests.support import at, to_multiset, create_df


def test_failed_transaction_rolls_back(spark, store):
    with pytest.raises(KeyboardInterrupt), store.transaction() as txn:
        txn.append(PLAYS, create_df(spark, PLAYS, [(1, at(1), 5)]))
        assert txn.read(PLAYS).count() == 1 and store.read(PLAYS).isEmpty()
        raise KeyboardInterrupt
    assert store.snapshot().version == 0 and store.read(PLAYS).isEmpty()


def test_partition_overwrite_preserves_other_partitions_and_old_snapshots(spark, store):
    with store.transaction() as first_txn:
        first_txn.append(
            PLAYS,
            create_df(spark, PLAYS, [(1, at(3), 5), (1, at(4), 6), (1, at(11), 7)]),
        )
    with store.transaction() as txn:
        txn.replace(
            PLAYS,
            create_df(spark, PLAYS, [(2, at(5), 9)]),
            txn.periods(PLAYS, since=date(2024, 3, 4)),
        )
    assert to_multiset(store.read(PLAYS)) == to_multiset([(1, at(3), 5), (2, at(5), 9)])
    assert first_txn.read(PLAYS).count() == 3


def test_later_concurrent_commit_raises_write_conflict(spark, store):
    with pytest.raises(WriteConflict), store.transaction() as slow_txn:
        slow_txn.append(PLAYS, create_df(spark, PLAYS, [(1, at(1), 5)]))
        with store.transaction() as fast_txn:
            fast_txn.append(PLAYS, create_df(spark, PLAYS, [(2, at(1), 5)]))
    assert to_multiset(store.read(PLAYS)) == to_multiset([(2, at(1), 5)])


@pytest.mark.parametrize(
    "table, row", [(PLAYLISTS, (1, "YOUTUBE", "p")), (PLAYS, (1, at(1), 5))]
)
def test_compaction_merges_appends_and_lists_superseded_folders(
    spark, store, table, row
):
    for _ in range(3):
        with store.transaction() as txn:
            txn.append(table, create_df(spark, table, [row]))
            txn.consolidate(table, max_folders=2)
    assert to_multiset(store.read(table)) == to_multiset([row] * 3)
    assert len(store.snapshot().folders_of(table)) == 1
    assert [Path(path).exists() for path in store.superseded_paths()] == [True] * 3


def test_compaction_skips_large_existing_folder(spark, store):
    with store.transaction() as txn:
        txn.append(
            PLAYLISTS,
            spark.range(50_000).selectExpr(
                "id", "'YOUTUBE' as source", "id as source_id"
            ),
        )
        (large_folder,) = txn.folders_of(PLAYLISTS)
        for playlist_id in (-1, -2, -3):
            txn.append(
                PLAYLISTS, create_df(spark, PLAYLISTS, [(playlist_id, "YOUTUBE", "p")])
            )
        txn.consolidate(PLAYLISTS, max_folders=3)
    assert store.snapshot().folders_of(PLAYLISTS)[:-1] == [large_folder]
    assert store.read(PLAYLISTS).count() == 50_003


def test_snapshot_returns_latest_version(store):
    for version in range(1, 20):
        with store.transaction() as txn:
            txn.marks["batch"] = version
        assert (store.snapshot().version, store.snapshot().marks) == (
            version,
            {"batch": version},
        )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_materialize_job_keeps_only_result_and_persistent_paths(spark):
    paths = {}

    def write_scratch(persistent):
        paths[persistent] = new_scratch_path(spark, "step", persistent)
        spark.range(3).write.parquet(paths[persistent])

    def job():
        run_in_parallel(spark, write_scratch, [True, False])
        return spark.read.parquet(paths[False])

    assert materialize_job(spark, job).count() == 3
    assert {persistent: Path(path).exists() for persistent, path in paths.items()} == {
        True: True,
        False: False,
    }


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_scratch_path(spark, "rows")
