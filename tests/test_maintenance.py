"""Tests for the output and idempotency of the compaction, archive, export and repair jobs."""

import json
from datetime import date

import pytest

from spinlog.model import ARTISTS, MEDIA_ITEMS, PLAYS, POSITIONS
from spinlog.plans.lifecycle.compaction import (
    compact,
    get_compacted_table,
    write_compacted,
)
from spinlog.plans.lifecycle.documents import write_documents
from spinlog.plans.lifecycle.tiers import TieredLog
from spinlog.plans.quality.checks import INCOMPLETE_ROWS, quarantine_incomplete_rows
from spinlog.plans.quality.crawl_health import find_incomplete_crawls
from spinlog.plans.quality.repairs import (
    deduplicate_ids,
    get_removed_table,
    repair_log,
    get_repaired_table,
)
from spinlog.sources.files import Folder
from tests.support import at, to_multiset, create_feed_df, create_df, make_feed_row

DAILY_PLAYS = [
    (1, at(day, month=month), 100 * month + day)
    for month in (1, 2, 3)
    for day in range(1, 29)
]


def stop(*_):
    raise InterruptedError


def test_compaction_is_idempotent_and_keeps_last_version_when_interrupted(
    spark, store, monkeypatch
):
    compaction_args = (date(2024, 3, 28), 7, 40)
    compacted_df = write_compacted(
        store, create_df(spark, PLAYS, DAILY_PLAYS), PLAYS, *compaction_args
    )
    assert to_multiset(compacted_df.groupBy("tier").sum("source_rows")) == to_multiset(
        [("day", 8), ("week", 32), ("month", 44)]
    )
    assert to_multiset(
        write_compacted(store, compacted_df, PLAYS, *compaction_args)
    ) == to_multiset(compacted_df)
    monkeypatch.setattr(Folder, "create_text", stop)
    with pytest.raises(InterruptedError):
        write_compacted(store, compacted_df, PLAYS, date(2030, 1, 1))
    assert to_multiset(store.read(get_compacted_table(PLAYS))) == to_multiset(
        compacted_df
    )


def test_compaction_rejects_out_of_order_age_thresholds(spark):
    with pytest.raises(ValueError, match="ages"):
        compact(create_df(spark, PLAYS, []), PLAYS, date(2024, 3, 1), weekly_after=400)


def test_archiving_is_atomic_idempotent_and_preserves_query_results(
    spark, store, monkeypatch
):
    tiered_log = TieredLog(store, PLAYS, hot_days=20)
    rows = DAILY_PLAYS * 2
    today = date(2024, 3, 1)
    tiered_log.add(create_df(spark, PLAYS, rows))
    expected = to_multiset(
        tiered_log.read_range(at(8, month=2), date(2024, 2, 12)).drop("tier")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", stop)
        tiered_log.archive(today)
    assert to_multiset(tiered_log.rows()) == to_multiset((*row, "hot") for row in rows)
    for _ in range(2):
        tiered_log.archive(today)
        assert to_multiset(tiered_log.rows()) == to_multiset(
            (*row, "cold" if row[1] < at(10, "00:00", month=2) else "hot")
            for row in rows
        )
    assert (
        len(expected) == 5
        and to_multiset(
            tiered_log.read_range(at(8, month=2), date(2024, 2, 12)).drop("tier")
        )
        == expected
    )


def test_read_range_prunes_cold_partitions_outside_range(spark, store):
    def get_scanned_cold_months(df):
        return {
            file.split("stored_period=")[1][:7]
            for file in df.inputFiles()
            if "_cold/" in file
        }

    tiered_log = TieredLog(store, PLAYS, hot_days=20)
    inactive_row = (2, at(3, month=1), 7)
    today = date(2024, 3, 1)
    tiered_log.add(create_df(spark, PLAYS, DAILY_PLAYS), today)
    tiered_log.add(create_df(spark, PLAYS, [inactive_row]), today)
    hot_only_df, cross_tier_df = (
        tiered_log.read_range(date(2024, 2, start_day), date(2024, 2, 11))
        for start_day in (10, 9)
    )
    assert (
        get_scanned_cold_months(hot_only_df),
        get_scanned_cold_months(cross_tier_df),
    ) == (set(), {"2024-02"})
    opening_rows = [
        (*inactive_row, True, "cold"),
        (1, at(9, month=2), 209, True, "cold"),
    ]
    assert to_multiset(hot_only_df) == to_multiset(
        [*opening_rows, (1, at(10, month=2), 210, False, "hot")]
    )
    assert to_multiset(cross_tier_df.filter("is_opening")) == to_multiset(
        [opening_rows[0], (1, at(8, month=2), 208, True, "cold")]
    )


def test_documents_nest_ordered_tracks_and_overwrite_previous_export(spark, tmp_path):
    write_documents(
        create_feed_df(spark, [make_feed_row(at(1), playlist_id="gone")]), str(tmp_path)
    )
    observations = [
        (at(1), "left", 1),
        (at(2), "a", 0),
        (at(2), "b", 10),
        (at(2), "c", 2),
        (at(2), "c", 11),
    ]
    rows = [
        make_feed_row(timestamp, video_id=video_id, position=position)
        for timestamp, video_id, position in observations
    ]
    write_documents(create_feed_df(spark, rows), str(tmp_path))
    (document,) = [
        json.loads(line)
        for part_file in tmp_path.glob("*/*.json")
        for line in part_file.read_text().splitlines()
    ]
    positioned_tracks = [
        {"position": 2, "video_id": "c"},
        {"position": 10, "video_id": "b"},
    ]
    assert document["tracks"] == [*positioned_tracks, {"video_id": "a"}]


def test_repair_quarantines_every_removed_row(spark, store):
    valid_row = (1, 1, at(1), 5)
    conflicting_row = (1, 1, at(1), None)
    unchanged_row = (1, 1, at(2), 5)
    repaired_df = repair_log(
        store,
        create_df(
            spark,
            POSITIONS,
            [valid_row, valid_row, valid_row, conflicting_row, unchanged_row],
        ),
        POSITIONS,
    )
    assert (
        to_multiset(repaired_df)
        == to_multiset(repair_log(store, repaired_df, POSITIONS))
        == to_multiset([valid_row])
    )
    assert to_multiset(store.read(get_removed_table(POSITIONS))) == to_multiset(
        [(*valid_row, 2), (*conflicting_row, 1), (*unchanged_row, 1)]
    )


def test_deduplicate_ids_rewrites_dimension_and_log(spark, store):
    dimension_rows = [
        (1, "YOUTUBE", "v"),
        (3, "SPOTIFY", "v"),
        (4, None, "v"),
        (5, None, "v"),
        (2, "YOUTUBE", "v"),
    ]
    log_df = create_df(
        spark, POSITIONS, [(1, item_id, at(1), 1) for item_id in (1, 2, 2, 5, 99)]
    )
    assert to_multiset(
        deduplicate_ids(
            store,
            create_df(spark, MEDIA_ITEMS, dimension_rows),
            MEDIA_ITEMS,
            {POSITIONS: log_df},
        )
    ) == to_multiset([(2, 1)])
    assert to_multiset(store.read(get_repaired_table(MEDIA_ITEMS))) == to_multiset(
        dimension_rows[:-1]
    )
    assert to_multiset(store.read(get_repaired_table(POSITIONS))) == to_multiset(
        (1, item_id, at(1), 1) for item_id in (1, 1, 1, 5, 99)
    )


def test_rows_with_null_required_column_are_quarantined(spark, store):
    quarantine_incomplete_rows(
        {ARTISTS: create_df(spark, ARTISTS, [(1, ""), (2, None)])}, store
    )
    assert to_multiset(store.read(INCOMPLETE_ROWS)) == to_multiset(
        [("stored_artists", '{"id":2,"name":null}')]
    )


def test_detects_missing_position_anywhere_in_long_playlist(spark):
    gaps_by_playlist = {
        "none": [],
        "first": [1],
        "sixtieth": [60],
        "next": [61],
        "block": list(range(61, 121)),
        "last": [181],
    }
    rows = [
        make_feed_row(at(1), playlist_id=name, position=position, num_videos=181)
        for name, gaps in gaps_by_playlist.items()
        for position in range(200)
        if position not in gaps
    ]
    expected = [
        (name, date(2024, 3, 1), 181, 181 - len(gaps), gaps[0])
        for name, gaps in gaps_by_playlist.items()
        if gaps
    ]
    assert to_multiset(
        find_incomplete_crawls(create_feed_df(spark, rows))
    ) == to_multiset(expected)
