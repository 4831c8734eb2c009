"""Test that surrogate IDs are dense, stable and consistent, without assuming a specific key-to-ID mapping."""

import pytest

from spinlog.model import ARTISTS, DIMENSIONS, PLAYLISTS
from spinlog.plans.ingest import dimensions
from spinlog.sources.dataset import read_feed
from tests.support import (
    at,
    to_multiset,
    create_feed_df,
    create_df,
    make_feed_row,
    fetch_sql_rows,
)

PARAMETRIZE_DATASETS = pytest.mark.parametrize("folder", ["small", "awkward", "empty"])
FEED_KEY_COLUMNS = {
    "playlists": "playlist_id",
    "users": "channel_id",
    "media_items": "video_id",
    "artists": "artist_name",
}


def get_distinct_keys(column, data_dir):
    return {
        key
        for (key,) in fetch_sql_rows(
            f"SELECT {column} FROM playlist_feed WHERE {column} IS NOT NULL", data_dir
        )
    }


@PARAMETRIZE_DATASETS
@pytest.mark.parametrize("name, column", FEED_KEY_COLUMNS.items())
def test_assigns_one_sequential_id_per_natural_key(
    spark, folders, folder, name, column
):
    rows = getattr(dimensions, f"dim_{name}")(spark, folders[folder]).collect()
    keys = get_distinct_keys(column, folders[folder])
    assert sorted(row.id for row in rows) == list(range(1, len(keys) + 1))
    assert to_multiset(row[1:] for row in rows) == to_multiset(
        (key,) if name == "artists" else ("YOUTUBE", key) for key in keys
    )


@PARAMETRIZE_DATASETS
def test_enriched_feed_preserves_rows_and_assigns_consistent_ids(
    spark, folders, folder
):
    rows = dimensions.enriched_feed(spark, folders[folder]).collect()
    id_to_key_column = {
        dimension.id_column: dimension.natural_column for dimension in DIMENSIONS
    }
    expected_sql = """
        SELECT playlist_name, artwork_url, views, num_videos, timestp, title, image_url, track_title, position,
            playlist_id, channel_id, video_id, artist_name
        FROM playlist_feed WHERE playlist_id IS NOT NULL AND video_id IS NOT NULL"""
    rows_without_ids = [
        [value for name, value in row.asDict().items() if name not in id_to_key_column]
        for row in rows
    ]
    assert to_multiset(rows_without_ids) == to_multiset(
        fetch_sql_rows(expected_sql, folders[folder])
    )
    for (id_column, key_column), feed_column in zip(
        id_to_key_column.items(), FEED_KEY_COLUMNS.values()
    ):
        pairs = {(row[key_column], row[id_column]) for row in rows} - {(None, None)}
        ids = {id_ for _, id_ in pairs}
        assert len(pairs) == len(ids) == len({key for key, _ in pairs} - {None})
        assert ids <= set(
            range(1, len(get_distinct_keys(feed_column, folders[folder])) + 1)
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_enrichment_is_unchanged_when_dimensions_exceed_broadcast_threshold(
    cluster_like, folders, broadcast_bytes
):
    feed_df = read_feed(cluster_like, folders["awkward"])
    feed_df = feed_df.union(
        create_feed_df(
            cluster_like, [make_feed_row(at(1), views=views) for views in range(600)]
        )
    )
    assert to_multiset(
        dimensions.enrich_with_ids(feed_df, broadcast_bytes)
    ) == to_multiset(dimensions.enrich_with_ids(feed_df))


@PARAMETRIZE_DATASETS
def test_upsert_preserves_existing_ids_and_continues_from_max_id(
    spark, folders, folder
):
    data_dir = folders[folder]
    report = dimensions.upsert_dimensions(spark, data_dir).collect()
    for name, column in FEED_KEY_COLUMNS.items():
        rows = [row for row in report if row.dimension == name]
        existing_rows = fetch_sql_rows(f"FROM stored_{name} ORDER BY id DESC", data_dir)
        min_id_by_key = {
            row[-1]: row[0]
            for row in existing_rows
            if name == "artists" or row[1] == "YOUTUBE"
        }
        assert to_multiset(row[1:3] for row in rows) == to_multiset(
            (key, min_id_by_key.get(key)) for key in get_distinct_keys(column, data_dir)
        )
        assert all(row.id == row.stored_id for row in rows if row.stored_id is not None)
        new_id_offsets = sorted(
            row.id - (existing_rows[0][0] if existing_rows else 0)
            for row in rows
            if row.stored_id is None
        )
        assert new_id_offsets == list(range(1, len(new_id_offsets) + 1))


def test_add_dimension_members_is_idempotent_and_preserves_existing_rows(spark, store):
    existing_rows = [(7, "SPOTIFY", "p"), (3, None, None)]
    feed_df = create_feed_df(spark, [make_feed_row(at(1), artist_name="")])
    with store.transaction() as txn:
        txn.append(PLAYLISTS, create_df(spark, PLAYLISTS, existing_rows))
    for _ in range(2):
        with store.transaction() as txn:
            dimensions.add_dimension_members(txn, feed_df)
        assert to_multiset(store.read(PLAYLISTS)) == to_multiset(
            [*existing_rows, (8, "YOUTUBE", "p")]
        )
        assert to_multiset(store.read(ARTISTS)) == to_multiset([(1, "")])
