"""Artist identity resolution tests on synthetic data with known ground truth."""

import pytest

from spinlog.functions.scripts import romanize
from spinlog.model import ARTISTS, ITEM_METADATA
from spinlog.plans.artists.identities import (
    resolve_artist_identities,
    resolve_regional_artists,
)
from spinlog.sources.dataset import PLAYLIST_FEED, REGIONAL_CATALOG, TRACK_CATALOG
from tests.support import (
    at,
    to_multiset,
    create_df,
    make_feed_row,
    fetch_sql_rows,
    write_data_folder,
)


def make_catalog_rows(artist, genre, title_prefix, num_tracks):
    return [
        (f"{title_prefix} {number}", artist, None, genre)
        for number in range(num_tracks)
    ]


CATALOG_ROWS = [
    *make_catalog_rows("Vela Noorani", "pop", "Harbour", 6),
    *make_catalog_rows("Vela Noorani", "Jazz", "Mistagged", 1),
    *make_catalog_rows("Vela Noorrani", "pop", "Single", 1),
    *make_catalog_rows("Bela Noorani", "metal", "Anvil", 5),
    *make_catalog_rows("Mira Sokolova", "folk", "Birch", 4),
    *make_catalog_rows("Hikari Mori", "pop", "Lantern", 4),
    *make_catalog_rows("Cover Band Five", "pop", "Lantern", 3),
    *make_catalog_rows("Cover Band Five", "pop", "Jukebox", 5),
    *make_catalog_rows("Arashi", "pop", "Storm", 2),
    *make_catalog_rows("Jon Ashgrove", "classical", "Etude", 5),
    *make_catalog_rows("Jon Ashgrove", "hip hop", "Block", 4),
    *make_catalog_rows("Salt & Cedar", "folk", "Porch", 3),
    (None, None),
]
FEED_ROWS = [
    ("VELA NOORANI", "Harbour 1"),
    ("The Noorani Véla", None),
    ("VelaNoorani", "Unreleased"),
    ("Vella Norani", "Harbour 2 (Live)"),
    ("Vela Noorani & Mira Sokolova feat. Salt & Cedar", "Together"),
    ("Salt & Cedar & Hikari Mori", "Duet"),
    ("Мира Соколова", "Другая"),
    ("Jon Ashgrove", "Block 1"),
    *[("森光", f"Lantern {number}") for number in range(4)],
    *[("あらし", f"Storm {number}") for number in range(2)],
]


@pytest.fixture(scope="module")
def resolved(spark, tmp_path_factory):
    tables = {
        TRACK_CATALOG: CATALOG_ROWS,
        PLAYLIST_FEED: [
            make_feed_row(at(1), artist_name=name, track_title=title)
            for name, title in FEED_ROWS
        ],
        ARTISTS: [(1, "ヒカリ モリ"), (2, "jon ashgrove"), (3, None)],
        ITEM_METADATA: [(1, at(1), None, "Etude 0", 2)],
    }
    return resolve_artist_identities(
        spark, write_data_folder(tmp_path_factory.mktemp("roster"), tables)
    ).collect()


def get_identity_ids(rows, credit, **filters):
    matching_rows = [
        row
        for row in rows
        if row.credit == credit and filters.items() <= row.asDict().items()
    ]
    assert matching_rows
    return {row.identity_id for row in matching_rows}


@pytest.mark.parametrize(
    "variant, artist",
    [
        *[
            (name, "Vela Noorani")
            for name in (
                "VELA NOORANI",
                "The Noorani Véla",
                "VelaNoorani",
                "Vella Norani",
            )
        ],
        ("Vela Noorrani", "Vela Noorani"),
        ("Мира Соколова", "Mira Sokolova"),
        ("ヒカリ モリ", "Hikari Mori"),
        ("森光", "Hikari Mori"),
        ("あらし", "Arashi"),
    ],
)
def test_name_variants_resolve_to_canonical_identity_and_name(
    resolved, variant, artist
):
    assert get_identity_ids(resolved, variant, artist_name=artist) == get_identity_ids(
        resolved, artist
    )


@pytest.mark.parametrize(
    "one, other", [("Bela Noorani", "Vela Noorani"), ("Cover Band Five", "Hikari Mori")]
)
def test_similar_name_or_shared_tracks_alone_do_not_merge_artists(resolved, one, other):
    assert get_identity_ids(resolved, one).isdisjoint(get_identity_ids(resolved, other))


@pytest.mark.parametrize(
    "credit, names",
    [
        (
            "Vela Noorani & Mira Sokolova feat. Salt & Cedar",
            ["Vela Noorani", "Mira Sokolova", "Salt & Cedar"],
        ),
        ("Salt & Cedar & Hikari Mori", ["Salt & Cedar", "Hikari Mori"]),
    ],
)
def test_splits_joint_credits_but_preserves_duo_names(resolved, credit, names):
    members = sorted(
        (row.member_no, row.member, {row.identity_id})
        for row in resolved
        if row.credit == credit
    )
    assert members == [
        (number, name, get_identity_ids(resolved, name))
        for number, name in enumerate(names, 1)
    ]


def test_same_name_artists_are_disambiguated_by_tracks(resolved):
    assert len(get_identity_ids(resolved, "Jon Ashgrove", source="catalog")) == 2
    assert get_identity_ids(
        resolved, "Jon Ashgrove", source="feed"
    ) == get_identity_ids(resolved, "Jon Ashgrove", genre="hip hop")
    assert get_identity_ids(resolved, "jon ashgrove") == get_identity_ids(
        resolved, "Jon Ashgrove", genre="classical"
    )


def test_romanize_converts_kana_to_hepburn(spark):
    expected = {
        "スピッツ": "supittsu",
        "ちゃんぷるー": "chanpuru",
        "きょうじゅ": "kyouju",
        "マッチ": "matchi",
        "フィウェ": "fiwe",
    }
    names_df = create_df(spark, "kana string", [(kana,) for kana in expected])
    assert to_multiset(names_df.select("kana", romanize("kana"))) == to_multiset(
        expected.items()
    )


def test_regional_listing_in_another_script_resolves_to_same_artist(spark, tmp_path):
    regional_rows = [
        (f"Birch {number}", "白樺", "folk", "XA") for number in range(1, 6)
    ]
    tables = {TRACK_CATALOG: CATALOG_ROWS, REGIONAL_CATALOG: regional_rows}
    rows = resolve_regional_artists(
        spark, write_data_folder(tmp_path, tables)
    ).collect()
    assert get_identity_ids(rows, "白樺", source="regional") == get_identity_ids(
        rows, "Mira Sokolova"
    )


def test_alias_resolves_to_artist_despite_unequal_track_counts(spark, tmp_path):
    catalog_rows = [
        *make_catalog_rows("Odile Varga", "pop", "Meadow", 40),
        *make_catalog_rows("草原", "pop", "Meadow", 4),
        *make_catalog_rows("Tomas Ferreira", "folk", "River", 4),
        *make_catalog_rows("大河", "folk", "River", 40),
        *make_catalog_rows("夜市", "pop", "Meadow", 3),
        *make_catalog_rows("夜市", "pop", "Market", 4),
    ]
    rows = resolve_regional_artists(
        spark, write_data_folder(tmp_path, {TRACK_CATALOG: catalog_rows})
    ).collect()
    assert get_identity_ids(rows, "草原") == get_identity_ids(rows, "Odile Varga")
    assert get_identity_ids(rows, "大河") == get_identity_ids(rows, "Tomas Ferreira")
    assert get_identity_ids(rows, "夜市").isdisjoint(
        get_identity_ids(rows, "Odile Varga")
    )


def test_every_non_blank_credit_is_resolved_once(spark, folders):
    sql = """
        SELECT 'feed' AS source, artist_name AS credit FROM playlist_feed
        UNION SELECT 'stored', name FROM stored_artists UNION SELECT 'catalog', artist FROM track_catalog"""
    rows = resolve_artist_identities(spark, folders["awkward"]).collect()
    assert {row[:2] for row in rows} == {
        row for row in fetch_sql_rows(sql, folders["awkward"]) if (row[1] or "").strip()
    }
    assert len(
        {(row.source, row.credit, row.member_no, row.identity_id) for row in rows}
    ) == len(rows)
    assert {row.identity_id for row in rows} == set(
        range(1, max(row.identity_id for row in rows) + 1)
    )
