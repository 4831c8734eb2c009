"""Tests for ingesting crawl files into CSV and the database, through both the Python API and the CLI.

All crawl files here, including the malformed ones, and the password in one connection string are synthetic test data.
"""

import json

import pytest

from spinlog import model
from spinlog.cli import main
from spinlog.operators.constraints import ConstraintViolation, validate_constraints
from spinlog.plans.ingest.crawls import RECORDS, ingest, split_dead_letters
from spinlog.plans.ingest.normalize import convert, normalize
from spinlog.plans.ingest.publish import load_catalog, publish, get_rejects_table
from spinlog.plans.matching.by_pattern import match_files
from spinlog.plans.matching.workflow import ingest_and_match
from spinlog.session import CHECKPOINT_SETTING
from spinlog.sources.crawl_files import (
    DEAD_LETTERS,
    dead_letters,
    parse_crawl_files,
    read_crawl_files,
)
from spinlog.sources.csv_tables import (
    read_catalog_csv,
    read_csv,
    read_export,
    write_csv,
    write_export,
)
from spinlog.sources.database import (
    LakeDatabase,
    connect,
    build_create_table_sql,
    parse_jdbc_connection,
    create_scratch_database,
)
from tests.support import (
    at,
    to_multiset,
    create_feed_df,
    create_df,
    make_feed_row,
    with_scan_counter,
)

SAMPLE_RECORD = {
    "playlist_id": "p",
    "video_id": "v",
    "timestp": "2024-03-01T12:00:00.5",
    "title": "Ночь %",
    "artist_name": "Élan",
}
VALID_TABLE_ROWS = {
    model.PLAYLISTS: [(1, "YOUTUBE", "p"), (2, "SPOTIFY", "p")],
    model.MEDIA_ITEMS: [(1, "YOUTUBE", "")],
    model.PLAYLIST_METADATA: [(1, at(1), "name", None, None, 3)],
    model.PLAYS: [(1, at(1), 2**40)],
}


@pytest.fixture
def inbox(tmp_path):
    files = {
        "good +1.json": "\ufeff"
        + json.dumps(
            [SAMPLE_RECORD, {**SAMPLE_RECORD, "video_id": "w", "title": None}], indent=4
        ),
        "mixed.json": json.dumps(
            [
                {**SAMPLE_RECORD, "playlist_id": "unfit", "views": "many"},
                {"playlist_id": "keyless"},
            ]
        ),
        "cut.json": json.dumps([SAMPLE_RECORD, SAMPLE_RECORD])[:-20],
    }
    (tmp_path / "inbox").mkdir()
    for name, content in files.items():
        (tmp_path / "inbox" / name).write_text(content, encoding="utf-8")
    return str(tmp_path / "inbox")


def create_tables_with_extra_rows(spark, extra_rows):
    return {
        table: create_df(
            spark, table, VALID_TABLE_ROWS.get(table, []) + extra_rows.get(table, [])
        )
        for table in model.TABLES
    }


def test_each_metadata_change_is_logged_with_correct_ids(spark):
    states = [
        (at(1), "Morning", "sun.jpg", "ann", 1),
        (at(2), "Evening", "sun.jpg", "ann", 1),
        (at(3), "Evening", "moon.jpg", "ann", 1),
        (at(4), "Evening", "moon.jpg", "ann", 2),
        (at(5, "08:00"), "Evening", "moon.jpg", "bo", 2),
        (at(5, "09:00"), "Evening", "moon.jpg", "cy", 2),
        (at(6), "Evening", "moon.jpg", None, 2),
    ]
    columns = ["playlist_name", "artwork_url", "channel_id", "num_videos"]
    tables = normalize(
        create_feed_df(
            spark,
            [
                make_feed_row(timestamp, **dict(zip(columns, values)))
                for timestamp, *values in states
            ],
        )
    )
    user_ids = {row.source_id: row.id for row in tables[model.USERS].collect()}
    del states[4]
    expected = [
        (1, timestamp, name, cover_url, user_ids.get(owner), num_videos)
        for timestamp, name, cover_url, owner, num_videos in states
    ]
    assert user_ids.keys() == {"ann", "bo", "cy"}
    assert to_multiset(tables[model.PLAYLIST_METADATA]) == to_multiset(expected)
    assert to_multiset(tables[model.POSITIONS]) == to_multiset([(1, 1, at(1), None)])
    assert all(dict(df.dtypes) == table.columns for table, df in tables.items())


def test_converting_empty_feed_overwrites_all_tables_with_header_only_csv(
    spark, tmp_path
):
    export_dir = tmp_path / "new" / "export"
    convert(create_feed_df(spark, [make_feed_row(at(1))]), str(export_dir))
    convert(create_feed_df(spark, []), str(export_dir))
    assert all(df.isEmpty() for df in read_export(spark, str(export_dir)).values())
    headers = {",".join(table.columns) + "\n" for table in model.TABLES}
    assert {
        part_file.read_text() for part_file in export_dir.glob("*/*.csv")
    } == headers


def test_ingest_loads_exported_tables_and_writes_dead_letters(
    spark, inbox, database, tmp_path
):
    export_dir = str(tmp_path / "export")
    report_df = ingest(spark, inbox, "PLAYLIST_YOUTUBE", export_dir, database)
    assert [count for _, count, _ in sorted(report_df.collect())] == [
        1,
        2,
        2,
        1,
        1,
        2,
        2,
        0,
    ]
    assert all(
        to_multiset(database.read(table)) == to_multiset(df)
        for table, df in read_export(spark, export_dir).items()
    )
    assert {row.source_id for row in database.read(model.PLAYLISTS).collect()} == {
        "p",
        "keyless",
    }
    dead_letters_df = read_csv(spark, export_dir, DEAD_LETTERS).drop("content")
    assert to_multiset(dead_letters_df) == to_multiset(
        [("cut.json", 0, "malformed", None), ("mixed.json", 1, "bad_type", "views")]
    )


@pytest.mark.parametrize(
    "wrong, complaint",
    [
        ({"source_path": "/no/such/folder"}, "no such input"),
        ({"ingestor_type": "ALBUM_SPOTIFY"}, "ingestor type"),
        ({"granularity": "week"}, "granularity"),
        ({"database": "mystery://host"}, "connection"),
    ],
)
def test_ingest_rejects_invalid_arguments_before_writing(
    spark, inbox, tmp_path, wrong, complaint
):
    valid_kwargs = {
        "source_path": inbox,
        "ingestor_type": "PLAYLIST_YOUTUBE",
        "database": f"parquet:{tmp_path}/lake",
    }
    with pytest.raises(ValueError, match=complaint):
        ingest(
            spark, output_folder=str(tmp_path / "export"), **{**valid_kwargs, **wrong}
        )
    assert [path.name for path in tmp_path.iterdir()] == ["inbox"]


def test_dead_letters_are_counted_and_can_be_reparsed(spark, inbox, store):
    counts = split_dead_letters(read_crawl_files(spark, inbox), store)
    assert counts == {"malformed": 1, "bad_type": 1, "missing_required": 1}
    valid_df = store.read(RECORDS).select("file_name", "record_no", "timestp", "title")
    timestamp = at(1, "12:00:00.5")
    assert to_multiset(valid_df) == to_multiset(
        [("good +1.json", 1, timestamp, "Ночь %"), ("good +1.json", 2, timestamp, None)]
    )
    dead_letters_df = store.read(DEAD_LETTERS)
    assert to_multiset(
        dead_letters(parse_crawl_files(dead_letters_df)).drop("record_no")
    ) == to_multiset(dead_letters_df.drop("record_no"))


@pytest.mark.parametrize("below", ["", "/*/*.json"])
def test_reads_all_nested_files_and_preserves_numeric_literals(spark, tmp_path, below):
    numeric_json = '[{"title": 20240318.5, "track_title" : 1.50, "artist_name":-1E3, "image_url": ",\\"title\\":1.0}"}]'
    for name, content in {
        "x/crawl.json": numeric_json,
        "y %2/crawl.json": json.dumps([SAMPLE_RECORD]),
        "x/é +.json": "",
    }.items():
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_text(content)
    records_df = parse_crawl_files(read_crawl_files(spark, f"{tmp_path}/in box{below}"))
    assert to_multiset(
        records_df.select(
            "file_name", "reason", "title", "track_title", "artist_name", "image_url"
        )
    ) == to_multiset(
        [
            (
                "x/crawl.json",
                "missing_required",
                "20240318.5",
                "1.50",
                "-1E3",
                ',"title":1.0}',
            ),
            ("y %2/crawl.json", None, "Ночь %", None, "Élan", None),
            ("x/é +.json", "malformed", None, None, None, None),
        ]
    )


def test_normalization_scans_feed_three_times(spark, tmp_path):
    feed_df, scan_count = with_scan_counter(
        create_feed_df(spark, [make_feed_row(at(1))])
    )
    convert(feed_df, str(tmp_path))
    assert scan_count.value == 3


def test_matching_from_database_equals_matching_from_files(spark, inbox, tmp_path):
    catalog_path = tmp_path / "catalog.csv"
    export_dir = str(tmp_path / "export")
    lake_url = f"parquet:{tmp_path}/lake"
    with pytest.raises(ValueError, match="no such input"):
        ingest_and_match(spark, inbox, str(catalog_path), export_dir, lake_url)
    assert [path.name for path in tmp_path.iterdir()] == ["inbox"]
    catalog_path.write_text(
        "track,artist,isrc\n" + "НОЧЬ 2,éla_,X\n" * 2, encoding="utf-8"
    )
    matches = to_multiset(
        ingest_and_match(spark, inbox, str(catalog_path), export_dir, lake_url)
    )
    assert matches == to_multiset(match_files(spark, export_dir, str(catalog_path)))
    assert matches == to_multiset([("éla_", "Élan", "НОЧЬ 2", None, "Ночь %")] * 2)


def test_malformed_jsonl_line_does_not_affect_other_lines(spark, tmp_path):
    (tmp_path / "feed.jsonl").write_text(
        "\n".join(
            [
                json.dumps(SAMPLE_RECORD),
                '{"playlist_id": ',
                "",
                json.dumps(SAMPLE_RECORD),
            ]
        )
    )
    records_df = parse_crawl_files(
        read_crawl_files(spark, str(tmp_path / "feed.jsonl"))
    )
    assert to_multiset(records_df.select("video_id", "reason")) == to_multiset(
        [("v", None), (None, "malformed"), ("v", None)]
    )


@pytest.mark.parametrize(
    "table, row, rule",
    [
        (model.PLAYLISTS, (1, "YOUTUBE", "q"), "playlists: primary key"),
        (model.PLAYLISTS, (3, "YOUTUBE", "p"), "playlists: natural key"),
        (model.USERS, (1, "youtube", "u"), "users: source"),
        (model.ARTISTS, (1, None), "artists: required columns"),
        (model.PLAYS, (1, at(1), 5), "playlist_plays_log: primary key"),
        (model.PLAYS, (1, None, 5), "playlist_plays_log: required columns"),
        (
            model.POSITIONS,
            (1, 9, at(1), 1),
            "playlist_positions_log: media_item_id in media_items",
        ),
    ],
)
def test_each_constraint_violation_raises(spark, table, row, rule):
    with pytest.raises(ConstraintViolation, match=rf"^{rule} \(1\)$"):
        validate_constraints(create_tables_with_extra_rows(spark, {table: [row]}))


def test_publish_quarantines_rejected_rows_with_reasons(
    spark, database, store, tmp_path
):
    expected_rejects = {
        model.PLAYLISTS: [
            (3, "YOUTUBE", "p", "duplicate_natural_key", 1),
            (4, "", "q", "unknown_source", 1),
            (5, "YOUTUBE", None, "missing_required", 1),
        ],
        model.PLAYS: [
            (3, at(2), 5, "unknown_playlist_id", 1),
            (1, at(1), 2**40, "duplicate_primary_key", 2),
        ],
        model.POSITIONS: [
            (1, None, at(1), 1, "missing_required", 2),
            (1, 1, None, 1, "missing_required", 1),
        ],
        model.PLAYLIST_METADATA: [
            (1, at(1), "other", None, 8, 3, "unknown_user_id", 1)
        ],
    }
    extra_rows = {
        table: [row[:-2] for row in rows for _ in range(row[-1])]
        for table, rows in expected_rejects.items()
    }
    write_export(spark, create_tables_with_extra_rows(spark, extra_rows), str(tmp_path))
    publish(spark, str(tmp_path), database, store)
    for table in model.TABLES:
        assert to_multiset(database.read(table)) == to_multiset(
            VALID_TABLE_ROWS.get(table, [])
        )
        assert to_multiset(store.read(get_rejects_table(table))) == to_multiset(
            expected_rejects.get(table, [])
        )


def test_parquet_database_rejects_existing_ids(spark, tmp_path):
    lake = connect(spark, f"parquet:{tmp_path}")
    tables = create_tables_with_extra_rows(spark, {})
    lake.load(tables)
    with pytest.raises(ValueError, match="already has"):
        lake.load(tables)
    assert to_multiset(lake.read(model.PLAYS)) == to_multiset(
        VALID_TABLE_ROWS[model.PLAYS]
    )


def test_csv_has_header_and_escapes_quotes_by_doubling(spark, tmp_path):
    df = create_df(
        spark,
        model.ITEM_METADATA,
        [(2**62, at(1, "12:00:00.12"), ' say "hi"\\', "", None, "NA")],
    )
    write_csv(df.coalesce(1), str(tmp_path), model.ITEM_METADATA)
    (part_file,) = tmp_path.glob("media_item_metadata.csv/*.csv")
    expected_line = f'{2**62},2024-03-01 12:00:00.120000," say ""hi""\\","",,NA'
    assert part_file.read_text().splitlines() == [
        ",".join(model.ITEM_METADATA.columns),
        expected_line,
    ]


def test_csv_timestamps_allow_short_or_missing_fractional_seconds(spark, tmp_path):
    time_strings = ["02:30:00", "02:30:00.5", "02:30:00.12345"]
    lines = [
        "playlist_id,ingest_timestamp,plays",
        *[f"1,2024-03-10 {time_str}," for time_str in time_strings],
    ]
    (tmp_path / "playlist_plays_log.csv").write_text("\n".join(lines))
    assert to_multiset(read_csv(spark, str(tmp_path), model.PLAYS)) == to_multiset(
        (1, at(10, time_str), None) for time_str in time_strings
    )


def test_load_catalog_selects_columns_by_name_and_appends(spark, database, tmp_path):
    (tmp_path / "catalog.csv").write_bytes(
        b'isrc,year,artist,track\r\n007,1999,NA,"a,b"\r\n,,,\r\n'
    )
    for _ in range(2):
        load_catalog(spark, str(tmp_path / "catalog.csv"), database)
    assert to_multiset(database.read(model.ISRC_LOOKUP)) == to_multiset(
        [("a,b", "NA", "007"), (None, None, None)] * 2
    )


def test_catalog_missing_required_column_is_rejected(spark, tmp_path):
    (tmp_path / "catalog.csv").write_text("track,artist\na,b\n")
    with pytest.raises(ValueError, match="lacks isrc"):
        read_catalog_csv(spark, str(tmp_path / "catalog.csv"))


def test_parses_connection_strings(spark, tmp_path):
    properties = {"user": "ann", "password": "p@ss", "stringtype": "unspecified"}
    jdbc_connection = parse_jdbc_connection(
        "postgresql://ann:p%40ss@db.example:5432/music"
    )
    assert jdbc_connection == ("jdbc:postgresql://db.example:5432/music", properties)
    assert isinstance(connect(spark, f"parquet:{tmp_path}"), LakeDatabase)


def test_postgresql_ddl_has_expected_constraints_and_names():
    assert build_create_table_sql(model.USERS, "jdbc:postgresql:music") == (
        'create table users ("id" bigint not null, "source" varchar not null, "source_id" varchar not null, '
        """primary key ("id"), check ("source" in ('YOUTUBE', 'SPOTIFY')), unique ("source", "source_id"))"""
    )
    assert '"name" varchar, "cover_url" varchar' in build_create_table_sql(
        model.PLAYLIST_METADATA, "jdbc:postgresql:music"
    )
    assert "media_cover_url" not in build_create_table_sql(
        model.ITEM_METADATA, "jdbc:postgresql:music"
    )


def test_cli_end_to_end_from_crawl_files_to_matches(spark, inbox, tmp_path):
    url = create_scratch_database(spark, []).url
    (tmp_path / "catalog.csv").write_text(
        "track,artist,isrc\nНОЧЬ 2,éla_,X\nНОЧЬ 2,Elan,Y\n", encoding="utf-8"
    )
    main(["create-tables", url])
    main(["ingest", inbox, "PLAYLIST_YOUTUBE", str(tmp_path / "export"), url])
    main(["load-catalog", str(tmp_path / "catalog.csv"), url])
    main(["match", url, "--output", str(tmp_path / "matches")])
    assert to_multiset(spark.read.parquet(str(tmp_path / "matches"))) == to_multiset(
        [("éla_", "Élan", "НОЧЬ 2", None, "Ночь %")]
    )


def test_cli_runs_individual_steps_without_database_server(spark, inbox, tmp_path):
    feed_path, export_dir, catalog_path, matches_path = (
        str(tmp_path / name) for name in ("feed", "export", "catalog.csv", "matches")
    )
    (tmp_path / "catalog.csv").write_text(
        "track,artist,isrc\nночь 3,%,X\n", encoding="utf-8"
    )
    main(["parse", inbox, "--output", feed_path])
    main(["convert", feed_path, export_dir, "--granularity", "week"])
    main(["publish", export_dir, f"parquet:{tmp_path}/lake", str(tmp_path / "rejects")])
    main(["match-files", export_dir, catalog_path, "--output", matches_path])
    assert connect(spark, f"parquet:{tmp_path}/lake").read(model.POSITIONS).count() == 3
    assert to_multiset(spark.read.parquet(matches_path)) == to_multiset(
        [("%", "Élan", "ночь 3", None, "Ночь %")]
    )


def test_scratch_database_uses_shared_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert create_scratch_database(spark).folder.startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_cli_lists_and_runs_named_queries(spark, folders, capsys):
    main(["list"])
    assert "check_source_domain" in capsys.readouterr().out
    main(["run", "check_source_domain", folders["awkward"]])
    assert "youtube" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "no_such_query", folders["awkward"]])
    assert "unknown query" in capsys.readouterr().err
