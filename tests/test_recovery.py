"""Tests for recovering records from truncated crawl files. All files are synthetic and deliberately corrupted."""

import json

from spinlog.model import LOGS, PLAYLISTS
from spinlog.plans.ingest.crawls import RECORDS, split_dead_letters
from spinlog.plans.ingest.incremental import merge_batch, stored_log
from spinlog.plans.ingest.logs import build_natural_key_log
from spinlog.plans.ingest.recovery import recover_truncated_files, replay_dead_letters
from spinlog.sources.crawl_files import (
    DEAD_LETTERS,
    select_all_records,
    repair_truncated_files,
    parse_crawl_files,
)
from tests.support import at, to_multiset, create_df, fetch_sql_rows

FILES_SCHEMA = "file_name string, content string"
EDGE_CASE_RECORDS = [
    r'{"title": "a } \" ] \\", "extra": {"list": [1, {"deep": []}, "x"]}}',
    r'{"title" :"🎶 é", "views": -1.5e+3, "a": true, "b": [false, null]}',
    "{ }",
]


def make_record(playlist: str, day: int = 1, **fields) -> dict:
    return {
        "playlist_id": playlist,
        "video_id": "v",
        "timestp": at(day).isoformat(),
        **fields,
    }


def count_records_per_file(spark, contents: dict[str, str]):
    repaired_df = repair_truncated_files(
        create_df(spark, FILES_SCHEMA, contents.items())
    )
    return dict(
        select_all_records(parse_crawl_files(repaired_df))
        .groupBy("file_name")
        .count()
        .collect()
    )


def test_truncation_at_any_offset_keeps_exactly_the_complete_records(spark):
    content = " [\n" + " ,\n".join(EDGE_CASE_RECORDS) + "\n]"
    expected = {
        str(offset): sum(record in content[:offset] for record in EDGE_CASE_RECORDS)
        for offset in range(len(content))
    }
    actual = count_records_per_file(
        spark, {offset: content[: int(offset)] for offset in expected}
    )
    assert actual == {offset: count for offset, count in expected.items() if count}


def test_unrepairable_files_yield_no_records(spark):
    malformed = [
        "[{}, 5",
        '[{}, "a',
        "[{}, nu",
        "[{}, [",
        "[{} {",
        "[{},]",
        "[{}] x",
        '[{}, {"a" 1',
        "[{}, {'a'",
    ]
    malformed += [
        '{"a": [{}',
        '[{"a" 1}, {',
        "[{}],[{}",
        "[1, {}",
        "[{}, {]",
        "<html>{}",
        "",
    ]
    assert (
        count_records_per_file(spark, {content: content for content in malformed}) == {}
    )


def test_recovered_records_are_merged_exactly_once(spark, store):
    records = [
        make_record("z"),
        make_record("a", views=5),
        make_record("a", 2, views="many"),
        make_record("a", views=5),
        make_record("lost"),
    ]
    files = {
        "whole": json.dumps([make_record("z")]),
        "cut": json.dumps(records)[:-9],
        "page": "<html>",
    }
    split_dead_letters(create_df(spark, FILES_SCHEMA, files.items()), store)
    merge_batch(store, store.read(RECORDS))

    assert to_multiset(
        recover_truncated_files(store).drop("video_id", "timestp")
    ) == to_multiset(
        [
            ("cut", 1, "known", "z"),
            ("cut", 2, "recovered", "a"),
            ("cut", 3, "rejected", None),
            ("cut", 4, "recovered", "a"),
            ("page", 0, "unreadable", None),
        ]
    )
    snapshot = store.snapshot()
    assert to_multiset(snapshot.read(PLAYLISTS)) == to_multiset(
        [(1, "YOUTUBE", "z"), (2, "YOUTUBE", "a")]
    )
    assert all(
        to_multiset(stored_log(snapshot, log))
        == to_multiset(build_natural_key_log(snapshot.read(RECORDS), log))
        for log in LOGS
    )
    expected_dead_letters = [
        ("cut", 3, "bad_type", "views"),
        ("page", 0, "malformed", None),
    ]
    assert to_multiset(snapshot.read(DEAD_LETTERS).drop("content")) == to_multiset(
        expected_dead_letters
    )
    assert (
        recover_truncated_files(store).count() == 1
        and store.snapshot().version == snapshot.version
    )


def test_replay_dead_letters_matches_reference_json_parser(spark, folders):
    expected = set()
    for name, content in fetch_sql_rows(
        "SELECT file_name, content FROM feed_files", folders["medium"]
    ):
        end_offsets = [
            len(content),
            *(end + 1 for end in reversed(range(len(content))) if content[end] == "}"),
        ]
        candidates = [content, *(content[:end] + "]" for end in end_offsets)]
        valid_json = next(
            (text for text in candidates if is_array_of_objects(text)), "[]"
        )
        if valid_json is not content:
            expected |= {
                (name, record_no)
                for record_no in range(1, len(json.loads(valid_json)) + 1) or [0]
            }
    assert to_multiset(
        replay_dead_letters(spark, folders["medium"]).select("file_name", "record_no")
    ) == to_multiset(expected)
    assert any(record_no for _, record_no in expected)


def is_array_of_objects(text: str) -> bool:
    try:
        return text.lstrip().startswith("[") and all(
            isinstance(item, dict) for item in json.loads(text)
        )
    except ValueError:
        return False
