"""A small edge-case dataset with ties, nulls, duplicates, boundary timestamps and adversarial strings.

All data is synthetic, including the deliberately malformed files.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, time, timedelta

from spinlog import model
from spinlog.model import Table
from spinlog.sources.dataset import (
    FEED_FILES,
    MATCH_REVIEWS,
    PLAYLIST_FEED,
    TRACK_CATALOG,
)

PLAYLIST_IDS = [None, "", "p", "p ", "P", "é", "é", "🎶", "￮", "a,b", 'q"', "NA"]
VIDEO_IDS = [None, "", "v", "V", " v", "w\nx", "🎵", "￮", *[f"v{i}" for i in range(14)]]
TEXTS = [
    *[None, "", " ", "NA", "a", "A", " a ", "#1", "🎶", "\t"],
    *['say "hi", ok', "two\nlines", "cr\r\nlf", "back\\", "\\N", '"\0,\0'],
]
TITLES = [
    *[
        None,
        "",
        " ",
        "()",
        "%",
        "_",
        "__",
        "%%_",
        "\\",
        "\\%",
        "\\\\",
        "a",
        "ab",
        "ba",
        "x" * 3000,
        "x" * 2999 + "y",
    ],
    *[
        "Night Drive",
        "night drive",
        " Night Drive ",
        "Night Drive (Live)",
        "Night-Drive!",
        "Nigt Drive",
        "Nigt Driv",
    ],
    *["Night%", "%Drive", "%ght%ri%", "Night_Drive", "Night\nDrive"],
    *["Night\\ Drive", "Night Drive\\", "Night [a) Drive"],
    *[
        "100%",
        "100 pure",
        "100\\%",
        "a.c",
        "abc",
        "a_c",
        "a🎶c",
        "a🎶%",
        "Ночь",
        "НОЧЬ",
        "Ночи",
        "Café",
        "Cafe",
        "(x",
    ],
    *[
        "Vela Noor - Night Drive (Official)",
        "vela noor – Café - Live",
        " - Café",
        "Vela Noor - ",
        "Nobody - [Intro]",
    ],
]
NAMES = [
    *[
        None,
        "",
        " ",
        "The",
        "!!!",
        "%",
        "Vela_Noor",
        "Vela%",
        "AC\\DC",
        "ACDC",
        "NA",
        "ÉLAN",
        "élan",
        "Elan",
        "Ёж",
    ],
    *["Vela Noor"] * 8,
    *[
        "vela noor",
        " Vela Noor ",
        "Noor, Vela",
        "The Vela Noor",
        "Vela Noors",
        "Vela Nöors",
        "Vela Noo",
        "Bela Nöors",
    ],
    *[
        "Vela Noor FEAT. Élan",
        "Élan x Vela Noor & Ёж",
        "a x x b",
        "Élan,, Élan ft. ",
        "Max Featuring",
    ],
]
CODES = [None, "", "N/A", "XAAAA240000", "XAAAA2400001\n", "xa-aaa-24-00001"]
CODES += [f"XAAAA24000{serial:02d}" for serial in range(30)]
PLAYS = [None, 0, 0, 5, 100, 250, 1000, -3, 2**40]
POSITION_VALUES = [None, -1, 0, 1, 1, 2, 2, 3, 4, 10, 11, 60, 61, 2**31 - 1]
TIMES_OF_DAY = [
    time(0),
    time(0, 1),
    time(0, 2, 0, 1),
    time(2, 30),
    time(12),
    time(12, 0, 0, 120_000),
    time.max,
]
INGEST_DELAYS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (-1, 0, 0, 1, 24, 48)
    for micros in (0, 1)
]
FEED_DATES = [date(2024, 2, day) for day in (25, 26, 29)] + [
    date(2024, 3, day) for day in (1, 3, 4, 10, 11)
]
STORED_DATES = [
    *[
        date(2022, 8, 30),
        date(2023, 2, 18),
        date(2023, 2, 19),
        date(2023, 10, 31),
        date(2023, 11, 1),
    ],
    *[
        date(2023, 11, 20),
        date(2023, 11, 21),
        date(2023, 12, 15),
        date(2023, 12, 31),
        date(2024, 1, 1),
    ],
    *[date(2024, 2, day) for day in range(1, 21)],
]
MALFORMED_FILES = [
    *["", " ", "[", "null", "{}", '{"error": "busy"}', "<html>"],
    *["[1]", "[null]", "[[]]", "[{}] x", "[{},]", "[],[]"],
]
INVALID_FIELD_VALUES = {
    "views": ["12", "-7", "1,200 plays", "", 1.5, True, 2**63, str(2**63 - 1), [1]],
    "num_videos": ["3", " 3", 2**31, {}],
    "position": ["#1", 2.0, "4", "4\n"],
    "timestp": [
        "",
        "just now",
        "2024-02-30T00:00:00",
        "2024-03-01 10:00:00",
        "2024-03-01T10:00:00Z",
        17,
    ],
    "track_title": [1999, False, {"a": [1, 2]}],
    "crawler": [{"title": "worker", "views": "many"}],
}


def generate_edge_case_tables(seed: int) -> dict[Table, list]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp(days: list[date]) -> datetime:
        return datetime.combine(choice(days), choice(TIMES_OF_DAY))

    def make_feed_row() -> dict:
        event_time = random_timestamp(FEED_DATES)
        playlist_fields = [
            choice(PLAYLIST_IDS),
            choice(TEXTS),
            choice([None, "c"]),
            choice([None, "", "u", "U"]),
            choice(PLAYS),
        ]
        video_fields = [
            choice(VIDEO_IDS),
            choice(TEXTS),
            choice(NAMES),
            choice([None, "i"]),
            choice(TITLES),
            choice(POSITION_VALUES),
        ]
        snapshot_fields = [
            choice([None, -1, 0, 2, 4, 61]),
            choice([event_time] * 20 + [None]),
        ]
        return dict(
            zip(
                PLAYLIST_FEED.columns,
                [
                    *playlist_fields,
                    *snapshot_fields,
                    *video_fields,
                    event_time + choice(INGEST_DELAYS),
                ],
            )
        )

    def with_new_timestamps(row: dict) -> dict:
        event_time = random_timestamp(FEED_DATES)
        return {
            **row,
            "timestp": event_time,
            "received_at": event_time + choice(INGEST_DELAYS),
        }

    def make_raw_record() -> dict:
        fields = {
            name: value
            for name, value in make_feed_row().items()
            if rng.random() < 0.95
        }
        return fields | {
            name: choice(values)
            for name, values in INVALID_FIELD_VALUES.items()
            if rng.random() < 0.1
        }

    def make_crawl_file() -> str:
        records = [make_raw_record() for _ in range(rng.randrange(20))]
        return json.dumps(
            records,
            default=datetime.isoformat,
            indent=choice([None, 2]),
            ensure_ascii=choice([True, False]),
        )

    def with_duplicates(rows: list) -> list:
        return rows + rng.choices(rows, k=len(rows) // 5)

    def make_dimension_rows(natural_keys: list, num_rows: int) -> list:
        sources = [None, "", "youtube", "SPOTIFY", *["YOUTUBE"] * 12]
        return [
            (row_id, choice(sources), choice(natural_keys))
            for row_id in rng.sample(range(num_rows + 2), num_rows)
        ]

    def make_log_rows(num_rows: int, key_ranges: list[int], *value_pools: list) -> list:
        rows = [
            (
                *map(rng.randrange, key_ranges),
                random_timestamp(STORED_DATES),
                *map(choice, value_pools),
            )
            for _ in range(num_rows)
        ]
        return with_duplicates(rows)

    feed_rows = [make_feed_row() for _ in range(500)]
    file_contents = with_duplicates([make_crawl_file() for _ in range(30)]) + [
        "[]",
        " [ {} ]\n",
        *MALFORMED_FILES,
    ]
    noon_timestamps = [datetime.combine(day, time(12)) for day in STORED_DATES]
    linear_plays_with_spike = [
        (20, ts, 30 * ts.toordinal() + 9000 * (ts.day == 15)) for ts in noon_timestamps
    ]
    genres = [None, "", "pop", "Pop", "rock", "unknown"]
    return {
        PLAYLIST_FEED: with_duplicates(
            feed_rows + [with_new_timestamps(row) for row in feed_rows]
        ),
        FEED_FILES: [
            (f"crawl {i}.json", random_timestamp(FEED_DATES), content)
            for i, content in enumerate(file_contents)
        ],
        TRACK_CATALOG: with_duplicates(
            [
                (choice(TITLES), choice(NAMES), choice(CODES), choice(genres))
                for _ in range(150)
            ]
            + [()]
        ),
        MATCH_REVIEWS: [
            (
                review_id,
                random_timestamp(STORED_DATES),
                *map(
                    choice, [TITLES, TITLES, NAMES, TITLES, NAMES, [None, True, False]]
                ),
            )
            for review_id in range(60)
        ],
        model.PLAYLISTS: make_dimension_rows(PLAYLIST_IDS, 12),
        model.USERS: make_dimension_rows([None, "", "u", "U", "x"], 5),
        model.MEDIA_ITEMS: make_dimension_rows(VIDEO_IDS, 60),
        model.ARTISTS: list(zip(rng.sample(range(len(NAMES) + 2), len(NAMES)), NAMES)),
        model.PLAYLIST_METADATA: make_log_rows(
            400, [8], [None, "", "a\n"], [None, "c"], [None, 1, 2, 9], [None, 3]
        ),
        model.PLAYS: make_log_rows(900, [14], PLAYS) + linear_plays_with_spike,
        model.POSITIONS: make_log_rows(900, [3, 4], [None, 0, 1, 2])
        + make_log_rows(400, [14, 62], POSITION_VALUES),
        model.ITEM_METADATA: make_log_rows(
            200, [120], TITLES, TITLES, [None] * 9 + list(range(len(NAMES))), TEXTS
        )
        + make_log_rows(200, [2], [None, "a"], [None], [None, 1], [None, ""]),
    }
