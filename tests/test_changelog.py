"""Test change logs and other time-ordered operators."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinlog.operators.changelog import build_change_log, log_difference
from spinlog.operators.timeline import as_of_join, add_sequence_columns
from tests.support import at, to_multiset, create_df, nulls_lowest

SCHEMA = "key string, ingest_timestamp timestamp_ntz, value string"
TIMESTAMPS = st.sampled_from(
    [
        at(day, time_of_day)
        for day in (9, 10, 11, 13)
        for time_of_day in ("00:00", "02:30", "23:59:59.999999")
    ]
)


def reference_change_log(rows):
    """Return the latest row per key and day, skipping rows whose values match the key's last logged row."""
    changes, state = [], {}
    for (key, _), daily_rows in groupby(
        sorted(rows, key=nulls_lowest), lambda row: (row[0], row[1].date())
    ):
        *_, latest = daily_rows
        if key not in state or state[key] != latest[2:]:
            changes.append(latest)
            state[key] = latest[2:]
    return changes


@pytest.mark.parametrize(
    "seen, kept",
    [
        ([(at(1), "A"), (at(2), "A"), (at(3), "B"), (at(4), "A")], [0, 2, 3]),
        ([(at(1), None), (at(2), None), (at(3), "A"), (at(4), None)], [0, 2, 3]),
        ([(at(1), "A"), (at(2, "08:00"), "B"), (at(2, "09:00"), "A")], [0]),
        ([(at(1), "A"), (at(3), "A")], [0]),
        ([(at(1, "23:59:59.999999"), "A"), (at(2, "00:00"), "B")], [0, 1]),
        ([(at(1), "B"), (at(1), None), (at(1), "A")], [0]),
    ],
    ids=[
        "returning value",
        "nulls",
        "undone within a day",
        "absence",
        "midnight",
        "tie",
    ],
)
def test_change_log_keeps_only_end_of_day_changes(spark, seen, kept):
    rows = [("k", *row) for row in seen]
    assert to_multiset(
        build_change_log(create_df(spark, SCHEMA, rows), ["key"], ["value"])
    ) == to_multiset(rows[index] for index in kept)


@pytest.mark.parametrize(
    "kind, values",
    [
        ("string", ["", "a", "🎶", "￮"]),
        ("int", [-(2**31), -1, 0, 2**31 - 1]),
        ("bigint", [-(2**63), 0, 2**63 - 1]),
    ],
)
@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_change_log_matches_reference_and_is_idempotent(spark, kind, values, data):
    row_strategy = st.tuples(
        st.sampled_from("abc"), TIMESTAMPS, st.sampled_from([None, *values])
    )
    rows = data.draw(st.lists(row_strategy, min_size=30, max_size=80))
    input_df = create_df(spark, SCHEMA.replace("value string", f"value {kind}"), rows)
    log_df = build_change_log(
        input_df.repartition(data.draw(st.integers(1, 5))), ["key"], ["value"]
    )
    assert (
        to_multiset(log_df)
        == to_multiset(reference_change_log(rows))
        == to_multiset(build_change_log(log_df, ["key"], ["value"]))
    )


def test_rejects_unknown_granularity(spark):
    with pytest.raises(ValueError, match="granularity"):
        build_change_log(create_df(spark, SCHEMA, []), ["key"], ["value"], "fortnight")


def test_log_difference_returns_inserts_and_deletes(spark):
    unchanged = ("k", at(1), None)
    old = ("k", at(2), "A")
    new = ("k", at(2), "B")
    diff_df = log_difference(
        create_df(spark, SCHEMA, [unchanged, old]),
        create_df(spark, SCHEMA, [unchanged, new]),
    )
    assert to_multiset(diff_df) == to_multiset([(*old, "delete"), (*new, "insert")])


def test_sequence_continues_across_hour_boundaries(spark):
    timestamps = [
        at(10, time_of_day)
        for time_of_day in ("01:10", "01:59:59.999999", "02:00", "02:30", "07:00")
    ]
    rows = [
        ("k", timestamp, value)
        for timestamp, value in zip(timestamps, ["a", None, "c", "d", "e"])
    ] + [("other", timestamps[2], "x")]
    actual_df = add_sequence_columns(
        create_df(spark, SCHEMA, rows), ["key"], ["value"]
    ).select("sequence_no", "previous", "next_time")
    expected = zip(
        range(1, 6), [None, ("a",), (None,), ("c",), ("d",)], [*timestamps[1:], None]
    )
    assert to_multiset(actual_df) == to_multiset([*expected, (1, None, None)])


@pytest.mark.parametrize("probes_per_window", [3, 1000])
def test_as_of_join_matches_brute_force_lookup(spark, probes_per_window):
    rng = random.Random(1)

    def random_timestamp():
        return at(10, "00:00") + timedelta(minutes=10 * rng.randrange(60))

    log_rows = [
        (rng.choice("ab"), random_timestamp(), rng.choice([None, "x", "y", "z"]))
        for _ in range(25)
    ]
    probes = [
        (i % 150, rng.choice(["a", "a", "b", "c", None]), random_timestamp())
        for i in range(200)
    ]
    probes.append((0, "a", None))

    def get_value_as_of(key, timestamp):
        candidates = [
            row
            for row in log_rows
            if row[0] == key and timestamp and row[1] <= timestamp
        ]
        return max(candidates, key=nulls_lowest)[2] if candidates else None

    probes_df = create_df(spark, "id int, key string, at timestamp_ntz", probes)
    actual_df = as_of_join(
        probes_df,
        "at",
        create_df(spark, SCHEMA, log_rows),
        ["key"],
        ["value"],
        probes_per_window,
    )
    assert to_multiset(actual_df) == to_multiset(
        (*probe, get_value_as_of(*probe[1:])) for probe in probes
    )
