"""Tests for the pattern, edit-distance and trigram joins against brute-force pairwise comparison."""

import random
from functools import cache
from itertools import product

import pytest

from spinlog.operators import pattern_join
from spinlog.operators.components import with_component
from spinlog.operators.edit_distance import edit_distance_join, single_edit_edges
from spinlog.operators.minhash import required_band_count, find_similar_texts
from spinlog.operators.pattern_join import join_on_like_patterns
from spinlog.plans.matching.by_similarity import approx_title_matches
from tests.support import (
    to_multiset,
    capture_row_counts,
    create_df,
    group_by_label,
    reference_connected_components,
    normalize_text,
    fetch_sql_rows,
)


@cache
def is_like(text, pattern):
    if pattern in ("", "\\"):
        return text == ""
    if pattern[0] == "%":
        return any(
            is_like(text[offset:], pattern[1:]) for offset in range(len(text) + 1)
        )
    if pattern[0] == "\\":
        return text[:1] == pattern[1] and is_like(text[1:], pattern[2:])
    return (
        text != "" and pattern[0] in ("_", text[0]) and is_like(text[1:], pattern[1:])
    )


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_similar_pairs(titles, tracks, threshold):
    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in {*titles, *tracks}
        if text
    }
    pairs = [
        (title, track)
        for title, track in product(titles, tracks)
        if title != track and trigrams.get(title) and trigrams.get(track)
    ]
    scored_pairs = {
        (
            title,
            track,
            len(trigrams[title] & trigrams[track])
            / len(trigrams[title] | trigrams[track]),
        )
        for title, track in pairs
    }
    return {pair for pair in scored_pairs if pair[2] >= threshold}


def generate_text_variants(rng, alphabet, seeds, count):
    """Generate one random string per length in `seeds`, plus variants within three edits of those strings."""
    originals = ["".join(rng.choices("ab🎶", k=length)) for length in seeds]
    texts = set(originals)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randrange(4)):
            edit_pos = rng.randrange(len(text) + 1)
            text = (
                text[:edit_pos]
                + rng.choice(["", *alphabet])
                + text[edit_pos + rng.randrange(2) :]
            )
        texts.add(text)
    return sorted(texts)


def column(spark, name, texts):
    return create_df(spark, f"{name} string", [(text,) for text in texts])


def test_pattern_join_matches_brute_force(spark):
    texts = generate_text_variants(
        random.Random(1),
        "%%__\\\\\n.(É é\x02",
        seeds=[0, 1, 2, 3, 5, 9, 20, 40],
        count=500,
    )
    all_pairs = {
        (pattern.lower(), text.lower()) for pattern, text in product(texts, texts)
    }
    result_df = join_on_like_patterns(
        column(spark, "text", [None, *texts, *texts]),
        column(spark, "pattern", [None, *texts]),
    )
    assert to_multiset(result_df) == to_multiset(
        pair for pair in all_pairs if is_like(pair[1], pair[0])
    )


def test_pattern_join_with_short_anchors_keeps_join_size_linear(spark, monkeypatch):
    rng = random.Random(4)
    texts = sorted(
        {"".join(rng.choices("0123456789abcdef", k=11)) for _ in range(3000)}
    )
    sparse_patterns = {"_".join(text[::2]) for text in texts[::10]}
    patterns = [
        *sparse_patterns,
        *(
            f"{affix}{'_' * length}{affix}"
            for length in range(12, 32)
            for affix in ("", "%")
        ),
    ]
    join_row_counts = capture_row_counts(
        monkeypatch, pattern_join, "lookup", "tiled_join"
    )
    result_df = join_on_like_patterns(
        column(spark, "text", texts), column(spark, "pattern", patterns)
    )
    assert to_multiset(result_df) == to_multiset(
        ("_".join(text[::2]), text)
        for text in texts
        if "_".join(text[::2]) in sparse_patterns
    )
    assert max(join_row_counts) <= 5 * len(
        texts
    )  # Each text is indexed by its length and two substrings at each end.


def test_many_wildcards_on_long_text_avoid_catastrophic_backtracking_and_match_suffix(
    spark,
):
    text = "a" * 5000 + "z"
    wildcard_prefix = "%a" * 30
    result_df = join_on_like_patterns(
        column(spark, "text", [text]),
        column(spark, "pattern", [wildcard_prefix + "%y", wildcard_prefix + "%z"]),
    )
    assert to_multiset(result_df) == to_multiset([(wildcard_prefix + "%z", text)])


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    rows = [
        (rng.choice("xxxy"), text)
        for text in generate_text_variants(
            rng, "ab🎶é", seeds=[0, 2, 4, 5, 7, 11, 23], count=220
        )
    ]
    left_df = create_df(spark, "block string, one string", rows)
    right_df = create_df(spark, "block string, two string", rows)
    pairs = [
        (block, left, right)
        for (block, left), (other_block, right) in product(rows, rows)
        if block == other_block
    ]
    scored_pairs = [
        (block, left, right, distance(left, right)) for block, left, right in pairs
    ]
    result_df = edit_distance_join(
        left_df, "one", right_df, "two", ["block"], max_distance
    )
    assert to_multiset(result_df) == to_multiset(
        pair for pair in scored_pairs if pair[3] <= max_distance
    )


def test_single_edit_edges_give_same_components_as_brute_force(spark):
    texts = generate_text_variants(
        random.Random(2), "ab🎶é", seeds=[1, 6, 9, 14], count=150
    )
    texts_df = column(spark, "text", texts)
    reference_edges = [
        (left, right)
        for left, right in product(texts, texts)
        if distance(left, right) <= 1
    ]
    result_df = with_component(texts_df, "text", single_edit_edges(texts_df, "text"))
    assert group_by_label(result_df.collect()) == reference_connected_components(
        reference_edges
    )


def test_trigram_join_compares_full_texts_and_skips_short_ones(spark):
    long_prefix = " ".join(map(str, range(400)))
    titles = [
        None,
        "",
        "ab",
        "abc",
        "aaaa",
        "🎶🎶 night drive",
        "🎶🎶 night drive",
        long_prefix,
    ]
    tracks = [
        None,
        "ab",
        "abc",
        "aaaaa",
        "🎶🎶 night drives",
        long_prefix + " x",
        long_prefix + " ".join(map(hex, range(2000))),
    ]
    result_df = find_similar_texts(
        column(spark, "title", titles), column(spark, "track", tracks), 0.7
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_similar_pairs(titles, tracks, 0.7)
    )
    assert result_df.count() == 3


def test_required_band_count_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="out of reach"):
        required_band_count(threshold=0.001, recall=0.99)


@pytest.mark.parametrize("width", [1, 6, 10])
def test_required_band_count_meets_target_recall(width):
    assert (
        1
        - (1 - 0.7**width)
        ** required_band_count(threshold=0.7, recall=0.96, width=width)
        >= 0.96
    )


def test_duplicate_rows_do_not_change_similar_pairs(spark):
    texts = generate_text_variants(
        random.Random(3), "abcdefgh", seeds=[15, 20, 25], count=90
    )
    unique_df, duplicated_df = (
        column(spark, "track", texts * copies) for copies in (1, 200)
    )
    results = [
        to_multiset(
            find_similar_texts(
                column(spark, "title", texts), tracks_df, 0.7, recall=0.3
            )
        )
        for tracks_df in (unique_df, duplicated_df)
    ]
    assert results[0] == results[1] and 0 < len(results[0]) < len(
        brute_force_similar_pairs(texts, texts, 0.7)
    )


@pytest.mark.parametrize("folder", ["medium", "awkward", "empty"])
def test_approx_title_matches_have_no_false_positives_and_high_recall(
    spark, folders, folder
):
    titles, tracks = (
        {normalize_text(text) for (text,) in fetch_sql_rows(sql, folders[folder])}
        for sql in (
            "SELECT secondary_title FROM stored_item_metadata",
            "SELECT track FROM track_catalog",
        )
    )
    actual = to_multiset(approx_title_matches(spark, folders[folder]))
    expected = to_multiset(brute_force_similar_pairs(titles, tracks, 0.7))
    assert not actual - expected
    assert len(actual) >= 0.9 * len(expected)
