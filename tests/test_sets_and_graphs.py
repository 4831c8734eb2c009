"""Tests for the set and graph operators against pure-Python reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from spinlog.operators import cooccurrence
from spinlog.operators.components import connected_components
from spinlog.operators.cooccurrence import top_cooccurring_items
from spinlog.operators.sets import (
    find_half_contained_sets,
    find_similar_sets,
    sum_weights_over_union,
)
from tests.support import (
    to_multiset,
    capture_row_counts,
    create_df,
    group_by_label,
    reference_connected_components,
)


def generate_random_sets(seed, count):
    """Generate sets of varying size with skewed member frequencies, exact duplicates and near-duplicates."""
    rng = random.Random(seed)
    sets = [set(range(45))]
    while len(sets) < count:
        new_set = {
            int(60 * rng.random() ** 2) for _ in range(rng.choice([1, 2, 3, 6, 12, 25]))
        }
        near_duplicate = {
            member for member in rng.choice(sets) if rng.random() < 0.8
        } | {rng.randrange(60)}
        sets.append(rng.choice([new_set, new_set, near_duplicate, rng.choice(sets)]))
    return dict(enumerate(sets))


def to_membership_rows(sets):
    return [(set_id, member) for set_id, members in sets.items() for member in members]


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.7", "1"])
def test_similar_sets_match_brute_force(spark, threshold):
    sets = generate_random_sets(threshold, 150)
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        >= Fraction(threshold)
    ]
    members_df = create_df(spark, "set_id int, member int", to_membership_rows(sets))
    assert to_multiset(find_similar_sets(members_df, float(threshold))) == to_multiset(
        expected
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_half_contained_sets_match_brute_force(spark, min_shared):
    base_sets = generate_random_sets(min_shared, 150)
    sets = {
        n: members | {100 + 4 * n + offset for offset in range(n % 4)}
        for n, members in base_sets.items()
    }
    side = {n: n % 3 == 0 for n in sets}
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets, key=lambda n: len(sets[n])), 2)
        if side[a] != side[b]
        and len(sets[a] & sets[b]) >= max(min_shared, len(sets[a]) / 2)
    ]
    members_df = create_df(
        spark,
        "set_id int, member int, side boolean",
        [(*row, side[row[0]]) for row in to_membership_rows(sets)],
    )
    assert to_multiset(find_half_contained_sets(members_df, min_shared)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "short_group, min_shared", [(1000, 2), (10, 2), (0, 2), (20, 1), (10, 3)]
)
def test_top_cooccurring_items_are_exact_for_any_group_size_threshold(
    spark, short_group, min_shared
):
    groups = generate_random_sets(short_group, 25)
    expected = []
    for item in range(60):
        shared_counts = {
            other: sum({item, other} <= group for group in groups.values())
            for other in range(60)
        }
        del shared_counts[item]
        top_items = sorted(
            (other for other in shared_counts if shared_counts[other] >= min_shared),
            key=lambda other: -shared_counts[other],
        )[:3]
        expected += [
            (item, other, shared_counts[other], rank)
            for rank, other in enumerate(top_items, 1)
        ]
    members_df = create_df(spark, "group int, item int", to_membership_rows(groups))
    assert to_multiset(
        top_cooccurring_items(members_df, 3, min_shared, short_group)
    ) == to_multiset(expected)


def test_randomly_overlapping_large_groups_give_exact_results_with_few_joined_rows(
    spark, monkeypatch
):
    rng = random.Random(5)
    groups = {group: {0, 1, *rng.sample(range(4000), 400)} for group in range(24)} | {
        24: set(range(50))
    }
    expected = []
    for item in range(4000):
        shared_counts = Counter(
            other
            for group in groups.values()
            if item in group
            for other in group - {item}
        )
        top_items = sorted(
            (-count, other) for other, count in shared_counts.items() if count >= 2
        )[:5]
        expected += [
            (item, other, -count, rank)
            for rank, (count, other) in enumerate(top_items, 1)
        ]

    join_row_counts = capture_row_counts(monkeypatch, cooccurrence, "tiled_join")
    assert to_multiset(
        top_cooccurring_items(
            create_df(spark, "group int, item int", to_membership_rows(groups)), 5, 2
        )
    ) == to_multiset(expected)
    assert sum(join_row_counts) < 0.01 * sum(
        len(group) ** 2 for group in groups.values()
    )


def test_two_large_identical_groups_avoid_quadratic_join(spark):
    members_df = spark.range(100_000).selectExpr(
        "explode(array(1, 2)) as group", "id as item"
    )
    result_df = (
        top_cooccurring_items(members_df, limit=2, min_shared=2)
        .groupBy("other")
        .count()
    )
    assert to_multiset(result_df) == to_multiset([(0, 99_999), (1, 99_999), (2, 2)])


def test_member_shared_by_all_sets_produces_no_pairs(spark):
    members_df = spark.range(1, 100_000).selectExpr(
        "id as set_id", "explode(array(0, id)) as member"
    )
    assert find_similar_sets(members_df, 0.5).isEmpty()


def test_sum_weights_over_union_matches_brute_force(spark):
    sets = generate_random_sets("sets", 60)
    contents = generate_random_sets("contents", 40)
    unions = {
        key: set().union(*[contents.get(member, ()) for member in members])
        for key, members in sets.items()
    }
    weighted_rows = [
        (member, element, element + 1)
        for member, element in to_membership_rows(contents)
    ]
    result_df = sum_weights_over_union(
        create_df(spark, "set_id int, member int", to_membership_rows(sets)),
        create_df(spark, "member int, element int, weight int", weighted_rows),
        ["weight"],
    )
    assert to_multiset(result_df) == to_multiset(
        (key, sum(union) + len(union)) for key, union in unions.items() if union
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(100)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 600)],
        *random_edges,
        *random_edges,
    ]
    result_df = connected_components(
        create_df(spark, "a int, b int", [*edges, (None, 1), (2000, 2000)])
    )
    assert group_by_label(result_df.collect()) == reference_connected_components(
        (a, b) for a, b in edges if a != b
    )
