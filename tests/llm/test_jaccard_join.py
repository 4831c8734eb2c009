import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinlog.llm import jaccard_join
from spinlog.llm.chunks import ChunkConfig
from spinlog.llm.jaccard_join import JaccardJoin, prefix_tree_jaccard_join
from spinlog.llm.kernels.arrays import lengths_to_offsets
from spinlog.llm.kernels.set_trie import OrderedSets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_query_matches_sql,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    to_multiset,
    capture_row_counts,
    reference_connected_components,
)


def is_similar(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_jaccard_join(rows, join: JaccardJoin):
    """Yield the document ID, shingle count, component ID and link count for each row."""
    shingle_sets = []
    for _, text in rows:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - join.shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + join.shingle_words]) for start in starts}
        )
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b], join.percent)
    ]
    component_by_row = {
        row_idx: component
        for component in reference_connected_components(edges)
        for row_idx in component
    }
    for row_idx, (doc_id, _) in enumerate(rows):
        member_ids = [
            rows[member][0]
            for member in component_by_row.get(row_idx, [row_idx])
            if rows[member][0] is not None
        ]
        yield doc_id, len(shingle_sets[row_idx]), min(member_ids, default=None), sum(
            row_idx in edge for edge in edges
        )


def generate_near_duplicates(
    seed: int, cluster_size: int = 45
) -> list[tuple[int, str]]:
    """Generate variants of three base texts by small edits, so that many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster_idx in range(3):
        variants = [
            generate_text(40 + 20 * cluster_idx, seed + cluster_idx + 500).split()
        ]
        while len(variants) < cluster_size:
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(3)):
                edit_pos = rng.randrange(len(words))
                words[edit_pos : edit_pos + rng.randrange(3)] = rng.choices(
                    ["X", "x", "É", "é"], k=rng.randrange(2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sets(st.sampled_from(range(0, 90, 9)), min_size=1), min_size=1, max_size=14
    ),
    st.integers(1, 100),
)
def test_trie_join_matches_brute_force(sets, percent):
    sets += [
        set(range(100))
    ]  # Forces the other sets' bitmaps to span two machine words.
    sizes = np.array(list(map(len, sets)))
    set_ids = np.arange(len(sets))
    ordered_sets = OrderedSets(
        np.concatenate([sorted(members) for members in sets]),
        lengths_to_offsets(sizes),
        sizes,
    )
    actual = [
        (left_id, right_id, first_shared)
        for left_id, right_ids in ordered_sets.join(set_ids, set_ids, set_ids, percent)
        for right_id, first_shared in zip(
            right_ids, ordered_sets.first_shared(left_id, right_ids)
        )
    ]
    expected_pairs = [
        (a, b)
        for a, b in combinations(set_ids, 2)
        if is_similar(sets[a], sets[b], percent)
    ]
    assert to_multiset(actual) == to_multiset(
        (a, b, min(sets[a] & sets[b])) for a, b in expected_pairs
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(4, 85, tile_sets=4, layout=ChunkConfig(3000, fan_out=4)),
    ],
)
def test_components_match_brute_force(cluster_like, join):
    rows = (
        EDGE_CASE_ROWS
        + generate_near_duplicates(join.percent)
        + [(20, "One"), (21, "one two"), (22, " ONE\ttwo ")]
    )
    components_df = join.components(
        with_conflicting_columns(create_docs_df(cluster_like, rows), "component_id")
    )
    assert to_multiset(components_df) == to_multiset(
        row[:3] for row in brute_force_jaccard_join(rows, join)
    )


def test_links_are_counted_once_across_leaders_and_tiles(spark):
    rows = EDGE_CASE_ROWS + generate_near_duplicates(seed=1)
    join = JaccardJoin(2, 75, tile_sets=16)
    assert to_multiset(
        join.components(create_docs_df(spark, rows), count_links=True)
    ) == to_multiset(brute_force_jaccard_join(rows, join))


def test_deduplicates_large_cluster_without_comparing_all_tile_pairs(
    spark, monkeypatch
):
    base_text = generate_text(200, seed=40)
    near_duplicates = [(1000 + n, f"{base_text} {n}") for n in range(300)]
    excerpt = (30, generate_text(100, seed=40))
    docs_df = with_conflicting_columns(
        create_docs_df(
            spark,
            [*EDGE_CASE_ROWS, excerpt, *near_duplicates, *[(None, base_text)] * 200],
        ),
        "is_first",
    )
    tile_row_counts = capture_row_counts(monkeypatch, jaccard_join, "map_groups")
    deduplicated_df = JaccardJoin(tile_sets=32, layout=ChunkConfig(50_000)).deduplicate(
        docs_df
    )
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        {*EDGE_CASE_ROWS, excerpt, near_duplicates[0]}
    )
    assert deduplicated_df.columns == docs_df.columns and sum(
        tile_row_counts
    ) < 3 * len(near_duplicates)


def test_templated_pages_just_below_threshold_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    template = generate_text(200, seed=40)
    input_row_counts = []
    original_map_groups = jaccard_join.map_groups
    pages = [
        (1000 + n, " ".join([template, *(f"{n}.{word_idx}" for word_idx in range(20))]))
        for n in range(200)
    ]
    rows = [
        *pages,
        (30, generate_text(150, seed=40)),
        (31, " ".join(pages[7][1].split()[:215])),
    ]
    join = JaccardJoin(percent=85, tile_sets=8)

    def spy_map_groups(tiles_df, *args):
        input_row_counts.append(tiles_df.count())
        return original_map_groups(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", spy_map_groups)
    assert to_multiset(join.components(create_docs_df(spark, rows))) == to_multiset(
        row[:3] for row in brute_force_jaccard_join(rows, join)
    )
    assert sum(input_row_counts) < 10 * len(
        rows
    )  # Comparing all tile pairs would replicate each page 50 times.


def test_handles_empty_input(spark):
    assert JaccardJoin().components(create_docs_df(spark, [])).collect() == []


def test_query_matches_sql(spark, folders):
    assert_query_matches_sql(spark, prefix_tree_jaccard_join, folders["medium"])
