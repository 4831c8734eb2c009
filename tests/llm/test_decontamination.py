import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinlog.llm.corpus import read_benchmark, read_documents
from spinlog.llm.decontamination import (
    BLOCK_BYTES,
    Decontaminator,
    tiling_decontamination,
)
from spinlog.llm.kernels.arrays import mix64
from spinlog.llm.kernels.tiling import SeedIndex, greedy_string_tiling
from spinlog.llm.kernels.words import WordSpans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    preserves_input_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

ITEMS_SCHEMA = "item_id long, text string"
TOKEN_LISTS = st.lists(st.integers(1, 3), max_size=16)


def reference_tiles(
    doc: list, item: list, min_match: int
) -> list[tuple[int, int, int]]:
    doc, item, tiles = list(doc), list(item), []
    for length in range(len(item), min_match - 1, -1):
        for item_start in range(len(item) - length + 1):
            for doc_start in range(len(doc) - length + 1):
                if (
                    doc[doc_start : doc_start + length]
                    == item[item_start : item_start + length]
                ):
                    (
                        doc[doc_start : doc_start + length],
                        item[item_start : item_start + length],
                    ) = ["taken"] * length, ["used"] * length
                    tiles.append((doc_start, item_start, length))
    return tiles


def to_words(token_lists) -> WordSpans:
    return WordSpans.between_spaces(
        pa.array([" ".join(map(str, tokens)) for tokens in token_lists], pa.string())
    )


@settings(max_examples=300, deadline=None)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
def test_tiling_matches_brute_force(doc, item, min_match):
    token_hashes = (mix64(np.array(tokens, np.uint64)) for tokens in (doc, item))
    assert greedy_string_tiling(*token_hashes, min_match) == reference_tiles(
        doc, item, min_match
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(TOKEN_LISTS, max_size=4),
    st.lists(TOKEN_LISTS, max_size=12),
    st.sampled_from([0.3, 0.7, 1]),
)
def test_seed_index_finds_all_overlapping_pairs(docs, items, min_coverage):
    expected = {
        (doc_idx, item_idx)
        for doc_idx, doc in enumerate(docs)
        for item_idx, item in enumerate(items)
        if item
        and sum(tile[2] for tile in reference_tiles(doc, item, 2))
        >= min_coverage * len(item) - 1e-9
    }
    assert {
        overlap[:2]
        for overlap in SeedIndex(to_words(items), 2, min_coverage).overlaps(
            to_words(docs)
        )
    } == expected


def test_shared_template_does_not_inflate_candidate_pairs():
    template = "which of the following is true".split()
    index = SeedIndex(
        to_words(template + generate_text(20, n).split() for n in range(100)), 4, 0.5
    )
    candidate_docs, _ = index.candidates(
        to_words(template + generate_text(20, 500 + n).split() for n in range(100))
    )
    assert (
        len(candidate_docs) < 10
    )  # Of 10,000 pairs, only those that match beyond the template by chance.


@pytest.mark.parametrize(
    "block_bytes", [200, BLOCK_BYTES], ids=["several blocks", "one block"]
)
def test_detects_reordered_and_reformatted_passages(spark, block_bytes):
    words = generate_text(30, seed=100).split()
    segments = [" ".join(words[start : start + 10]) for start in (0, 10, 20)]
    contaminated_rows = [
        (100, f"{generate_text(40, 1)} {' '.join(words)} {generate_text(40, 2)}"),
        (
            101,
            f"{segments[2]}. {generate_text(9, 3)} {segments[0].upper()}!\n{segments[1].replace(' ', ', ')}",
        ),
        (5, f"{generate_text(20_000, 4)} {segments[1]} and {segments[0]}"),
        (None, " ".join(words[:15])),
    ]
    clean_rows = EDGE_CASE_ROWS + [
        (102, f"{segments[0]} and again {segments[0]}"),
        (103, " ".join(reversed(words))),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, contaminated_rows + contaminated_rows[:1] + clean_rows),
        "coverage",
        "text_hash",
        "verdict",
    )
    items = [
        (7, " ".join(words)),
        (8, " ".join(words)),
        (1, None),
        (2, ""),
        (3, "one"),
        (None, generate_text(30, 101)),
    ]
    decontaminator = Decontaminator(
        create_df(spark, ITEMS_SCHEMA, items), block_bytes=block_bytes
    )
    overlaps_df = decontaminator.overlaps(docs_df)
    assert to_multiset(
        overlaps_df.select("doc_id", "item_id", "coverage")
    ) == to_multiset(
        [(100, 7, 1.0), (100, 7, 1.0), (101, 7, 1.0), (5, 7, 2 / 3), (None, 7, 0.5)]
    )
    assert to_multiset(overlaps_df.filter("doc_id = 101").first().tiles) == to_multiset(
        [(19, 0, 20), (0, 20, 10)]
    )

    marked_df = decontaminator.mark(docs_df)
    clean_df = decontaminator.clean(docs_df)
    expected = [(1, 1.0)] * 3 + [(1, 2 / 3), (1, 0.5)] + [(0, 0.0)] * len(clean_rows)
    assert to_multiset(marked_df.select("matched_items", "coverage")) == to_multiset(
        expected
    )
    assert all(
        to_multiset(df.select("doc_id", "text")) == to_multiset(clean_rows)
        for df in (clean_df, marked_df.filter("not contaminated"))
    )
    assert (
        clean_df.columns == docs_df.columns
        and preserves_input_columns(marked_df)
        and marked_df.count() == docs_df.count()
    )


def test_detects_item_in_script_without_spaces(spark):
    first_half = "小猫在河边看见三条鱼"
    second_half = "它一共抓到了几条"
    docs_df = create_docs_df(
        spark,
        [(1, f"请问{second_half}呢因为{first_half}游过"), (2, "小猫喜欢在家里睡觉")],
    )
    marked_df = Decontaminator(
        create_df(spark, ITEMS_SCHEMA, [(None, first_half + second_half)])
    ).mark(docs_df)
    assert to_multiset(
        marked_df.select("doc_id", "matched_items", "coverage")
    ) == to_multiset([(1, 1, 1.0), (2, 0, 0.0)])


def test_clean_does_not_shuffle_corpus(cluster_like):
    clean_df = Decontaminator(
        create_df(cluster_like, ITEMS_SCHEMA, [(1, generate_text(20, 5))])
    ).clean(create_docs_df(cluster_like, EDGE_CASE_ROWS))
    assert "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()


def test_handles_empty_inputs(spark):
    empty_decontaminator = Decontaminator(create_df(spark, ITEMS_SCHEMA, []))
    docs_df = create_docs_df(spark, EDGE_CASE_ROWS)
    assert empty_decontaminator.overlaps(docs_df).collect() == [] and to_multiset(
        empty_decontaminator.clean(docs_df)
    ) == to_multiset(EDGE_CASE_ROWS)
    assert (
        Decontaminator(create_df(spark, ITEMS_SCHEMA, [(1, generate_text(20, 1))]))
        .mark(create_docs_df(spark, []))
        .collect()
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, folders):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(row.text)
        for row in read_benchmark(spark, folders["medium"]).collect()
    ]
    text_by_id = {
        row.doc_id: normalize(row.text)
        for row in read_documents(spark, folders["medium"]).collect()
    }
    contaminated_ids = {
        doc_id
        for doc_id, text in text_by_id.items()
        if any(item in text for item in items)
    }
    rows = tiling_decontamination(spark, folders["medium"]).collect()
    assert len(rows) == len(text_by_id) and len(contaminated_ids) > 10
    assert {row.doc_id for row in rows if row.contaminated} == contaminated_ids
