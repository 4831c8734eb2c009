import random
from collections import Counter

import pytest

from spinlog.llm.chunks import ChunkConfig
from spinlog.llm.substring_dedup import (
    anchored_substring_dedup,
    remove_duplicate_substrings,
    deduplicate_and_drop_empty,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_query_matches_sql,
    create_docs_df,
    preserves_input_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset


def brute_force_substring_dedup(rows, window: int):
    doc_words = [split_words(text) for _, text in rows]
    doc_ngrams = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in doc_words
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (id_, _), words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield id_, len(words), len(removed_positions), frozenset(
            removed_positions
        ), remaining_words


def outcome(deduped_df):
    for row in deduped_df.collect():
        removed_positions = frozenset(
            pos for start, length in row.repeats for pos in range(start, start + length)
        )
        yield row.doc_id, row.n_words, row.n_removed, removed_positions, tuple(
            split_words(row.text)
        )


@pytest.mark.parametrize(
    "window, layout",
    [(1, ChunkConfig()), (8, ChunkConfig(150)), (11, ChunkConfig(150, fan_out=3))],
)
def test_matches_brute_force_on_random_text(spark, window, layout):
    rng = random.Random(window)
    rows = [
        (
            id_,
            " ".join(
                rng.choices(["a", "b", f"c{id_}"], [9, 9, 1], k=rng.randrange(30))
            ),
        )
        for id_ in range(60)
    ]
    assert to_multiset(
        outcome(
            remove_duplicate_substrings(create_docs_df(spark, rows), window, layout)
        )
    ) == to_multiset(brute_force_substring_dedup(rows, window))


def test_detects_full_window_duplicates_at_any_offset_and_ignores_shorter_ones(
    cluster_like,
):
    rows = list(EDGE_CASE_ROWS)
    for shift in range(40):
        passage = generate_text(35 - shift % 2, seed=1000 + shift)
        rows += [(shift, f"{generate_text(shift // 2, shift + 50)} x {passage} x")]
        rows += [(100 + shift, f"y {passage}\ny {generate_text(3, shift)}")]
    rows += [
        (200 + n, f"{generate_text(n % 7, 300 + n)} {generate_text(60, 77)} {n}")
        for n in range(100)
    ] + [(300, "echo " * 36)]
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(
            create_docs_df(cluster_like, rows), "n_words", "REPEATS"
        ),
        layout=ChunkConfig(2000),
    )
    assert to_multiset(outcome(deduped_df)) == to_multiset(
        brute_force_substring_dedup(rows, 35)
    ) and preserves_input_columns(deduped_df)


def test_preserves_remaining_text_byte_for_byte(spark):
    rows = [
        (1, " é\tstays\n\na b  c\r\nthis too "),
        (2, "first a b c "),
        (3, "a b c"),
        (4, None),
        (5, " no  repeat\n"),
    ]
    docs_df = with_conflicting_columns(create_docs_df(spark, rows), "n_words")
    expected = [
        (1, " é\tstays\n\nthis too "),
        (2, "first "),
        (3, ""),
        (4, None),
        (5, " no  repeat\n"),
    ]
    assert to_multiset(
        remove_duplicate_substrings(docs_df, window=3).select("doc_id", "text")
    ) == to_multiset(expected)
    non_empty_df = deduplicate_and_drop_empty(docs_df, window=3)
    assert non_empty_df.columns == docs_df.columns
    assert to_multiset(non_empty_df.select("doc_id", "text", "n_words")) == to_multiset(
        (id_, text, "mine") for id_, text in expected if text
    )


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    for rows in ([], [(1, None), (2, "short")]):
        assert to_multiset(
            remove_duplicate_substrings(create_docs_df(spark, rows)).select(
                "doc_id", "text"
            )
        ) == to_multiset(rows)


def test_query_matches_reference_sql(spark, folders):
    assert_query_matches_sql(spark, anchored_substring_dedup, folders["medium"])
