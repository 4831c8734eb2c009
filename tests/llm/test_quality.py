from collections import Counter

import numpy as np
import pytest

from spinlog.llm.corpus import read_documents, read_labels
from spinlog.llm.quality import (
    SIGNALS,
    LabelingRule,
    fit_label_model,
    score_quality,
    weak_supervision_quality,
    with_quality_signals,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    preserves_input_columns,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, create_df


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_counts_on_edge_case_rows(spark):
    phrase = generate_text(8, seed=1)
    rows = EDGE_CASE_ROWS + list(
        enumerate(
            [f"{phrase} x\n{phrase}", phrase, "a " * 9, "a\n\n \na\na \na\r\n \nb|<é>"],
            20,
        )
    )
    signals_df = with_quality_signals(
        with_conflicting_columns(
            create_docs_df(spark, rows), "N_WORDS", "kept", "votes"
        )
    )
    scored_df = score_quality(signals_df, fit_label_model(signals_df))
    assert to_multiset(scored_df.select("doc_id", *SIGNALS[:5])) == to_multiset(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in rows
    )
    assert all(
        row.base_failed and not row.kept
        for row in scored_df.collect()
        if row.n_words < 20
    )
    assert preserves_input_columns(scored_df)


def test_handles_empty_input_and_null_text(spark):
    for rows in ([], [(1, None)]):
        signals_df = with_quality_signals(create_docs_df(spark, rows))
        assert [
            row.kept
            for row in score_quality(signals_df, fit_label_model(signals_df)).collect()
        ] == [False] * len(rows)


def test_label_model_recovers_accuracies_without_labels_and_tolerates_noisy_rule(spark):
    rng = np.random.default_rng(1)
    accuracies = [0.95, 0.9, 0.8, 0.75, 0.55]
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    votes = [
        np.where(rng.random(20_000) < accuracy, true_labels, -true_labels)
        * (rng.random(20_000) < 0.8)
        for accuracy in accuracies
    ]
    rules = [LabelingRule(f"v{n}", f"v{n} < 0", f"v{n} > 0") for n in range(5)]
    votes_df = create_df(
        spark,
        "truth int, v0 int, v1 int, v2 int, v3 int, v4 int",
        np.column_stack([true_labels, *votes]).tolist(),
    )
    model = fit_label_model(votes_df, rules)
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)

    scored_rows = score_quality(
        votes_df.selectExpr("*", "100 as n_words", "0 as n_repeat_words"), model
    ).collect()
    assert np.mean([row.kept == (row.truth > 0) for row in scored_rows]) > 0.94
    assert (
        np.mean([(-1 not in row.votes) == (row.truth > 0) for row in scored_rows])
        < 0.65
    )


def test_query_matches_reference_counts_and_held_out_labels(spark, folders):
    scored_by_id = {
        row.doc_id: row
        for row in weak_supervision_quality(spark, folders["medium"]).collect()
    }
    for doc in read_documents(spark, folders["medium"]).collect():
        num_words, *_, num_repeated_words = counts = reference_quality_counts(doc.text)
        assert scored_by_id[doc.doc_id][1:7] == (
            *counts,
            num_words < 20 or 100 * num_repeated_words > 30 * num_words,
        )
    labels = [
        row
        for row in read_labels(spark, folders["medium"]).collect()
        if not scored_by_id[row.doc_id].base_failed
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    scored_by_id[row.doc_id].kept == quality
                    for row in labels
                    if row.quality == quality
                ]
            )
            > 0.95
        )
