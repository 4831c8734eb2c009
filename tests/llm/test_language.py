from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinlog.llm.corpus import read_documents
from spinlog.llm.kernels.arrays import lengths_to_offsets
from spinlog.llm.kernels.viterbi import viterbi_decode
from spinlog.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
    viterbi_language_id,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_docs_df,
    preserves_input_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "zé qu oi ppy ñu gh ec wo".split(),
    "cc": "да ко ми ру ше ло".split(),
}


def generate_language_text(language: str, num_words: int, seed: int = 1000) -> str:
    return generate_text(num_words, seed, SYLLABLES_BY_LANGUAGE[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, 200, seed))
        for lang, num_docs in (("aa", 9), ("bb", 5), ("cc", 5))
        for seed in range(num_docs)
    ]
    rows += [
        (None, generate_language_text("bb", 50)),
        ("dd", None),
        ("und", generate_language_text("aa", 50)),
    ]
    return train_language_model(create_df(spark, "lang string, text string", rows))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 5), max_size=5), st.integers(0, 6), st.integers(0, 999))
def test_viterbi_finds_optimal_path(lengths, penalty, seed):
    offsets = lengths_to_offsets(np.array(lengths, np.int64))
    scores = (
        np.random.default_rng(seed)
        .integers(-5, 1, size=(3, offsets[-1]))
        .astype(np.float32)
    )
    labels = viterbi_decode(scores, offsets, penalty)

    def score_path(path, start):
        num_switches = sum(prev != curr for prev, curr in pairwise(path))
        return (
            sum(scores[label, start + step] for step, label in enumerate(path))
            - penalty * num_switches
        )

    for start, end in pairwise(offsets):
        paths = product(range(3), repeat=end - start)
        assert score_path(labels[start:end], start) == max(
            score_path(path, start) for path in paths
        )


def test_splits_mixed_language_text_into_spans(spark, model):
    segments = [
        ("bb", generate_language_text("bb", 12)),
        ("aa", generate_language_text("aa", 40)),
        ("cc", generate_language_text("cc", 1)),
        ("bb", generate_language_text("bb", 8, seed=2)),
    ]
    text = " 🙂. ".join(segment for _, segment in segments)
    prediction = identify_languages(create_docs_df(spark, [(1, text)]), model).first()
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert prediction.lang_pred == "aa" and 0.5 < prediction.score < 0.8


def test_switch_penalty_keeps_loanword_in_surrounding_span(spark, model):
    docs_df = create_docs_df(
        spark,
        [
            (
                1,
                f"{generate_language_text('aa', 10)} zéquoi {generate_language_text('aa', 10)}",
            )
        ],
    )
    assert [span.lang for span in identify_languages(docs_df, model).first().spans] == [
        "aa"
    ]
    assert [
        span.lang
        for span in identify_languages(docs_df, model, switch_penalty=1).first().spans
    ] == ["aa", "bb", "aa"]


def test_falls_back_to_script_for_unseen_letters(spark, model):
    predictions_df = identify_languages(
        create_docs_df(spark, [(1, "ЩЮЯ"), (2, "αβγ δεζ"), (3, "́")]), model
    )
    assert to_multiset(
        predictions_df.select("doc_id", "lang_pred", "score")
    ) == to_multiset([(1, "cc", 1.0), (2, "aa", 0.0), (3, "und", 0.0)])


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_ROWS), "SCORE", "spans"
    )
    predictions_df = identify_languages(docs_df, model)
    has_letter = [any(map(str.isalpha, text or "")) for _, text in EDGE_CASE_ROWS]
    assert model.languages == ("aa", "bb", "cc")
    assert [row.lang_pred != "und" for row in predictions_df.collect()] == has_letter
    assert all(
        0 <= row.score <= 1 for row in predictions_df.collect()
    ) and preserves_input_columns(predictions_df)
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns and {5, None, 2**62} <= {
        row.doc_id for row in filtered_df.collect()
    } - {1, 2, 3, 9}
    assert filter_by_language(docs_df, model, languages=["cc"]).collect() == []
    assert identify_languages(create_docs_df(spark, []), model).collect() == []


def test_untrained_model_labels_all_text_undetermined(spark):
    untrained_model = train_language_model(
        create_df(spark, "lang string, text string", [])
    )
    predictions_df = identify_languages(
        create_docs_df(spark, EDGE_CASE_ROWS), untrained_model
    )
    assert set(to_multiset(predictions_df.select("lang_pred", "score"))) == {
        ("und", 0.0)
    }
    assert to_multiset(
        filter_by_language(
            create_docs_df(spark, [(1, "é"), (2, "3"), (3, None)]), untrained_model
        )
    ) == to_multiset([(1, "é")])


def test_held_out_accuracy(spark, folders):
    held_out_df = viterbi_language_id(spark, folders["medium"]).filter("held_out")
    rows = held_out_df.join(
        read_documents(spark, folders["medium"]), "doc_id"
    ).collect()
    assert (
        len(rows) > 300 and np.mean([row.lang == row.lang_pred for row in rows]) > 0.98
    )
