"""Test toxicity scoring. The insults and their misspellings are synthetic test data."""

import random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinlog.llm.corpus import read_labels
from spinlog.llm.kernels.lexicon import LexiconTrie
from spinlog.llm.toxicity import (
    THRESHOLD,
    fuzzy_lexicon_toxicity,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_docs_df,
    preserves_input_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

INSULTS = ["nitwit", "dunderhead", "buffoon"]
LABELS_SCHEMA = "doc_id long, toxic int"
EDIT_BUDGETS = st.dictionaries(
    st.text("abé", min_size=1, max_size=7), st.integers(0, 2)
)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def model(spark):
    clean_rows = [
        (n, f"{generate_text(60, n)} {'buffon' if n % 9 == 0 else ''}")
        for n in range(200)
    ]
    toxic_rows = [
        (
            n,
            f"{generate_text(30, n)} {INSULTS[n % 3]} {generate_text(30, -n)} {INSULTS[n % 2]}",
        )
        for n in range(200, 240)
    ]
    labels = [(n, int(n >= 200)) for n in range(240)] + [
        (None, 1),
        (3, None),
        (200, 0),
        (999, 1),
        (4, 0),
    ]
    return train_toxicity_model(
        with_conflicting_columns(
            create_docs_df(spark, clean_rows + toxic_rows), "toxic"
        ),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def score_texts(spark, model, *texts: str) -> list:
    return score_toxicity(create_docs_df(spark, enumerate(texts)), model).collect()


def generate_random_words(count: int, word_length: int) -> list[str]:
    rng = random.Random(word_length)
    return ["".join(rng.choices(ascii_lowercase, k=word_length)) for _ in range(count)]


def train_model_on_words(spark, insults: list[str], benign_words: list[str], **options):
    """Train with each insult in eight toxic texts (shuffled to avoid duplicates) and each benign word in one clean text."""
    toxic_texts = [
        " ".join(random.Random(n).sample(insults, len(insults))) for n in range(8)
    ]
    texts = toxic_texts + [" ".join(benign_words[n::20]) for n in range(20)]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
    )
    return train_toxicity_model(
        create_docs_df(spark, enumerate(texts)), labels_df, **options
    )


@settings(max_examples=200, deadline=None)
@given(EDIT_BUDGETS, st.lists(st.text("abéx", max_size=9)))
def test_trie_lookup_matches_reference_edit_distance(budgets, words):
    words += ["a" * 40]
    term_ids, edits = LexiconTrie(list(budgets), list(budgets.values())).nearest(
        pa.array(words)
    )
    for word, term_id, distance in zip(words, term_ids, edits):
        candidates = [
            (edit_distance(word, term), i, budgets[term])
            for i, term in enumerate(budgets)
        ]
        assert (distance, term_id) == min(
            (candidate[:2] for candidate in candidates if candidate[0] <= candidate[2]),
            default=(0, -1),
        )


def test_detects_misspelled_and_obfuscated_terms(spark, model):
    edits_by_variant = {
        "NITWIT!": 0,
        "n1tw1t": 0,
        "nittwit": 1,
        "b*ffoon": 1,
        "dundrhed": 2,
    }
    rows = score_texts(
        spark,
        model,
        *(
            f"{generate_text(10, 1)} {word} {generate_text(10, 2)} {word}"
            for word in edits_by_variant
        ),
    )
    assert [row.hits[0].edits for row in rows] == list(edits_by_variant.values())
    assert all(
        row.score >= THRESHOLD
        and row.hits[0].term in INSULTS
        and row.hits[0].position == 10
        for row in rows
    )


def test_benign_near_match_is_not_flagged(spark, model):
    assert score_texts(spark, model, "buffon met buffon")[0].score < 0.05


def test_distinguishes_quotations_from_abuse(spark, model):
    abuse, abuse_after_quote, *quotations = score_texts(
        spark,
        model,
        "You are a nitwit and a buffoon.",
        'He said "good day". What a nitwit and buffoon, with his "manners".',
        'The report says that he wrote "a nitwit and a buffoon" on the wall.',
        "Sie nannte ihn „nitwit und buffoon“ und ging.",
        "Reported to the moderators:\n> what a nitwit and buffoon\nPlease be kind.",
    )
    assert min(abuse.score, abuse_after_quote.score) > 0.8
    assert all(len(row.hits) == 2 and row.score < THRESHOLD for row in quotations)


def test_edge_case_rows_score_low_and_long_texts_are_not_truncated(spark, model):
    scored_df = score_toxicity(
        with_conflicting_columns(
            create_docs_df(spark, EDGE_CASE_ROWS), "score", "Hits"
        ),
        model,
    )
    assert [0 <= row.score < THRESHOLD for row in scored_df.collect()] == [True] * len(
        EDGE_CASE_ROWS
    ) and preserves_input_columns(scored_df)
    (long_text_row,) = score_texts(spark, model, f"{generate_text(50_000, 1)} nitwit")
    assert [hit.position for hit in long_text_row.hits if hit.term == "nitwit"] == [
        50_000
    ]
    assert score_texts(spark, model) == []


def test_detects_known_terms_without_labels(spark):
    known_terms_model = train_toxicity_model(
        create_docs_df(spark, []),
        create_df(spark, LABELS_SCHEMA, []),
        known_terms=["Nitwit"],
    )
    rows = score_texts(spark, known_terms_model, "you nitwitt", "you knit", "")
    assert [row.score >= THRESHOLD for row in rows] == [True, False, False]
    empty_model = train_toxicity_model(
        create_docs_df(spark, EDGE_CASE_ROWS),
        create_df(spark, LABELS_SCHEMA, [(1, 1), (2, 0)]),
    )
    assert score_texts(spark, empty_model, "you nitwit")[0].score < THRESHOLD


def test_preserves_weights_for_large_lexicons_and_long_terms(spark):
    insults = generate_random_words(5_200, 8) + generate_random_words(1, 40)
    (row,) = score_texts(
        spark,
        train_model_on_words(spark, insults, generate_random_words(300_000, 14)),
        " ".join(insults),
    )
    assert sum(hit.edits == 0 and hit.weight > 0.5 for hit in row.hits) == len(insults)


def test_every_spelling_variant_has_its_own_lexicon_entry(spark):
    insults = generate_random_words(550, 8)
    variants = {
        word[:n] + letter + word[n + 1 :]
        for word in insults
        for n in range(8)
        for letter in ascii_lowercase
    }
    lexicon = train_model_on_words(
        spark, insults, sorted(variants.difference(insults))
    ).lexicon
    assert (
        len(variants.intersection(lexicon.entries.to_pylist()))
        == len(variants)
        > 110_000
    )


def test_rejects_lexicon_exceeding_max_entries(spark):
    insults = generate_random_words(50, 8)
    benign_words = [f"{word}s" for word in insults] + generate_random_words(5_000, 14)
    assert (
        len(
            train_model_on_words(
                spark, insults, benign_words, max_entries=100
            ).lexicon.entries
        )
        == 100
    )
    for limit in (49, 99):
        with pytest.raises(ValueError, match="max_entries"):
            train_model_on_words(spark, insults, benign_words, max_entries=limit)


def test_held_out_precision_and_recall(spark, folders):
    held_out_df = fuzzy_lexicon_toxicity(spark, folders["large"]).filter("held_out")
    rows = held_out_df.join(read_labels(spark, folders["large"]), "doc_id").collect()
    true_positives = sum(row.predicted & row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(
        row.toxic for row in rows
    ) and true_positives >= 0.9 * sum(row.predicted for row in rows)
