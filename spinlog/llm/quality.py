"""Score document quality with weak supervision: labeling rules vote or abstain, and a label model weights the votes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, expr, lit, when

from spinlog.llm.corpus import read_documents
from spinlog.llm.kernels.arrays import (
    RollingHash,
    counts,
    window_coverage_mask,
    distinct,
    find_sorted,
    mix64,
)
from spinlog.llm.kernels.words import (
    WordSpans,
    classify_bytes,
    capitals,
    digits,
    letters,
    marks,
)
from spinlog.llm.tasks import ColumnBatch, apply_text_udf, with_struct_fields
from spinlog.session import materialize

BAD, ABSTAIN, GOOD = -1, 0, 1
MAX_RULES = (
    13  # Limits fitting to at most 3 ** 13 vote patterns collected on the driver.
)
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_ended_lines",
    "n_distinct_words",
    "n_letter_words",
    "n_small_words",
    "n_capital_words",
    "n_number_words",
    "n_exclamations",
)

_LETTER, _CAPITAL, _DIGIT, _SYMBOL = 1, 2, 4, 8
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 2.0
_MAX_STEPS = 500


@dataclass(frozen=True)
class LabelingRule:
    """A labeling function defined by two SQL predicates on a document's columns.

    Votes ``BAD`` if ``bad`` is true, otherwise ``GOOD`` if ``good`` is true, and otherwise abstains.
    """

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    LabelingRule("length", "n_words < 20"),
    LabelingRule("word_length", "word_chars not between 3 * n_words and 10 * n_words"),
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    LabelingRule(
        "letters", "n_letter_words < 0.7 * n_words", "n_letter_words > 0.9 * n_words"
    ),
    LabelingRule(
        "function_words",
        "n_small_words < 0.05 * n_words",
        "n_small_words > 0.15 * n_words",
    ),
    LabelingRule(
        "capitals", "n_capital_words > 0.4 * n_words", "n_capital_words < 0.1 * n_words"
    ),
    LabelingRule("exclamations", "n_exclamations > 0.2 * n_words"),
    LabelingRule("numbers", "n_number_words > 0.3 * n_words"),
    LabelingRule(
        "sentences", "n_ended_lines < 0.2 * n_lines", "n_ended_lines > 0.7 * n_lines"
    ),
    LabelingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabelingRule(
        "repeated_phrases",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    LabelingRule(
        "vocabulary", "n_distinct_words < least(2 * sqrt(n_words), 0.3 * n_words)"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior ``good_share`` and the class-conditional vote probabilities ``rates[is_good, rule, vote + 1]``."""

    rules: tuple[LabelingRule, ...]
    good_share: float
    rates: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        p_bad = self.rates[0] * (1 - self.good_share)
        p_good = self.rates[1] * self.good_share
        correct = p_bad[:, BAD + 1] + p_good[:, GOOD + 1]
        incorrect = p_good[:, BAD + 1] + p_bad[:, GOOD + 1]
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of a good document and the log-likelihood ratio for each rule and vote."""
        return float(np.log(self.good_share / (1 - self.good_share))), np.log(
            self.rates[1] / self.rates[0]
        )


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the count columns in ``SIGNALS``, all 0 for null or empty text. Words are split on ASCII whitespace.

    - ``word_chars``: code points in words. ``n_symbols`` and ``n_exclamations``: occurrences of ``SYMBOLS`` and ``!``.
    - ``n_lines``: non-blank lines. Of these, ``n_dup_lines`` duplicate an earlier line and ``n_ended_lines`` end with
      terminal punctuation.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text, including its first
      occurrence.
    - ``n_letter_words``, ``n_small_words``, ``n_capital_words`` and ``n_number_words``: words that contain a letter,
      consist of one to three plain letters, have an uppercase second character, or contain a digit, respectively.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            docs, _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
        ),
    )


def fit_label_model(
    signals_df: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Fit a Dawid-Skene label model from the agreement between rules, without ground-truth labels.

    A single aggregation counts documents by vote pattern. Running expectation-maximisation (EM) on those counts is
    equivalent to running it on the documents. Empty input falls back to a weak prior that rules are mostly accurate.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    pattern_counts = sorted(
        signals_df.groupBy(array(*[rule.vote() for rule in rules])).count().collect()
    )
    votes = np.array([pattern for pattern, _ in pattern_counts], np.int64).reshape(
        -1, len(rules)
    )
    doc_counts = np.array([count for _, count in pattern_counts], float)
    one_hot_votes = votes[:, :, None] == np.array([BAD, ABSTAIN, GOOD])
    bad_class_prior = _PRIOR_VOTES * np.array([_PRIOR_ACCURACY, 1, 1 - _PRIOR_ACCURACY])
    prior = np.stack([bad_class_prior, bad_class_prior[::-1]])[:, None, :]

    posterior = np.where(
        (votes == BAD).any(axis=1), 0.05, 0.95
    )  # Initialize by assuming any BAD vote means bad.
    for _ in range(_MAX_STEPS):
        class_counts = np.stack([1 - posterior, posterior]) * doc_counts
        vote_counts = np.einsum("cp,prv->crv", class_counts, one_hot_votes) + prior
        good_share = (class_counts[1].sum() + 1) / (doc_counts.sum() + 2)
        model = LabelModel(
            tuple(rules),
            good_share,
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        bias, weights = model.log_odds()
        previous = posterior
        posterior = 1 / (
            1 + np.exp(-bias - np.einsum("prv,rv->p", one_hot_votes, weights))
        )
        if np.allclose(posterior, previous, rtol=0, atol=1e-9):
            break
    return model


def score_quality(
    signals_df: DataFrame, model: LabelModel, min_probability: float = 0.5
) -> DataFrame:
    """Add ``votes``, the posterior ``quality_probability``, ``base_failed`` and ``kept`` to rows with quality signals.

    A document fails the base filter if it has fewer than 20 words (including null and empty text) or over 30% repeated
    words. Any other document is kept if its probability is at least ``min_probability``, even if some rules vote bad.
    """
    bias, weights = model.log_odds()
    vote_weights = [
        lit(row.tolist())[col("votes")[rule_idx] + 1]
        for rule_idx, row in enumerate(weights)
    ]
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        signals_df.withColumn("votes", array(*[rule.vote() for rule in model.rules]))
        .withColumn("quality_probability", 1 / (1 + exp(-sum(vote_weights, lit(bias)))))
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn(
            "kept",
            ~col("base_failed") & (col("quality_probability") >= min_probability),
        )
    )


def weak_supervision_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic signals, its quality probability and whether it passes the quality filter."""
    signals_df = materialize(
        with_quality_signals(
            read_documents(spark, data_dir).select("doc_id", "text")
        ).drop("text")
    )
    scored_df = score_quality(signals_df, fit_label_model(signals_df))
    return scored_df.select(
        "doc_id", *SIGNALS[:5], "base_failed", "kept", "quality_probability"
    )


@cache
def _build_character_flags() -> np.ndarray:
    flags = (
        _LETTER * (letters() | marks()) + _CAPITAL * capitals() + _DIGIT * digits()
    ).astype(np.uint8)
    flags[list(SYMBOLS)] = _SYMBOL
    return flags


def _compute_signals(texts: pa.Array) -> ColumnBatch:
    words = WordSpans.between_spaces(texts)
    flags = classify_bytes(words.data, _build_character_flags())
    is_first_byte = words.data & 0xC0 != 0x80
    # Whitespace has no flags, so each word's reduction can safely extend to the start of the next word.
    any_flags = np.bitwise_or.reduceat(flags, words.starts)
    lengths = words.ends - words.starts
    midpoints = (words.starts + words.ends) // 2
    common_flags = flags[words.starts] & flags[midpoints] & flags[words.ends - 1]
    second_char_idx = np.minimum(
        words.starts + 1 + (words.data[words.starts] >= 0x80), words.ends - 1
    )
    is_uppercase = (
        is_first_byte[second_char_idx]
        & (lengths > 1)
        & (flags[second_char_idx] & _CAPITAL > 0)
    )
    _, codes = words.vocabulary()
    return {
        "n_words": words.per_text,
        "word_chars": np.diff(words.offsets)
        - counts(~(is_first_byte & words.kinds), words.offsets),
        "n_symbols": counts(flags == _SYMBOL, words.offsets),
        "n_exclamations": counts(words.data == ord("!"), words.offsets),
        "n_repeat_words": _count_repeated_words(words),
        "n_distinct_words": _count_distinct_per_text(words.text_of, codes, len(texts)),
        "n_letter_words": words.per_text
        - counts(any_flags & _LETTER == 0, words.bounds),
        "n_small_words": counts(
            (lengths <= 3) & (common_flags & _LETTER > 0), words.bounds
        ),
        "n_capital_words": counts(is_uppercase, words.bounds),
        "n_number_words": counts(any_flags & _DIGIT > 0, words.bounds),
        **_compute_line_signals(texts),
    }


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    hashes = mix64(
        RollingHash(words.hashes).of(starts, REPEAT_WINDOW)
        + words.text_of[starts].astype(np.uint64)
    )
    sorted_hashes = np.sort(hashes)
    is_repeated = (
        find_sorted(
            distinct(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]), hashes
        )
        >= 0
    )
    return counts(
        window_coverage_mask(starts[is_repeated], REPEAT_WINDOW, len(words)),
        words.bounds,
    )


def _compute_line_signals(texts: pa.Array) -> ColumnBatch:
    lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_rtrim_whitespace(lines.flatten())
    has_word = pc.not_equal(trimmed, "")
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    ends_sentence = pc.not_equal(pc.utf8_rtrim(trimmed, '.!?…。"”»'), trimmed).filter(
        has_word
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - _count_distinct_per_text(text_indices, codes, len(texts)),
        "n_ended_lines": np.bincount(
            text_indices[ends_sentence.to_numpy(zero_copy_only=False)],
            minlength=len(texts),
        ),
    }


def _count_distinct_per_text(
    text_indices: np.ndarray, codes: np.ndarray, texts: int
) -> np.ndarray:
    return np.bincount(distinct(text_indices << 32 | codes) >> 32, minlength=texts)
