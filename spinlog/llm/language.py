"""Span-level language identification: filter candidate languages by script, then choose with Viterbi decoding."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from spinlog.llm.corpus import in_fold, read_documents
from spinlog.llm.kernels.arrays import (
    ByteReader,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
    to_struct_array,
    segment_sums,
)
from spinlog.llm.kernels.scripts import NUM_SCRIPT_IDS, script_numbers
from spinlog.llm.kernels.viterbi import viterbi_decode
from spinlog.llm.kernels.words import WordSpans
from spinlog.llm.tasks import (
    BATCH_BYTES,
    ColumnBatch,
    apply_text_udf,
    filter_by_struct,
    map_text_batches,
    with_struct_fields,
)
from spinlog.operators.costly import ensure_parallelism

UNDETERMINED = "und"
SWITCH_PENALTY = 10.0
MIN_SCORE = 0.5
MAX_LANGUAGES = 256

_MAX_NGRAM_SIZE = 5
_NGRAM_HASH_BITS = 17
_NGRAM_BUCKETS = 2**_NGRAM_HASH_BITS
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.02
_MAX_WORD_EVIDENCE = 6.0  # Kept below the switch penalty so a single name or loanword cannot form its own span.
_WRONG_SCRIPT_SCORE = -1e4
_LETTER_REGEX = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors, script masks and hashed byte n-gram weights, most frequent language first.

    The model uses about 0.5 MB per language, regardless of corpus size.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    scripts: np.ndarray
    weights: np.ndarray

    def word_scores(self, words: WordSpans, word_indices: np.ndarray) -> np.ndarray:
        """Return each language's log odds relative to the best language for the words at ``word_indices``."""
        ngrams, offsets = _grams(words, word_indices)
        candidates = self.scripts[:, words.kinds[words.starts[word_indices]]]
        scores = np.zeros(candidates.shape, np.float32)
        for language in np.flatnonzero(candidates.any(axis=1)):
            scores[language] = segment_sums(
                self.weights[language].take(ngrams).mean(axis=0), offsets, np.float32
            )
        scores -= scores.max(axis=0, where=candidates, initial=scores.min(initial=0))
        mismatch_scores = _WRONG_SCRIPT_SCORE * candidates.any(axis=0)
        return np.where(
            candidates, np.maximum(scores, -_MAX_WORD_EVIDENCE), mismatch_scores
        ).astype(np.float32)

    def label(self, texts: pa.Array, switch_penalty: float) -> ColumnBatch:
        words = WordSpans.of_kinds(texts, script_numbers())
        vocab_indices, codes = words.vocabulary()
        scores = self.word_scores(words, vocab_indices).take(codes, axis=1)
        scores[:, words.bounds[:-1][words.per_text > 0]] += self.log_priors[:, None]
        labels = viterbi_decode(scores, words.bounds, switch_penalty)

        starts, ends = runs(labels + 1, words.bounds)
        span_text = words.text_of[starts]
        span_label = labels[starts]
        span_bounds = np.append(starts, len(words))
        lengths = words.characters(
            words.starts[vocab_indices], words.ends[vocab_indices]
        )
        is_known_script = self.scripts.any(axis=0)[
            words.kinds[words.starts[vocab_indices]]
        ]
        letter_counts = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            letter_counts,
            (span_text, span_label),
            segment_sums((lengths * is_known_script)[codes], span_bounds),
        )
        main_label = letter_counts.argmax(axis=1)

        log_odds = np.zeros_like(letter_counts)
        is_main_span = span_label == main_label[span_text]
        span_scores = np.stack(
            [segment_sums(row, span_bounds, np.float64) for row in scores], axis=1
        )
        np.add.at(log_odds, span_text[is_main_span], span_scores[is_main_span])
        odds = np.exp(log_odds - log_odds.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(texts)), main_label] / odds.sum(axis=1)
        letter_share = letter_counts.max(axis=1) / np.maximum(
            segment_sums(lengths[codes], words.bounds), 1
        )

        lang_names = pa.array(self.languages)
        text_offsets = words.offsets[span_text]
        has_letter = pc.fill_null(pc.match_substring_regex(texts, _LETTER_REGEX), False)
        spans = to_struct_array(
            start=words.characters(text_offsets, words.starts[starts]),
            end=words.characters(text_offsets, words.ends[ends - 1]),
            lang=lang_names.take(span_label),
        )
        return {
            "lang_pred": pc.if_else(
                has_letter, lang_names.take(main_label), UNDETERMINED
            ),
            "score": pc.if_else(has_letter, letter_share * confidence, 0.0),
            "spans": to_list_array(spans, np.searchsorted(starts, words.bounds)),
        }


def train_language_model(examples: DataFrame) -> LanguageModel:
    """Train a model from the script and n-gram counts of ``text`` per ``lang``, pre-aggregated before the shuffle.

    Rows are ignored if their language is null or ``und``, or their text has no words. If no rows remain, the model
    contains only ``und``. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labeled_df = ensure_parallelism(
        examples.select("lang", "text").filter(col("lang") != UNDETERMINED)
    )
    partial_counts_df = map_text_batches(
        labeled_df, _count_features, "lang string, feature int, count double"
    )
    totals_df = partial_counts_df.groupBy("lang", "feature").agg(
        F.sum("count").alias("count")
    )
    rows = totals_df.limit(
        MAX_LANGUAGES * (_NGRAM_BUCKETS + NUM_SCRIPT_IDS) + 1
    ).toArrow()
    langs = sorted(rows["lang"].unique().to_pylist()) or [UNDETERMINED]
    if len(langs) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} values of lang")
    counts = np.zeros((len(langs), _NGRAM_BUCKETS + NUM_SCRIPT_IDS))
    counts[
        pc.index_in(rows["lang"], pa.array(langs)).to_numpy(),
        rows["feature"].to_numpy(),
    ] = rows["count"].to_numpy()

    order = np.argsort(-counts[:, _NGRAM_BUCKETS:].sum(axis=1), kind="stable")
    ngram_counts = counts[order, :_NGRAM_BUCKETS]
    script_counts = counts[order, _NGRAM_BUCKETS:]
    word_counts = np.maximum(script_counts.sum(axis=1), 1)
    rates = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    relative_rates = np.divide(
        rates, rates.mean(axis=0), out=np.ones_like(rates), where=rates.any(axis=0)
    )
    return LanguageModel(
        languages=tuple(langs[index] for index in order),
        log_priors=np.log(word_counts / word_counts.sum()).astype(np.float32),
        scripts=script_counts / word_counts[:, None] >= _MIN_SCRIPT_SHARE,
        weights=np.log((1 - _SMOOTHING) * relative_rates + _SMOOTHING).astype(
            np.float32
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``spans``, ``lang_pred`` and ``score`` columns without a shuffle.

    A word is a run of letters in one script, and only languages that use that script are candidates for it. Words are
    labeled by Viterbi decoding with a cost of ``switch_penalty`` nats per language switch. ``spans`` lists the
    single-language runs as code point offsets from ``start`` to ``end`` (exclusive). ``lang_pred`` is the language with
    the most letters, with ties going to the more frequent language. ``score`` is its share of all letters multiplied
    by the probability that its spans are in that language.

    Null texts and texts without letters are labeled ``und``. Texts in an unknown script fall back to the most frequent
    language. Both cases score 0.
    """
    return with_struct_fields(docs, _predict_language(docs, model, switch_penalty))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows scoring at least ``min_score`` in one of ``languages`` (default: all the model's). Adds no columns.

    If the model has no trained languages and ``languages`` is not given, keep the rows whose text contains a letter.
    """
    if languages is None and model.languages == (UNDETERMINED,):
        return docs.filter(col("text").rlike(_LETTER_REGEX))
    allowed = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    prediction = _predict_language(docs, model, SWITCH_PENALTY)
    return filter_by_struct(
        docs,
        prediction,
        lambda pred: pred["lang_pred"].isin(allowed) & (pred["score"] >= min_score),
    )


def viterbi_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(1, 3)
    pred_df = identify_languages(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~is_held_out))
    )
    return pred_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, switch_penalty: float
) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    batch_bytes = (
        BATCH_BYTES * 8 // max(len(model.languages), 8)
    )  # The Viterbi lattice has one row per language.
    return apply_text_udf(
        docs,
        lambda texts: model_bc.value.label(texts, switch_penalty),
        _PREDICTION_SCHEMA,
        batch_bytes,
    )


def _grams(words: WordSpans, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed byte n-grams of the selected words (one row per n-gram size) and the per-word offsets."""
    lengths = words.ends[word_indices] - words.starts[word_indices]
    offsets = lengths_to_offsets(lengths + 1)
    padded = np.full(offsets[-1] + 1, ord(" "), np.uint8)
    padded[concat_ranges(offsets[:-1] + 1, lengths)] = words.data[
        concat_ranges(words.starts[word_indices], lengths)
    ]
    positions = np.arange(offsets[-1])
    windows = ByteReader(padded).heads(
        positions, np.repeat(offsets[1:] + 1, lengths + 1) - positions
    )
    hashes = [
        mix64((windows << 64 - 8 * n) + n) >> 64 - _NGRAM_HASH_BITS
        for n in range(1, _MAX_NGRAM_SIZE + 1)
    ]
    return np.stack(hashes).view(np.int64), offsets


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_NGRAM_BUCKETS + NUM_SCRIPT_IDS)
    )
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            words = WordSpans.of_kinds(
                batch["text"].filter(pc.equal(batch["lang"], language)),
                script_numbers(),
            )
            vocab_indices, codes = words.vocabulary()
            ngrams, offsets = _grams(words, vocab_indices)
            frequencies = np.repeat(np.bincount(codes), np.diff(offsets)).astype(float)
            counts[language][:_NGRAM_BUCKETS] += sum(
                np.bincount(row, frequencies, _NGRAM_BUCKETS) for row in ngrams
            )
            counts[language][_NGRAM_BUCKETS:] += np.bincount(
                words.kinds[words.starts], minlength=NUM_SCRIPT_IDS
            )
            if len(counts) > MAX_LANGUAGES:
                raise ValueError(f"more than {MAX_LANGUAGES} values of lang")
    for language, totals in counts.items():
        features = np.flatnonzero(totals)
        yield {
            "lang": pa.repeat(language, len(features)),
            "feature": features,
            "count": totals[features],
        }
