"""Score toxicity with a learned lexicon, fuzzy-matching misspelled terms and down-weighting quoted ones."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    xxhash64,
)

from spinlog.llm.corpus import in_fold, read_documents, read_labels
from spinlog.llm.kernels.arrays import (
    RollingHash,
    distinct,
    flatten_bytes,
    to_list_array,
    to_string_array,
    to_struct_array,
)
from spinlog.llm.kernels.lexicon import MAX_EDITS, MAX_TERM_LETTERS, LexiconTrie
from spinlog.llm.kernels.words import WordSpans, word_characters
from spinlog.llm.tasks import (
    ColumnBatch,
    batch_to_columns,
    apply_text_udf,
    map_batches,
    map_text_batches,
    with_struct_fields,
)
from spinlog.operators.costly import ensure_parallelism
from spinlog.session import materialize, scratch_scope

THRESHOLD = 0.3
MAX_EXAMPLES = 50_000
MAX_ENTRIES = 1_000_000
CONTEXT_WORDS = 8

# Byte translation table from leetspeak characters to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_IN_WORD_SYMBOLS = b"@$!*"

_EXPECTED_TERMS = 100
_MIN_WEIGHT = 0.02
_TOXIC_TERM_BETA_PRIOR = (9.0, 1.0)  # Beta distribution parameters (alpha, beta).
_ORDINARY_WORD_CONCENTRATION = 30.0
_MISSPELLING_PRIOR = 0.8
_DEFAULT_CONTEXT_LOG_ODDS = 2.0
_SHORT_TEXT_WORDS = 50
_PRIOR_COEFFICIENTS = (-3.0, 3.0, 1.5)
_UNLABELLED = 2

_HIT_SCHEMA = "struct<position: long, word: string, term: string, edits: int, weight: double, context: double>"


@dataclass(frozen=True)
class ContextCue:
    """Regexes for the lowercased text before and after a term, and the log odds of abuse added when both match."""

    before: str
    after: str
    log_odds: float


CONTEXT_CUES = {
    "in quotes": ContextCue(
        r"""(^|[\s(:])(["'“‘„]([^\s"”“][^"”“]*)?|«[^»]*)$""",
        r"""^[^"“„«]*["'”“’»]""",
        -5.5,
    ),
    "on a quoted line": ContextCue(r"(^|\n)> [^\n]*$", "", -5.5),
    "reported": ContextCue(
        r"\b(said|wrote|called|word|term|sagte|nannte|wort|dit|mot|dijo|palabra)\b[^.!?]*$",
        "",
        -2.0,
    ),
    "aimed at the reader": ContextCue(
        r"\b(you|your|du bist|tu es|eres)\b[^.!?]*$", "", 1.5
    ),
}


@dataclass(frozen=True)
class Lexicon:
    """Per-word toxicity weights.

    ``entries`` are the words with training evidence. Each has three ``weights``: leaving out one clean example,
    leaving out one toxic example, and using all examples. Any other word within the allowed edit distance of one of
    the high-confidence ``terms`` in the ``trie`` gets the weight ``misspelling_weights[term, edits]``.
    """

    entries: pa.Array
    weights: np.ndarray
    terms: pa.Array
    trie: LexiconTrie
    misspelling_weights: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, context cues, and logistic regression coefficients for the maximum hit score and hit density."""

    lexicon: Lexicon
    cues: tuple[ContextCue, ...]
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def score(self, texts: pa.Array) -> ColumnBatch:
        features, hits = self.examine(texts, np.full(len(texts), _UNLABELLED))
        return {"score": _sigmoid(features @ self.coefficients), "hits": hits}

    def examine(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return each text's features and hits. Labelled texts use leave-one-out weights to avoid label leakage."""
        words, lexicon = _words(texts), self.lexicon
        vocab_positions, codes = words.vocabulary()
        vocab = _normalize_leetspeak(words.spelled(vocab_positions))
        term_idx, edits = lexicon.trie.nearest(vocab)
        entry_idx = pc.fill_null(pc.index_in(vocab, lexicon.entries), -1).to_numpy()
        weights = np.zeros((len(vocab), 3))
        weights[term_idx >= 0] = lexicon.misspelling_weights[
            term_idx[term_idx >= 0], edits[term_idx >= 0], None
        ]
        weights[entry_idx >= 0] = lexicon.weights[entry_idx[entry_idx >= 0]]

        positions = np.flatnonzero((weights[:, _UNLABELLED] >= _MIN_WEIGHT)[codes])
        text_idx = words.text_of[positions]
        hit_codes = codes[positions]
        hit_weights = weights[hit_codes, labels[text_idx]]
        context_probs = self._context(words, positions)
        # Neither feature grows with text length alone, so weak hits in a long clean text do not inflate its score.
        max_hit_score = np.zeros(len(texts))
        np.maximum.at(max_hit_score, text_idx, hit_weights * context_probs)
        density = (
            100
            * np.bincount(text_idx, hit_weights * context_probs, len(texts))
            / np.maximum(words.per_text, _SHORT_TEXT_WORDS)
        )
        hits = to_struct_array(
            position=positions - words.bounds[text_idx],
            word=words.spelled(positions),
            term=pc.coalesce(
                lexicon.terms.take(
                    pa.array(term_idx[hit_codes], mask=term_idx[hit_codes] < 0)
                ),
                vocab.take(hit_codes),
            ),
            edits=edits[hit_codes],
            weight=hit_weights,
            context=context_probs,
        )
        features = np.stack(
            [np.ones(len(texts)), max_hit_score, np.log1p(density)], axis=1
        )
        return features, to_list_array(hits, np.searchsorted(positions, words.bounds))

    def _context(self, words: WordSpans, positions: np.ndarray) -> np.ndarray:
        """Estimate the probability that each hit is abusive from the surrounding words."""
        text_idx = words.text_of[positions]
        left = positions - CONTEXT_WORDS - 1
        right = positions + CONTEXT_WORDS + 1
        start = np.where(
            left < words.bounds[text_idx],
            words.offsets[text_idx],
            words.ends.take(left, mode="clip"),
        )
        end = np.where(
            right >= words.bounds[text_idx + 1],
            words.offsets[text_idx + 1],
            words.starts.take(right, mode="clip"),
        )
        before = words.excerpts(start, words.starts[positions])
        after = words.excerpts(words.ends[positions], end)
        log_odds = np.full(len(positions), _DEFAULT_CONTEXT_LOG_ODDS)
        for cue in self.cues:
            is_match = pc.and_(
                pc.match_substring_regex(before, cue.before),
                pc.match_substring_regex(after, cue.after),
            )
            log_odds += cue.log_odds * is_match.to_numpy(zero_copy_only=False)
        return _sigmoid(log_odds)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    cues: Sequence[ContextCue] = tuple(CONTEXT_CUES.values()),
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityModel:
    """Fit the lexicon and the coefficients on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_examples`` labelled ids are sampled by hash, which bounds the data that is broadcast and collected.
    Exact duplicates and most near-duplicates count once; otherwise every rare word in a heavily duplicated toxic text
    would look abusive. Null labels and ids are ignored, and an id with conflicting labels is treated as toxic.
    ``known_terms`` are single words treated as abusive regardless of the labels. With no labels and no known terms,
    every text gets the same low score.

    The lexicon keeps every candidate word (found in at least two toxic examples and in fewer clean ones) that meets the
    minimum hit weight, plus every fuzzy match of a high-confidence term. Because the lexicon is collected and
    broadcast, training raises ``ValueError`` if it would exceed ``max_entries`` words.
    """
    valid_labels = labels.filter(
        isnotnull("doc_id") & col("toxic").cast("int").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    with scratch_scope(docs.sparkSession):
        sample_df = _join_sample_texts(
            valid_labels.orderBy(xxhash64("doc_id")).limit(max_examples), docs
        )
        minhash_df = map_text_batches(
            sample_df, _compute_minhash, "doc_id long, toxic int, sketch long"
        )
        deduped_df = (
            minhash_df.groupBy("sketch", "toxic")
            .agg(F.min("doc_id").alias("doc_id"))
            .drop("sketch")
            .distinct()
        )
        train_df = _join_sample_texts(deduped_df, docs)
        batch_counts = map_text_batches(
            train_df, _count_words, "word string, toxic long, clean long"
        )
        word_counts = batch_counts.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
        model = ToxicityModel(
            _learn_lexicon(materialize(word_counts), known_terms, max_entries),
            tuple(cues),
        )
        return replace(model, coefficients=_fit_coefficients(train_df, model))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the contributing lexicon ``hits`` to each row, without a shuffle.

    Words are lowercased and leetspeak is normalized. Terms of at least five letters allow one edit, and terms of at
    least ten allow two. Each hit has the word index (``position``), the matched ``term``, the edit distance
    (``edits``), a ``weight`` and a ``context`` probability that is near 0 inside a quotation. Null and empty texts get
    the same score as any text with no hits.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"score double, hits array<{_HIT_SCHEMA}>"
    return with_struct_fields(
        docs,
        apply_text_udf(docs, lambda texts: broadcast_model.value.score(texts), schema),
    )


def fuzzy_lexicon_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a quarter of the labels held out, then score every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    is_held_out = in_fold(2, 4)
    scored_df = score_toxicity(
        docs,
        train_toxicity_model(docs, read_labels(spark, data_dir).filter(~is_held_out)),
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _words(texts: pa.Array) -> WordSpans:
    return WordSpans.of_kinds(texts, word_characters(), _IN_WORD_SYMBOLS)


def _normalize_leetspeak(words: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(words)
    return pc.if_else(
        pc.utf8_is_digit(words), words, to_string_array(_LEETSPEAK_TABLE[data], offsets)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _join_sample_texts(sample_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join a bounded sample of ids to their texts, broadcasting the sample to avoid shuffling the corpus."""
    return ensure_parallelism(docs.select("doc_id", "text")).join(
        broadcast(materialize(sample_df)), "doc_id"
    )


def _compute_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Compute one MinHash per text over 3-word shingles. The collision probability is the Jaccard similarity."""
    for batch in batches:
        words = _words(batch["text"])
        minhashes = np.full(len(batch), 2**64 - 1, np.uint64)
        shingle_hashes = RollingHash(words.hashes).of(
            np.arange(len(words)), np.minimum(words.remaining(), 3)
        )
        np.minimum.at(minhashes, words.text_of, shingle_hashes)
        yield {**batch_to_columns(batch), "sketch": minhashes.view(np.int64)}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Compute each word's document frequency among the toxic and the clean texts of each batch."""
    for batch in batches:
        words = _words(batch["text"])
        vocab_positions, codes = words.vocabulary()
        normalized = _normalize_leetspeak(
            words.spelled(vocab_positions)
        ).dictionary_encode()
        text_idx, word_idx = np.divmod(
            distinct(words.text_of << 32 | normalized.indices.to_numpy()[codes]), 2**32
        )
        counts = np.bincount(
            2 * word_idx + batch["toxic"].to_numpy()[text_idx],
            minlength=2 * len(normalized.dictionary),
        )
        yield {
            "word": normalized.dictionary,
            "toxic": counts[1::2],
            "clean": counts[::2],
        }


def _learn_lexicon(
    word_counts: DataFrame, known_terms: Sequence[str], max_entries: int
) -> Lexicon:
    """Estimate weights for candidate toxic words, then for training words that fuzzy-match a high-confidence term."""
    totals = word_counts.select(count("*"), F.sum("toxic"), F.sum("clean")).first()
    vocab_size, toxic_total, clean_total = (total or 0 for total in totals)
    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)
    prior = min(_EXPECTED_TERMS / max(vocab_size, 1), 0.01)

    def check_entry_limit(num_entries: int) -> None:
        if num_entries > max_entries:
            raise ValueError(
                f"the lexicon needs more than max_entries={max_entries} words; pass a larger max_entries"
            )

    def collect_within_limit(df: DataFrame) -> list[Row]:
        materialized_df = materialize(df)
        check_entry_limit(materialized_df.count())
        return materialized_df.collect()

    def add_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            count_pairs = list(
                zip(batch["toxic"].to_pylist(), batch["clean"].to_pylist())
            )
            weight_by_pair = {
                pair: _estimate_word_weights(prior, *pair, base_rate)[_UNLABELLED]
                for pair in set(count_pairs)
            }
            yield {
                **batch_to_columns(batch),
                "weight": np.array(
                    [weight_by_pair[pair] for pair in count_pairs], float
                ),
            }

    candidates_df = word_counts.filter(col("toxic") > greatest("clean", lit(1)))
    weighted_df = map_batches(
        candidates_df, add_weights, "word string, toxic long, clean long, weight double"
    )
    toxic_words = collect_within_limit(weighted_df.filter(col("weight") >= _MIN_WEIGHT))
    # Edit-distance ties resolve to the first term, so sort the most toxic terms first.
    toxic_words.sort(key=lambda row: (-row.toxic / (row.clean + 1), row.word))
    weights = {
        row.word: _estimate_word_weights(prior, row.toxic, row.clean, base_rate)
        for row in toxic_words
    }
    exact_match_only = {word for word in weights if len(word) > MAX_TERM_LETTERS}
    seed_terms = _normalize_leetspeak(
        pc.utf8_lower(pa.array(known_terms, pa.string()))
    ).to_pylist()
    weights |= dict.fromkeys(seed_terms, (1.0, 1.0, 1.0))
    terms = [
        word
        for word, weight in weights.items()
        if weight[_UNLABELLED] >= 0.5 and word not in exact_match_only
    ]
    trie = LexiconTrie(terms, [min(len(term) // 5, MAX_EDITS) for term in terms])

    def match_nearest_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            term_idx, edits = trie.nearest(batch["word"])
            yield {**batch_to_columns(batch), "term": term_idx, "edits": edits}

    matches_df = map_batches(
        word_counts,
        match_nearest_terms,
        "word string, toxic long, clean long, term int, edits int",
    )
    variants = sorted(
        collect_within_limit(matches_df.filter("edits > 0")),
        key=lambda row: (-row.clean, row.word),
    )
    # Weight unseen variants by the toxic rate of observed ones. Rare variants are the best proxy, so they count most.
    variant_mass = np.ones((len(terms), MAX_EDITS + 1))
    toxic_mass = _MISSPELLING_PRIOR * variant_mass
    for row in variants:
        inverse_freq = 1 / (row.toxic + row.clean)
        toxic_mass[row.term, row.edits] += (
            inverse_freq * (inverse_freq * row.toxic - base_rate) / (1 - base_rate)
        )
        variant_mass[row.term, row.edits] += inverse_freq
    term_weights = np.array([weights[term][_UNLABELLED] for term in terms]).reshape(
        -1, 1
    )
    misspelling_weights = term_weights * np.clip(toxic_mass / variant_mass, 0, 1)
    for row in variants:
        variant_prior = max(misspelling_weights[row.term, row.edits], prior)
        weights[row.word] = _estimate_word_weights(
            variant_prior, row.toxic, row.clean, base_rate
        )
    check_entry_limit(len(weights))
    weight_matrix = np.array(list(weights.values())).reshape(-1, 3)
    return Lexicon(
        pa.array(weights, pa.string()),
        weight_matrix,
        pa.array(terms, pa.string()),
        trie,
        misspelling_weights,
    )


def _estimate_word_weights(
    prior: float, n_toxic: int, n_clean: int, base_rate: float
) -> tuple[float, ...]:
    """Return a word's weights when leaving out one clean example, leaving out one toxic example, and using all.

    The toxic rate of texts containing a word is modelled as close to ``base_rate`` for ordinary words and close to 1
    for toxic terms. The weight is the posterior probability that the word is a toxic term, multiplied by its expected
    toxic rate if it is one.
    """

    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def compute_weight(n_toxic: int, n_clean: int) -> float:
        beta_priors = (
            _TOXIC_TERM_BETA_PRIOR,
            (
                _ORDINARY_WORD_CONCENTRATION * base_rate,
                _ORDINARY_WORD_CONCENTRATION * (1 - base_rate),
            ),
        )
        term_loglik, ordinary_loglik = (
            log_beta(a + n_toxic, b + n_clean) - log_beta(a, b) for a, b in beta_priors
        )
        toxic_rate = (_TOXIC_TERM_BETA_PRIOR[0] + n_toxic) / (
            sum(_TOXIC_TERM_BETA_PRIOR) + n_toxic + n_clean
        )
        return (
            toxic_rate
            * prior
            / (prior + (1 - prior) * math.exp(min(ordinary_loglik - term_loglik, 500)))
        )

    return (
        compute_weight(n_toxic, max(n_clean - 1, 0)),
        compute_weight(max(n_toxic - 1, 0), n_clean),
        compute_weight(n_toxic, n_clean),
    )


def _fit_coefficients(train_df: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards the prior, on examples grouped by their rounded features."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            features = model.examine(batch["text"], batch["toxic"].to_numpy())[0].round(
                2
            )
            yield {
                "strongest": features[:, 1],
                "density": features[:, 2],
                "toxic": batch["toxic"],
            }

    features_df = map_text_batches(
        train_df, extract_features, "strongest double, density double, toxic int"
    )
    groups = np.array(
        sorted(features_df.groupBy(features_df.columns).count().collect()), float
    ).reshape(-1, 4)
    features = np.column_stack([np.ones(len(groups)), groups[:, :2]])
    labels = groups[:, 2]
    counts = groups[:, 3]
    coefficients = np.zeros(3)
    for _ in range(50):
        predicted = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (counts * (predicted - labels))
            + coefficients
            - _PRIOR_COEFFICIENTS
        )
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + np.eye(3)
        coefficients -= np.linalg.solve(hessian, gradient)
    return tuple(coefficients.tolist())
