"""Deduplicate long exact substrings by matching rolling word windows against fixed anchor blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, sha2, trim
from pyspark.sql.types import StructType

from spinlog.llm.chunks import ChunkedRows, ChunkConfig
from spinlog.llm.corpus import read_documents
from spinlog.llm.kernels.arrays import (
    SECONDARY_HASH_BASE,
    RollingHash,
    counts,
    window_coverage_mask,
    to_list_array,
    lengths_to_offsets,
    runs,
    to_string_array,
    to_struct_array,
)
from spinlog.llm.kernels.words import WordSpans
from spinlog.llm.tally import KeyValueEntries
from spinlog.llm.tasks import ColumnBatch, batch_to_columns

WINDOW_WORDS = 35

_SEVERAL, _ANCHOR = 1, 2
_HIT = _SEVERAL | _ANCHOR
_RESULT_SCHEMA = (
    "n_words long, n_removed long, repeats array<struct<start: long, length: long>>"
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, layout: ChunkConfig = ChunkConfig()
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once, within or across rows.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input, and every
    occurrence is removed, including the first. Adds ``n_words``, ``n_removed`` and ``repeats``, the maximal removed
    spans as start word index and length. Whitespace following a span is removed with it; all other bytes are preserved.
    Texts that are null or shorter than the window are unchanged. Duplicate rows match each other, and IDs are ignored.

    1. Split each text into non-overlapping anchor blocks of half a window, so every window contains a full anchor.
    2. Probe the anchors with every rolling block. A block is a hit if it is an anchor somewhere and occurs at least
       twice, so every occurrence of a duplicate window contains a hit.
    3. Extend each hit left and right to all candidate windows that contain it, and compare those by 128-bit hash.
       Merge overlapping confirmed windows into maximal spans.

    Occurrences are counted rather than compared pairwise, so the cost is linear in the number of words even for a
    passage that appears in a billion documents.
    """
    added_schema = StructType.fromDDL(_RESULT_SCHEMA)
    return _remove_duplicate_spans(
        docs.drop(*added_schema.names), added_schema, window, layout
    )


def deduplicate_and_drop_empty(
    docs: DataFrame, window: int = WINDOW_WORDS, layout: ChunkConfig = ChunkConfig()
) -> DataFrame:
    """Deduplicate like ``remove_duplicate_substrings``, but add no columns and drop rows with no words left."""
    return _remove_duplicate_spans(docs, StructType(), window, layout).filter(
        col("text").rlike(r"[^\t-\r ]")
    )


def anchored_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate 35-word windows, and a digest of the remaining words."""
    deduped_df = remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\t-\r][\t-\r ]*| [\t-\r ]+", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _remove_duplicate_spans(
    docs: DataFrame, added_schema: StructType, window: int, layout: ChunkConfig
) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    chunks = ChunkedRows(docs, layout)
    block_replies = chunks.poll(
        lambda batch: _ChunkScan(batch["text"], window).probes(), _combine_flags
    )
    window_replies = chunks.poll(
        lambda batch, flags: _ChunkScan(batch["text"], window).extensions(flags),
        _combine_flags,
        block_replies,
    )

    def remove_spans(
        _: int, batch: pa.RecordBatch, block_flags: np.ndarray, window_flags: np.ndarray
    ) -> ColumnBatch:
        result = _ChunkScan(batch["text"], window).cut(block_flags, window_flags)
        return batch_to_columns(batch) | {
            name: result[name] for name in ("text", *added_schema.names)
        }

    return chunks.map(
        remove_spans,
        StructType([*docs.schema, *added_schema]),
        block_replies,
        window_replies,
    )


class _ChunkScan:
    """The blocks and windows of one chunk.

    Each pass recomputes them in the same order, so aggregated flags can be matched to them by position.
    """

    def __init__(self, texts: pa.Array, window: int):
        self._texts = texts
        self._window = window
        self._block = (window + 1) // 2
        self._words = WordSpans.between_spaces(texts)
        self._hash = RollingHash(self._words.hashes)

    def probes(self) -> KeyValueEntries:
        starts, hashes, codes = self._blocks
        flags = _SEVERAL * (np.bincount(codes) > 1)
        flags[codes[self._words.places()[starts] % self._block == 0]] |= _ANCHOR
        # Short keys are sufficient: a hash collision only adds candidate windows for the next pass to reject.
        return KeyValueEntries(hashes >> 32, hashes.astype(np.uint32), flags)

    def extensions(self, block_flags: np.ndarray) -> KeyValueEntries:
        starts, hashes, codes = self._windows(block_flags)
        secondary_hashes = np.zeros_like(hashes)
        secondary_hashes[codes] = RollingHash(
            self._words.hashes, SECONDARY_HASH_BASE
        ).of(starts, self._window)
        return KeyValueEntries(
            hashes >> 32,
            np.column_stack([hashes, secondary_hashes]),
            _SEVERAL * (np.bincount(codes) > 1),
        )

    def cut(self, block_flags: np.ndarray, window_flags: np.ndarray) -> ColumnBatch:
        words, (starts, _, codes) = self._words, self._windows(block_flags)
        is_removed = window_coverage_mask(
            starts[window_flags[codes] == _SEVERAL], self._window, len(words)
        )
        span_starts, span_ends = runs(is_removed, words.bounds)
        text_indices = words.text_of[span_starts]
        span_bounds = np.searchsorted(span_starts, words.bounds)
        byte_starts = words.starts[span_starts]
        next_word_starts = words.starts.take(span_ends, mode="clip")
        byte_ends = np.where(
            span_ends < words.bounds[text_indices + 1],
            next_word_starts,
            words.offsets[text_indices + 1],
        )
        retained_bytes = np.concatenate(
            np.split(words.data, np.column_stack([byte_starts, byte_ends]).reshape(-1))[
                ::2
            ]
        )
        offsets = (
            words.offsets - lengths_to_offsets(byte_ends - byte_starts)[span_bounds]
        )
        return {
            "text": pc.if_else(
                self._texts.is_valid(), to_string_array(retained_bytes, offsets), None
            ),
            "n_words": words.per_text,
            "n_removed": counts(is_removed, words.bounds),
            "repeats": to_list_array(
                to_struct_array(
                    start=span_starts - words.bounds[text_indices],
                    length=span_ends - span_starts,
                ),
                span_bounds,
            ),
        }

    @cached_property
    def _blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self._distinct(self._words.window_starts(self._block), self._block)

    def _windows(
        self, block_flags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, _, codes = self._blocks
        max_offset = self._window - self._block
        contains_hit = window_coverage_mask(
            starts[block_flags[codes] == _HIT] - max_offset,
            max_offset + 1,
            len(self._words),
        )
        return self._distinct(
            np.flatnonzero(contains_hit & (self._words.remaining() >= self._window)),
            self._window,
        )

    def _distinct(
        self, starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``starts``, the sorted distinct hashes of the n-grams there, and each n-gram's index into the hashes."""
        return starts, *np.unique(self._hash.of(starts, width), return_inverse=True)


def _combine_flags(codes: np.ndarray, flags: np.ndarray) -> np.ndarray:
    is_duplicate = np.bincount(codes, 1 + (flags & _SEVERAL)) > 1
    is_anchor = np.bincount(codes, flags & _ANCHOR) > 0
    return _SEVERAL * is_duplicate | _ANCHOR * is_anchor
