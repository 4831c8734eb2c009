"""Running Karp-Rabin Greedy String Tiling (Wise), plus a seed index for generating candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spinlog.llm.kernels.arrays import (
    RollingHash,
    counts,
    window_coverage_mask,
    distinct,
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
)
from spinlog.llm.kernels.words import WordSpans

_COMMON_SEED_THRESHOLD = 8


class Tile(NamedTuple):
    doc_start: int
    item_start: int
    length: int


class _TokenSequence:
    """A token sequence with a mask marking the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hash = RollingHash(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        marked_before = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(marked_before[length:] == marked_before[:-length])
        return starts, self._hash.of(starts, length)

    def is_free(self, start: int, length: int) -> bool:
        # Existing tiles are at least as long as the window, so any overlapping tile covers one of its endpoints.
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_string_tiling(
    doc_tokens: np.ndarray, item_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Return tiles found by repeatedly marking the longest unmarked match of at least ``min_match`` tokens.

    Ties are broken by position in the item, then in the document. Hash matches are verified by comparing tokens.
    """
    doc = _TokenSequence(doc_tokens)
    item = _TokenSequence(item_tokens)
    tiles = []
    length = min(len(doc_tokens), len(item_tokens))
    while length := _longest_match_length(doc, item, min_match, length):
        doc_starts, doc_hashes = doc.free_windows(length)
        item_starts, item_hashes = item.free_windows(length)
        is_shared = find_sorted(np.sort(item_hashes), doc_hashes) >= 0
        starts_by_hash = {}
        for start, window_hash in zip(
            doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
        ):
            starts_by_hash.setdefault(window_hash, []).append(start)
        for item_start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
            item_window = item_tokens[item_start : item_start + length]
            for start in (
                starts_by_hash.get(window_hash, ())
                if item.is_free(item_start, length)
                else ()
            ):
                if doc.is_free(start, length) and np.array_equal(
                    doc_tokens[start : start + length], item_window
                ):
                    doc.marked[start : start + length] = item.marked[
                        item_start : item_start + length
                    ] = True
                    tiles.append(Tile(start, item_start, length))
                    break
        length -= 1
    return tiles


def _longest_match_length(
    doc: _TokenSequence, item: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the length of the longest unmarked hash match, or 0 if none. Tries the upper bound first."""
    max_length = min(max_length, int(np.count_nonzero(~item.marked)))
    best_length, length = 0, max_length
    while min_length <= max_length:
        if (
            find_sorted(
                np.sort(item.free_windows(length)[1]), doc.free_windows(length)[1]
            )
            >= 0
        ).any():
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return best_length


class SeedIndex:
    """Inverted index from seeds (n-grams of ``min_match`` tokens) to test items. Every tile consists of shared seeds.

    Common seeds, such as those from a question template, are not indexed for an item unless they alone could reach
    ``min_coverage``. This causes no false negatives and stops boilerplate from pairing every document with every item.
    """

    def __init__(self, items: WordSpans, min_match: int, min_coverage: float):
        self._min_match = min_match
        self._tokens = items.hashes
        self._bounds = items.bounds
        self._needed = np.ceil(min_coverage * items.per_text - 1e-9)
        starts = items.window_starts(min_match)
        seeds = RollingHash(items.hashes).of(starts, min_match)
        item_ids = items.text_of[starts]
        _, codes, seed_counts = np.unique(
            seeds, return_inverse=True, return_counts=True
        )
        is_common = seed_counts[codes] > _COMMON_SEED_THRESHOLD
        common_coverage = counts(
            window_coverage_mask(starts[is_common], min_match, len(items)), items.bounds
        )
        self._unindexed = np.where(common_coverage < self._needed, common_coverage, 0)
        indexed = np.flatnonzero(~is_common | (self._unindexed[item_ids] == 0))
        self._owners = item_ids[indexed[np.argsort(seeds[indexed])]]
        self._seeds, self._uses = np.unique(seeds[indexed], return_counts=True)
        self._first_use = lengths_to_offsets(self._uses)
        # A sparse bitmap over the seeds' high bits rejects most lookups without a binary search.
        self._shift = 60 - len(self._seeds).bit_length()
        self._may_hold = np.zeros(2 ** (64 - self._shift), bool)
        self._may_hold[self._seeds >> self._shift] = True

    def overlaps(self, docs: WordSpans) -> Iterator[tuple[int, int, float, list[Tile]]]:
        """Yield ``(doc, item, coverage, tiles)`` for each pair whose tiles cover ``min_coverage`` of the item."""
        for doc, item in zip(*self.candidates(docs)):
            item_tokens = self._tokens[self._bounds[item] : self._bounds[item + 1]]
            tiles = greedy_string_tiling(
                docs.hashes[docs.bounds[doc] : docs.bounds[doc + 1]],
                item_tokens,
                self._min_match,
            )
            if (num_covered := sum(tile.length for tile in tiles)) >= self._needed[
                item
            ]:
                yield doc, item, num_covered / len(item_tokens), tiles

    def candidates(self, docs: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Join documents to items on seeds and return the pairs that could reach ``min_coverage``."""
        starts = docs.window_starts(self._min_match)
        seeds = RollingHash(docs.hashes).of(starts, self._min_match)
        bitmap_hits = np.flatnonzero(
            self._may_hold[(seeds >> self._shift).view(np.int64)]
        )
        seed_ids = find_sorted(self._seeds, seeds[bitmap_hits])
        doc, seed = np.divmod(
            distinct(
                (docs.text_of[starts[bitmap_hits]] << 32 | seed_ids)[seed_ids >= 0]
            ),
            2**32,
        )
        item = self._owners[concat_ranges(self._first_use[seed], self._uses[seed])]
        pairs, shared_counts = np.unique(
            np.repeat(doc, self._uses[seed]) << 32 | item, return_counts=True
        )
        doc, item = np.divmod(pairs, 2**32)
        is_candidate = (
            self._unindexed[item] + shared_counts * self._min_match
            >= self._needed[item]
        )
        return doc[is_candidate], item[is_candidate]
