"""Jaccard similarity join over a bounded group of ordered sets, using prefix tree traversal."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from spinlog.llm.kernels.arrays import segment_ids


class OrderedSets:
    """Sets of sorted ``tokens`` in a ragged array. ``sizes`` also counts elements omitted because they match nothing."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray):
        self._tokens, self._ranks = np.unique(tokens, return_inverse=True)
        self._offsets = offsets
        self._lengths = np.diff(offsets)
        self._sizes = sizes
        self._bits = np.zeros((len(sizes), len(self._tokens) // 64 + 1), np.uint64)
        self._stride = 64 * self._bits.shape[1]
        self._cells = segment_ids(self._lengths) * self._stride + self._ranks
        _set_bits(self._bits.reshape(-1), self._cells)

    def join(
        self,
        stored: np.ndarray,
        probes: np.ndarray,
        order_keys: np.ndarray,
        percent: int,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each stored set with the probes that have a greater order key and at least ``percent`` similarity to it.

        The stored sets form a path-compressed trie: in lexicographic order, each node is a range of sets, and its depth
        is the length of their common prefix. All probes traverse the trie together, so the overlap with an edge is
        computed once for its whole subtree. A probe is pruned when it would miss the threshold even if every remaining
        token on the shorter side matched.
        """
        leaves = np.array(
            sorted(
                stored, key=lambda set_idx: self._path(set_idx).astype(">u4").tobytes()
            ),
            np.int64,
        )
        lcp_lengths = np.array(
            [
                _common_prefix_length(self._path(a), self._path(b))
                for a, b in pairwise(leaves)
            ],
            np.int64,
        )
        stack = (
            [(0, len(leaves), 0, probes, np.zeros(len(probes), np.int64))]
            if len(leaves)
            else []
        )
        while stack:
            low, high, parent_depth, candidates, overlap = stack.pop()
            subtree = leaves[low:high]
            is_later = order_keys[candidates] > order_keys[subtree].min()
            candidates, overlap = candidates[is_later], overlap[is_later]
            if not len(candidates):
                continue
            path = self._path(subtree[0])
            depth = lcp_lengths[low : high - 1].min(initial=len(path))
            if depth > parent_depth:
                overlap = overlap + self._held(candidates, path[parent_depth:depth])
            probe_remaining = self._beyond(candidates, path[depth - 1] if depth else -1)
            max_overlap = overlap + np.minimum(
                probe_remaining, self._lengths[subtree].max() - depth
            )
            min_size = np.maximum(self._sizes[subtree].min(), max_overlap)
            can_match = (100 + percent) * max_overlap >= percent * (
                self._sizes[candidates] + min_size
            )
            if not can_match.any():
                continue
            if len(subtree) == 1:
                yield subtree[0], candidates[can_match]
            else:
                child_bounds = [
                    low,
                    *(low + 1 + np.flatnonzero(lcp_lengths[low : high - 1] == depth)),
                    high,
                ]
                stack += [
                    (start, end, depth, candidates[can_match], overlap[can_match])
                    for start, end in pairwise(child_bounds)
                ]

    def first_shared(self, set_idx: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the smallest token that a set shares with each of the other sets, all of which must overlap it."""
        intersection = self._bits[other_indices] & self._bits[set_idx]
        word_idx = (intersection != 0).argmax(axis=1)
        bits = intersection[np.arange(len(other_indices)), word_idx]
        return self._tokens[64 * word_idx + np.bitwise_count(~bits & bits - 1)]

    def _path(self, set_idx: int) -> np.ndarray:
        return self._ranks[self._offsets[set_idx] : self._offsets[set_idx + 1]]

    def _held(self, set_indices: np.ndarray, edge: np.ndarray) -> np.ndarray:
        start_word = edge[0] >> 6
        end_word = (edge[-1] >> 6) + 1
        mask = np.zeros(end_word - start_word, np.uint64)
        _set_bits(mask, edge - 64 * start_word)
        return np.bitwise_count(
            self._bits[set_indices, start_word:end_word] & mask
        ).sum(axis=1, dtype=np.int64)

    def _beyond(self, set_indices: np.ndarray, rank: int) -> np.ndarray:
        return self._offsets[set_indices + 1] - np.searchsorted(
            self._cells, set_indices * self._stride + rank, "right"
        )


def _set_bits(bitset: np.ndarray, positions: np.ndarray) -> None:
    np.bitwise_or.at(
        bitset, positions >> 6, np.uint64(1) << (positions & 63).astype(np.uint64)
    )


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    return int(np.append(a[:length] != b[:length], True).argmax())
