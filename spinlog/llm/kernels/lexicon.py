"""Fuzzy-match words against a lexicon by traversing its trie with a Levenshtein automaton for each word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinlog.llm.kernels.arrays import (
    find_sorted,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from spinlog.llm.kernels.words import decode_code_points

MAX_EDITS = 2
MAX_TERM_LETTERS = (
    28  # Keeps an automaton's states within 32 bits, allowing for MAX_EDITS insertions.
)

_WORDS_PER_TRAVERSAL = 1024


class LexiconTrie:
    """A trie of terms, each with a maximum edit distance. Nodes are numbered breadth-first, so siblings are adjacent."""

    def __init__(self, terms: Sequence[str], max_distances: Sequence[int]):
        if (
            any(len(term) > MAX_TERM_LETTERS for term in terms)
            or max(max_distances, default=0) > MAX_EDITS
        ):
            raise ValueError(
                f"terms may have {MAX_TERM_LETTERS} letters and {MAX_EDITS} edits at most"
            )
        prefixes = {term[:size] for term in terms for size in range(1, len(term) + 1)}
        paths = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_by_path = {path: node for node, path in enumerate(paths)}
        parents = np.array([node_by_path[path[:-1]] for path in paths[1:]], np.int64)
        self._fan_out = np.bincount(parents, minlength=len(paths))
        self._first_child = 1 + lengths_to_offsets(self._fan_out)
        self._alphabet, self._letter = np.unique(
            [ord(path[-1:] or "\0") for path in paths], return_inverse=True
        )
        self._budgets = np.array(max_distances, np.int64)
        self._term = np.full(len(paths), -1)
        # Per node and word length: the largest edit distance allowed by a term in the subtree, or -1 if none can match.
        self._allowed = np.full(
            (len(paths), MAX_TERM_LETTERS + MAX_EDITS + 2), -1, np.int8
        )
        for term_idx, (term, max_distance) in enumerate(zip(terms, max_distances)):
            nodes = [node_by_path[term[:size]] for size in range(len(term) + 1)]
            length_range = slice(
                max(len(term) - max_distance, 0), len(term) + max_distance + 1
            )
            self._allowed[nodes, length_range] = np.maximum(
                self._allowed[nodes, length_range], max_distance
            )
            self._term[nodes[-1]] = term_idx

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index (-1 if none) and edit distance of each word's closest match. Ties go to the first term."""
        best_terms = np.full(len(words), -1)
        best_distances = np.zeros(len(words), np.int64)
        lengths = np.minimum(
            pc.utf8_length(words).to_numpy(), self._allowed.shape[1] - 1
        )
        candidates = np.flatnonzero(self._allowed[0, lengths] >= 0)
        for start in range(0, len(candidates), _WORDS_PER_TRAVERSAL):
            batch = candidates[start : start + _WORDS_PER_TRAVERSAL]
            word_idx, term_idx, distances = self._walk(
                words.take(batch), lengths[batch]
            )
            order = np.lexsort((term_idx, distances, word_idx))
            best = order[np.unique(word_idx[order], return_index=True)[1]]
            best_terms[batch[word_idx[best]]], best_distances[batch[word_idx[best]]] = (
                term_idx[best],
                distances[best],
            )
        return best_terms, best_distances

    def _walk(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return the word index, term index and distance of every match, running all automata breadth-first at once.

        Bit ``i`` of ``states[k]`` is set if the current path is within ``k`` edits of the word's first ``i`` letters. A
        branch is pruned as soon as no bit is set within the edit distance that its terms allow.
        """
        letter_codes = find_sorted(
            self._alphabet, decode_code_points(flatten_bytes(words)[0])
        )
        letter_masks = np.zeros((len(words), len(self._alphabet) + 1), np.uint32)
        np.add.at(
            letter_masks,
            (segment_ids(lengths), letter_codes),
            (1 << concat_ranges(np.ones_like(lengths), lengths)).astype(np.uint32),
        )
        length_masks = ((2 << lengths.astype(np.int64)) - 1).astype(np.uint32)

        word_idx, nodes = np.arange(len(words)), np.zeros(len(words), np.int64)
        states = [
            np.full(len(words), (2 << edits) - 1, np.uint32)
            for edits in range(MAX_EDITS + 1)
        ]
        results = []
        while len(word_idx):
            parents = segment_ids(self._fan_out[nodes])
            word_idx, nodes = word_idx[parents], concat_ranges(
                self._first_child[nodes], self._fan_out[nodes]
            )
            allowed_edits = self._allowed.take(
                nodes * self._allowed.shape[1] + lengths[word_idx]
            )
            feasible = np.flatnonzero(allowed_edits >= 0)
            word_idx, nodes, parents, allowed_edits = (
                word_idx[feasible],
                nodes[feasible],
                parents[feasible],
                allowed_edits[feasible],
            )

            match_bits = letter_masks.take(
                word_idx * letter_masks.shape[1] + self._letter[nodes]
            )
            valid_bits = length_masks[word_idx]
            edit_bits = 0
            min_edits = np.zeros(len(word_idx), np.int8)
            for edits, state in enumerate(states):
                prev_state = state[parents]
                states[edits] = (prev_state << 1 & match_bits | edit_bits) & valid_bits
                edit_bits = prev_state | (prev_state | states[edits]) << 1
                min_edits += states[edits] == 0
            active = np.flatnonzero(min_edits <= allowed_edits)
            word_idx, nodes, states = (
                word_idx[active],
                nodes[active],
                [state[active] for state in states],
            )

            terminals = np.flatnonzero(self._term[nodes] >= 0)
            term_idx = self._term[nodes[terminals]]
            distances = sum(
                state[terminals] >> lengths[word_idx[terminals]] == 0
                for state in states
            )
            results.append(
                np.stack([word_idx[terminals], term_idx, distances])[
                    :, distances <= self._budgets[term_idx]
                ]
            )
        return np.concatenate(results, axis=1)
