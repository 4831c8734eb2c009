"""Batched Viterbi decoding with a uniform penalty for switching labels."""

from __future__ import annotations

import numpy as np

from spinlog.llm.kernels.arrays import lengths_to_offsets, concat_ranges


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels that maximize each sequence's sum of ``scores[label, item]`` minus ``penalty`` per switch.

    Sequence ``i`` spans items ``bounds[i]`` to ``bounds[i + 1]``. Ties favor not switching, then the lower label.
    """
    lattice = _forward_pass(scores, np.diff(bounds), np.float32(penalty))
    # Backtrack: a path switches from the previous item's best label if its own trailed there by more than the penalty.
    num_items = lattice.shape[1]
    switches = np.append(
        -1, np.flatnonzero(lattice - lattice.max(axis=0) < -np.float32(penalty))
    )
    labels = np.zeros(num_items, np.int64)
    seq_starts, ends = bounds[:-1], bounds[1:]
    while (is_active := ends > seq_starts).any():
        seq_starts = seq_starts[is_active]
        ends = ends[is_active]
        label = lattice[:, ends - 1].argmax(axis=0)
        last_switch = (
            switches[np.searchsorted(switches, label * num_items + ends - 1) - 1]
            - label * num_items
        )
        starts = np.maximum(last_switch + 1, seq_starts)
        labels[concat_ranges(starts, ends - starts)] = np.repeat(label, ends - starts)
        ends = starts
    return labels


def _forward_pass(
    scores: np.ndarray, lengths: np.ndarray, penalty: np.float32
) -> np.ndarray:
    """Compute the best path score for each label and item, up to an additive constant per item.

    Items are reordered by time step, longest sequence first, so a single slice advances all active sequences.
    """
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = concat_ranges(np.zeros_like(lengths), lengths)
    step_starts = lengths_to_offsets(np.bincount(steps))
    positions = step_starts[steps] + np.repeat(rank, lengths)
    lattice = np.empty(scores.shape, np.float32)
    lattice[:, positions] = scores
    step_bounds = step_starts.tolist()
    for prev_start, start, end in zip(step_bounds, step_bounds[1:], step_bounds[2:]):
        prev_scores = lattice[:, prev_start : prev_start + end - start]
        lattice[:, start:end] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -penalty
        )
    return lattice.take(positions, axis=1)
