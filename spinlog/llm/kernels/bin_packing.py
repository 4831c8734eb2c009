"""A single island of an island-model grouping genetic algorithm for bin packing, based on Falkenauer.

A packing maps each item to a bin index. Bin indices are contiguous from 0, and items are sorted by descending length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 12
_MAX_DISSOLVED_BINS = 6


@dataclass(frozen=True)
class Island:
    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths).astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count plus a fractional tie-breaker favoring uneven fills, which make a bin easier to empty."""
        fill_ratios = self.loads(packing) / self.capacity
        return len(fill_ratios) + 1 - float(np.mean(fill_ratios**2))

    def fewest_bins(self) -> int:
        """Return the Martello-Toth L2 lower bound. Items too long to share a bin with one of size k count as full bins."""
        length_counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        cum_items = np.cumsum(length_counts)
        cum_tokens = np.cumsum(length_counts * np.arange(len(length_counts)))
        k = np.arange(1, (self.capacity + 1) // 2 + 1)
        shared_bins = -(
            (cum_tokens[k - 1] - cum_tokens[self.capacity - k]) // self.capacity
        )
        return int(
            max(
                (cum_items[-1] - cum_items[self.capacity - k] + shared_bins).max(),
                cum_items[-1] - cum_items[self.capacity // 2],
            )
        )

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: one best-fit-decreasing packing, plus packings that try to fill bins exactly.

        Elitism guarantees that the final result is never worse than best-fit decreasing.
        """
        return [
            self.best_fit(np.full(len(self.lengths), _UNPLACED)),
            *(self._exact_fills() for _ in range(count - 1)),
        ]

    def evolve(
        self, population: list[np.ndarray], generations: int, size: int
    ) -> list[np.ndarray]:
        """Generate ``size`` children per generation and keep the ``size`` best distinct packings, sorted by cost.

        Stops early after a generation whose best packing reaches the lower bound.
        """
        by_cost, lower_bound = {
            self.cost(packing): packing for packing in population
        }, self.fewest_bins()
        for _ in range(generations):
            tournament_winners = self.random.choice(
                sorted(by_cost), size=(size, 2, 2)
            ).min(axis=2)
            children = [
                self.cross(by_cost[cost_a], by_cost[cost_b])
                for cost_a, cost_b in tournament_winners
            ]
            by_cost |= {self.cost(child): child for child in children}
            by_cost = {cost: by_cost[cost] for cost in sorted(by_cost)[:size]}
            if int(min(by_cost)) <= lower_bound:
                break
        return [by_cost[cost] for cost in sorted(by_cost)]

    def cross(self, parent_a: np.ndarray, parent_b: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the fullest bins of ``parent_b`` into ``parent_a``.

        Bins of ``parent_a`` that contain an injected item are removed, as are a few of its emptiest bins as a mutation.
        All displaced items are reinserted by best fit.
        """
        is_injected = self._pick(-self.loads(parent_b), _MAX_INJECTED_BINS)[parent_b]
        is_removed = self._pick(self.loads(parent_a), _MAX_DISSOLVED_BINS)
        is_removed[parent_a[is_injected]] = True
        inherited = np.where(is_removed[parent_a], _UNPLACED, parent_a)
        return self.best_fit(
            np.where(is_injected, parent_b + len(is_removed), inherited)
        )

    def best_fit(self, partial_packing: np.ndarray) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin it fits in, opening a new bin if needed."""
        packing = partial_packing.copy()
        unplaced = np.flatnonzero(partial_packing == _UNPLACED)
        residuals = self.capacity - self.loads(partial_packing + 1)[1:]
        usable_bins = np.flatnonzero(
            (residuals >= self.lengths[unplaced].min(initial=self.capacity))
            & (residuals < self.capacity)
        )
        open_bins = sorted(zip(residuals[usable_bins].tolist(), usable_bins.tolist()))
        num_bins = len(residuals)
        for item, length in zip(unplaced.tolist(), self.lengths[unplaced].tolist()):
            position = bisect_left(open_bins, (length, 0))
            residual, bin_idx = (
                open_bins.pop(position)
                if position < len(open_bins)
                else (self.capacity, num_bins)
            )
            packing[item], num_bins = bin_idx, max(num_bins, bin_idx + 1)
            if residual > length:
                insort(open_bins, (residual - length, bin_idx))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _pick(self, keys: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of up to ``max_bins`` bins, sampled at random from those with the lowest keys."""
        candidates = np.argsort(keys + self.random.random(len(keys)))[: 3 * max_bins]
        mask = np.zeros(len(keys), bool)
        mask[self.random.choice(candidates, self.random.integers(1, max_bins + 1))] = (
            True
        )
        return mask

    def _exact_fills(self) -> np.ndarray:
        """Build a randomized greedy packing that fills bins exactly where possible.

        Each bin starts with the longest remaining item, followed by one or two items that fill it exactly, or else by
        the longest item that fits.
        """
        remaining_counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        is_available = remaining_counts > 0
        next_item = (len(self.lengths) - np.cumsum(remaining_counts)).tolist()
        packing = np.zeros(len(self.lengths), np.int64)
        num_placed = 0
        bin_idx = 0
        residual = self.capacity
        while num_placed < len(packing):
            candidate_lengths = np.flatnonzero(is_available[: residual + 1])
            if not len(candidate_lengths):
                bin_idx, residual = bin_idx + 1, self.capacity
                continue
            length = int(candidate_lengths[-1])
            if length < residual < self.capacity and len(
                pair_lengths := candidate_lengths[
                    is_available[residual - candidate_lengths]
                ]
            ):
                length = int(pair_lengths[self.random.integers(len(pair_lengths))])
            packing[next_item[length]] = bin_idx
            next_item[length] += 1
            remaining_counts[length] -= 1
            is_available[length], num_placed, residual = (
                remaining_counts[length] > 0,
                num_placed + 1,
                residual - length,
            )
        return packing
