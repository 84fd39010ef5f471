"""Operators of a grouping genetic algorithm for bin packing (Falkenauer, 1996), applied to one bounded item pool.

A *packing* is an array mapping each item to its bin index; bins are numbered consecutively from 0.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

UNPLACED = -1


@dataclass(frozen=True)
class ItemPool:
    """The items to pack. No item may be longer than `capacity`."""

    lengths: np.ndarray
    capacity: int

    def fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key favoring fewer bins, then uneven loads, since a nearly empty bin is easiest to eliminate."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def fewest_bins(self) -> int:
        """Return the Martello-Toth L2 lower bound on the number of bins."""
        sizes = np.arange(self.capacity + 1)
        counts = np.bincount(self.lengths, minlength=len(sizes))
        is_large = 2 * sizes > self.capacity
        # Small items of size k or more can share a bin with a large item only if its residual capacity is at least k.
        demand = np.where(is_large, 0, counts * sizes)
        residuals = np.where(is_large, counts * (self.capacity - sizes), 0)[::-1]
        overflow = np.cumsum((demand - residuals)[::-1]).max()
        return int(counts[is_large].sum() - (-overflow // self.capacity))

    def best_fit(
        self, partial: np.ndarray, rng: np.random.Generator, disorder: float
    ) -> np.ndarray:
        """Apply best-fit decreasing: assign each unplaced item, longest first, to the fullest bin that fits it.

        `disorder` is the relative noise applied to the lengths when sorting the items.
        """
        is_placed = partial != UNPLACED
        packing = partial.astype(np.int32)
        packing[is_placed] = (np.cumsum(np.bincount(partial[is_placed]) > 0) - 1)[
            partial[is_placed]
        ]
        residuals = self.capacity - np.bincount(
            packing[is_placed], self.lengths[is_placed]
        ).astype(np.int64)
        unplaced = np.flatnonzero(~is_placed)
        unplaced = unplaced[
            np.argsort(
                -self.lengths[unplaced] * rng.normal(1, disorder, len(unplaced)),
                stable=True,
            )
        ]

        bins_by_residual: dict[int, list[int]] = defaultdict(list)
        usable_bins = np.flatnonzero(
            residuals >= self.lengths[unplaced].min(initial=self.capacity)
        )
        for bin_id, residual in zip(
            usable_bins.tolist(), residuals[usable_bins].tolist()
        ):
            bins_by_residual[residual].append(bin_id)
        sorted_residuals = sorted(bins_by_residual)
        num_bins = len(residuals)
        assignments = []
        for length in self.lengths[unplaced].tolist():
            pos = bisect_left(sorted_residuals, length)
            if pos == len(sorted_residuals):
                residual = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            else:
                residual = sorted_residuals[pos]
                bin_id = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    del sorted_residuals[pos]
            if not bins_by_residual[residual - length]:
                insort(sorted_residuals, residual - length)
            bins_by_residual[residual - length].append(bin_id)
            assignments.append(bin_id)
        packing[unplaced] = assignments
        return packing

    def crossover(
        self, receiver: np.ndarray, donor: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Create a child by injecting a random subset of the donor's fuller bins, intact, into the receiver.

        Receiver bins that now contain a duplicate item are removed, along with a few of the emptiest as a mutation.
        Displaced items are first swapped with shorter placed items, and the remainder are reinserted with best fit.
        """
        donor_loads = self.fills(donor)
        receiver_loads = self.fills(receiver)
        candidate_bins = np.flatnonzero(donor_loads >= np.median(donor_loads))
        is_injected = np.isin(
            donor,
            rng.choice(
                candidate_bins, 1 + int(len(candidate_bins) * rng.random() ** 3 / 2)
            ),
        )
        emptiest_bins = np.argsort(
            receiver_loads * rng.uniform(0.9, 1, len(receiver_loads))
        )[: rng.integers(2, 64)]
        is_displaced = np.isin(
            receiver, np.concatenate([receiver[is_injected], emptiest_bins])
        )
        partial = np.where(
            is_injected,
            len(receiver_loads) + donor,
            np.where(is_displaced, UNPLACED, receiver),
        )
        return self.best_fit(
            self._exchanged(partial, rng), rng, disorder=rng.choice([0, 0.05, 0.3])
        )

    def _exchanged(self, partial: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Swap at most one item per bin for the longest unplaced item that fits.

        Every swap increases the bin's load and leaves a shorter item unplaced.
        """
        placed = rng.permutation(np.flatnonzero(partial != UNPLACED))
        unplaced = np.flatnonzero(partial == UNPLACED)
        unplaced = unplaced[np.argsort(self.lengths[unplaced], stable=True)]
        placed_lengths = self.lengths[placed]
        unplaced_lengths = self.lengths[unplaced]
        max_lengths = (
            placed_lengths
            + self.capacity
            - np.bincount(partial[placed], placed_lengths).astype(np.int64)[
                partial[placed]
            ]
        )
        cumulative_counts = np.cumsum(
            np.bincount(unplaced_lengths, minlength=self.capacity + 1)
        )
        can_improve = cumulative_counts[max_lengths] > cumulative_counts[placed_lengths]

        packing = partial.copy()
        unplaced = unplaced.tolist()
        unplaced_lengths = unplaced_lengths.tolist()
        swapped_bins = set()
        for item, length, max_length in zip(
            *(
                values[can_improve].tolist()
                for values in (placed, placed_lengths, max_lengths)
            )
        ):
            pos = bisect_right(unplaced_lengths, max_length) - 1
            if (
                pos >= 0
                and unplaced_lengths[pos] > length
                and partial[item] not in swapped_bins
            ):
                swapped_bins.add(partial[item])
                packing[unplaced.pop(pos)], packing[item] = partial[item], UNPLACED
                del unplaced_lengths[pos]
        return packing

    def founders(
        self, population_size: int, rng: np.random.Generator
    ) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus randomized variants unless it meets the lower bound."""
        empty_packing = np.full(len(self.lengths), UNPLACED)
        baseline = self.best_fit(empty_packing, rng, disorder=0)
        num_variants = (
            population_size - 1 if self.cost(baseline)[0] > self.fewest_bins() else 0
        )
        return [
            baseline,
            *(
                self.best_fit(empty_packing, rng, disorder=0.05 * (1 + i))
                for i in range(num_variants)
            ),
        ]

    def evolve(
        self,
        population: list[np.ndarray],
        population_size: int,
        num_offspring: int,
        rng: np.random.Generator,
    ) -> list[np.ndarray]:
        """Breed up to `num_offspring` children by tournament selection and return the top `population_size`, best first."""
        packings_by_cost, lower_bound = {
            self.cost(packing): packing for packing in population
        }, self.fewest_bins()
        for _ in range(num_offspring):
            ranked_costs = sorted(packings_by_cost)[:population_size]
            if ranked_costs[0][0] <= lower_bound:
                break
            receiver_rank = rng.integers(len(ranked_costs), size=2).min()
            donor_rank = rng.integers(len(ranked_costs))
            child = self.crossover(
                packings_by_cost[ranked_costs[receiver_rank]],
                packings_by_cost[ranked_costs[donor_rank]],
                rng,
            )
            packings_by_cost = {self.cost(child): child} | {
                cost: packings_by_cost[cost] for cost in ranked_costs
            }
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]
