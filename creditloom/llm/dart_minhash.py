"""DartMinHash (Christiani, 2020): weighted MinHash whose cost is additive in the set size and signature size.

Each element has a (weight, rank) quadrant of hash-generated points, called darts, averaging one per unit area. A
dart hits a set if it lies within the set's weight for that element. Every dart maps to one coordinate of the
signature, which keeps the lowest-ranked hit. Two sets keep the same dart with probability equal to their weighted
Jaccard similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

import math
from typing import NamedTuple

import numpy as np

from creditloom.llm.arrays import GOLDEN_RATIO_64, mix64, segment_ids, concat_ranges

# Poisson(1) lookup table for the number of darts in a unit-area cell, indexed by the top 16 bits of the cell's hash.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(n) for n in range(12)]),
    np.arange(2**16) + 0.5,
)
_SETS_PER_BATCH = 32


class WeightedSets(NamedTuple):
    """Weighted sets in CSR layout.

    Set ``s`` holds the hashed ``elements[bounds[s]:bounds[s + 1]]`` and the corresponding positive ``weights``.
    """

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(
            segment_ids(np.diff(self.bounds)), self.weights, len(self.bounds) - 1
        )

    def entries_of(self, set_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the element indices of the given sets and, for each element, its set's index in ``set_ids``."""
        sizes = self.bounds[set_ids + 1] - self.bounds[set_ids]
        return concat_ranges(self.bounds[set_ids], sizes), segment_ids(sizes)


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return a signature of ``num_hashes`` hashes per set, identifying the lowest-ranked dart in each coordinate.

    Darts are generated up to the rank at which all coordinates are likely to be hit, and the range is extended for
    sets that still have empty coordinates. Weights of about 1 or more are the cheapest to hash. All empty sets have
    the same signature.
    """
    total_weights = sets.totals()
    min_ranks = np.full((len(total_weights), num_hashes), np.inf)
    start_ranks = np.zeros(len(total_weights), np.int64)
    pending = np.flatnonzero(total_weights)
    num_darts = num_hashes * (math.log(num_hashes) + 0.5)
    while len(pending):
        for set_ids in np.array_split(
            pending, math.ceil(len(pending) / _SETS_PER_BATCH)
        ):
            rank_spans = np.ceil(num_darts / total_weights[set_ids]).astype(np.int64)
            min_ranks[set_ids] = np.minimum(
                min_ranks[set_ids],
                _throw_darts(
                    sets, set_ids, start_ranks[set_ids], rank_spans, num_hashes
                ),
            )
            start_ranks[set_ids] += rank_spans
        pending = pending[np.isinf(min_ranks[pending]).any(axis=1)]
        num_darts = 2 * num_hashes
    return mix64(min_ranks.view(np.uint64))


def _throw_darts(
    sets: WeightedSets,
    set_ids: np.ndarray,
    start_ranks: np.ndarray,
    rank_spans: np.ndarray,
    num_hashes: int,
) -> np.ndarray:
    """Return each set's minimum hit rank per coordinate within ``[start_ranks, start_ranks + rank_spans)``.

    The weight axis is split into regions of width 1, 2, 4 and so on, and each region into unit-area cells.
    """
    min_ranks = np.full(len(set_ids) * num_hashes, np.inf)
    (entries, set_idx), width = sets.entries_of(set_ids), 1
    while len(entries):
        cell_counts = rank_spans[set_idx] * width
        entry_idx = segment_ids(cell_counts)
        cells = concat_ranges(start_ranks[set_idx] * width, cell_counts)
        cell_hashes = mix64(
            mix64(sets.elements[entries] + width)[entry_idx]
            + cells.view(np.uint64) * GOLDEN_RATIO_64
        )
        dart_counts = _POISSON_TABLE[(cell_hashes >> 48).view(np.int64)]
        cell_idx = segment_ids(dart_counts)
        darts = mix64(
            cell_hashes[cell_idx] + concat_ranges(0, dart_counts).view(np.uint64)
        )
        entry_idx = entry_idx[cell_idx]

        ranks = (cells[cell_idx] + (darts >> 16).view(np.int64) * 2.0**-48) / width
        coverage = (sets.weights[entries] - (width - 1)) / width
        if coverage.min() < 1:
            ranks[mix64(darts) * 2.0**-64 >= coverage[entry_idx]] = np.inf
        np.minimum.at(
            min_ranks,
            set_idx[entry_idx] * num_hashes
            + ((darts & 0xFFFF) * num_hashes >> 16).view(np.int64),
            ranks,
        )
        entries = entries[coverage > 1]
        set_idx = set_idx[coverage > 1]
        width = 2 * width
    return min_ranks.reshape(-1, num_hashes)
