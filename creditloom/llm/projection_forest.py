"""A forest of random-projection spill trees over unit vectors (Liu et al., 2004).

Each node splits on a random hyperplane through the origin, and a vector within ``spill`` of it goes to both children.
Hyperplanes are chosen by hashing the node's path, so no tree is stored and any task can compute any vector's leaves.
The collision probability of two vectors depends only on their angle, which determines the number of trees needed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, lru_cache
from statistics import NormalDist

import numpy as np

from creditloom.llm.arrays import mix64

_NUM_DIRECTIONS = 4096


@dataclass(frozen=True)
class Forest:
    """Spill trees deep enough that uniformly distributed vectors produce leaves of at most ``leaf_size``.

    The tree count is chosen so that a pair exactly at the threshold shares no leaf with probability ``miss_rate``;
    closer pairs are missed far less often. ``spill`` is in standard deviations of a projection. A branch whose
    vectors total about ``branch_values`` values is small enough for a single task to split locally.
    """

    leaf_size: int = 256
    spill: float = 0.1
    miss_rate: float = 0.001
    seed: int = 42
    branch_values: int = 2**20

    def tiers(self, dimensions: int) -> tuple["Forest", "Forest"]:
        """Return the upper (root to branch) and lower (branch to leaf) forests, each with half the ``miss_rate``."""
        lower = replace(self, miss_rate=self.miss_rate / 2)
        return (
            replace(
                lower, leaf_size=max(self.leaf_size, self.branch_values // dimensions)
            ),
            lower,
        )

    def shape(self, num_vectors: int, cosine: float) -> tuple[int, int]:
        """Return the depth and tree count needed to find pairs with similarity of at least ``cosine``."""
        if num_vectors <= self.leaf_size:
            return 0, 1
        depth = math.ceil(
            math.log(self.leaf_size / num_vectors)
            / math.log(NormalDist().cdf(self.spill))
        )
        tree_miss_rate = max(
            1 - (1 - _separation_probability(cosine, self.spill)) ** depth,
            self.miss_rate,
        )
        return depth, math.ceil(math.log(self.miss_rate) / math.log(tree_miss_rate))

    def leaves(
        self, unit_vectors: np.ndarray, roots: np.ndarray, depth: int, num_trees: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and their leaf ids for each tree. Rows with different ``roots`` never share a leaf."""
        directions = _random_directions(unit_vectors.shape[1], self.seed)
        for tree in range(num_trees):
            rows = np.arange(len(unit_vectors))
            nodes = mix64(mix64(roots) + tree)
            for _ in range(depth):
                projections = np.einsum(
                    "ij,ij->i", unit_vectors[rows], directions[nodes % _NUM_DIRECTIONS]
                )
                below = projections <= self.spill
                above = projections > -self.spill
                rows = np.concatenate([rows[below], rows[above]])
                nodes = mix64(np.concatenate([nodes[below], nodes[above] + 1]))
            yield rows, nodes.view(np.int64)


@lru_cache(maxsize=4)
def _random_directions(dimensions: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((_NUM_DIRECTIONS, dimensions))


@cache
def _separation_probability(cosine: float, spill: float, steps: int = 2000) -> float:
    """Return the probability that two vectors with this cosine similarity share no child after a split."""
    normal = NormalDist()
    sine = math.sqrt(max(1 - cosine**2, 1e-12))
    step_size = 6 / steps
    midpoints = (spill + (step + 0.5) * step_size for step in range(steps))
    return (
        2
        * step_size
        * sum(
            normal.pdf(x) * normal.cdf((-spill - cosine * x) / sine) for x in midpoints
        )
    )
