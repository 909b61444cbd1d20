"""Tests for the Shapley contribution lookup tables."""

import numpy as np
import pytest

from creditloom.models.shapley import (
    Condition,
    Leaf,
    build_contribution_table,
    look_up_contributions,
    build_lookup_tables,
)


def build_full_tree(rng, depth, num_features, conditions):
    if not depth:
        return [Leaf(rng.normal(), conditions)]
    feature = int(rng.integers(num_features))
    threshold = float(rng.integers(10))
    left_share = rng.uniform(0.1, 0.9)
    low, high, share = conditions.get(feature, Condition())
    branches = Condition(low, min(high, threshold), share * left_share), Condition(
        max(low, threshold), high, share * (1 - left_share)
    )
    return [
        leaf
        for branch in branches
        for leaf in build_full_tree(
            rng, depth - 1, num_features, conditions | {feature: branch}
        )
    ]


@pytest.mark.parametrize(("depth", "width"), [(0, 3), (6, 3), (6, 50), (9, 50)])
def test_lookup_tables_match_sum_of_leaf_contributions(depth, width):
    rng = np.random.default_rng(1)
    leaves = [leaf for _ in range(2) for leaf in build_full_tree(rng, depth, width, {})]
    loans = rng.integers(-1, 11, (200, width)).astype(float)
    expected = np.zeros_like(loans)
    for leaf in leaves:
        condition_masks = [
            (low < loans[:, i]) & (loans[:, i] <= high)
            for i, (low, high, _) in leaf.conditions.items()
        ]
        bitmask = sum(is_met << bit for bit, is_met in enumerate(condition_masks))
        for feature, contributions in zip(
            leaf.conditions, build_contribution_table(leaf)
        ):
            expected[:, feature] += contributions[bitmask]
    np.testing.assert_allclose(
        look_up_contributions(build_lookup_tables(leaves), loans),
        expected,
        rtol=0,
        atol=1e-12,
    )


def test_lookup_table_count_and_size_are_bounded():
    leaves = build_full_tree(np.random.default_rng(2), 6, 50, {})
    tables = build_lookup_tables(leaves)
    assert len(tables) <= len(leaves) / 4
    assert (
        max(
            len(contributions)
            for _, by_feature in tables
            for contributions in by_feature.values()
        )
        <= 256
    )
