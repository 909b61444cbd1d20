"""Exact per-row SHAP values for a boosted-tree classifier.

The values follow Lundberg, Erion and Lee, "Consistent Individualized Feature Attribution for Tree
Ensembles" (2018): an excluded feature is marginalized out using the training row counts of each branch.

A leaf depends on at most ``depth`` features, and its contributions depend only on which of its conditions a row
satisfies. They are therefore precomputed for all 2^depth bit patterns, leaving only a lookup per row.
Adjacent leaves share most of their splits, so their tables are summed and a single lookup covers them all.
"""

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from creditloom.functions.sql import literal, with_columns
from creditloom.models.boosting import RiskModel
from creditloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A lookup table has at most 2**SPLITS_PER_TABLE patterns, unless a single leaf needs more.
SPLITS_PER_TABLE = 8

# (feature index, threshold), representing the predicate ``value <= threshold``.
Split = tuple[int, float]
# A leaf group's splits and per-feature contributions, indexed by a pattern whose bit j is the outcome of split j.
SharedTable = tuple[list[Split], dict[int, np.ndarray]]


class Condition(NamedTuple):
    """A constraint ``low < value <= high`` on the path to a leaf, and the ``share`` of training rows that passed it."""

    low: float = -np.inf
    high: float = np.inf
    share: float = 1.0


class Leaf(NamedTuple):
    """A leaf's additive log-odds value and its path conditions, keyed by feature index."""

    value: float
    conditions: dict[int, Condition]

    @property
    def splits(self) -> set[Split]:
        """The splits that determine which conditions a row satisfies."""
        bounds = (
            (feature, bound)
            for feature, (low, high, _) in self.conditions.items()
            for bound in (low, high)
        )
        return {(feature, bound) for feature, bound in bounds if math.isfinite(bound)}


def read_leaves(nodes_df: DataFrame, tree_weights: list[float]) -> list[Leaf]:
    """Extract an ensemble's leaves from the node table saved by MLlib."""
    nodes_by_id = {
        (row.treeID, row.nodeData.id): row.nodeData for row in nodes_df.collect()
    }

    def iter_leaves(
        tree_id: int, node: Row, conditions: dict[int, Condition]
    ) -> Iterator[Leaf]:
        if node.leftChild < 0:
            yield Leaf(tree_weights[tree_id] * node.prediction, conditions)
            return
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, share = conditions.get(feature, Condition())
        branches = (
            (node.leftChild, low, min(high, threshold)),
            (node.rightChild, max(low, threshold), high),
        )
        for child_id, child_low, child_high in branches:
            child = nodes_by_id[tree_id, child_id]
            child_condition = Condition(
                child_low, child_high, share * child.rawCount / node.rawCount
            )
            yield from iter_leaves(
                tree_id, child, conditions | {feature: child_condition}
            )

    return [
        leaf
        for tree_id in range(len(tree_weights))
        for leaf in iter_leaves(tree_id, nodes_by_id[tree_id, 0], {})
    ]


def expected_value(leaves: list[Leaf]) -> float:
    """Return the expected log-odds with all features marginalized out."""
    return float(
        sum(
            leaf.value * np.prod([share for *_, share in leaf.conditions.values()])
            for leaf in leaves
        )
    )


def build_contribution_table(leaf: Leaf) -> np.ndarray:
    """Precompute ``table[k, pattern]``, the leaf's contribution to its k-th feature.

    Bit j of ``pattern`` is set when condition j is satisfied. The sum over coalitions is the integral of a
    polynomial (Owen's multilinear extension), which Gauss-Legendre quadrature evaluates exactly.
    """
    num_conditions = len(leaf.conditions)
    shares = np.array([condition.share for condition in leaf.conditions.values()])[
        :, None
    ]
    satisfied = (np.arange(2**num_conditions) >> np.arange(num_conditions)[:, None]) & 1
    points, weights = np.polynomial.legendre.leggauss(num_conditions // 2 + 1)
    inclusion_probs = (points + 1) / 2
    factors = (
        inclusion_probs * satisfied[..., None]
        + (1 - inclusion_probs) * shares[..., None]
    )
    return (
        leaf.value
        * (satisfied - shares)
        * ((factors.prod(axis=0) / factors) @ (weights / 2))
    )


def build_lookup_tables(leaves: list[Leaf]) -> list[SharedTable]:
    """Build one lookup table per group of consecutive leaves that use up to ``SPLITS_PER_TABLE`` distinct splits."""
    groups: list[tuple[set[Split], list[Leaf]]] = []
    for leaf in leaves:
        if not groups or len(groups[-1][0] | leaf.splits) > SPLITS_PER_TABLE:
            groups.append((set(), []))
        splits, group_leaves = groups[-1]
        splits.update(leaf.splits)
        group_leaves.append(leaf)
    return [
        _build_shared_table(sorted(splits), group_leaves)
        for splits, group_leaves in groups
    ]


def look_up_contributions(tables: list[SharedTable], rows: np.ndarray) -> np.ndarray:
    """Return the contribution of every feature for each row in ``rows``."""
    values = np.ascontiguousarray(rows.T)
    result = np.zeros_like(values)

    # Cache split outcomes, since all trees use the same few thresholds per feature.
    @cache
    def evaluate_split(feature: int, threshold: float) -> np.ndarray:
        return (values[feature] <= threshold).view(np.uint8)

    for splits, feature_tables in tables:
        bits = np.zeros(len(rows), np.min_scalar_type(2 ** len(splits) - 1))
        for split in reversed(splits):
            bits += bits
            bits += evaluate_split(*split)
        patterns = bits.astype(np.intp)
        for feature, feature_table in feature_tables.items():
            # Patterns are always in range; mode="wrap" only avoids NumPy's slower bounds check.
            result[feature] += feature_table.take(patterns, mode="wrap")
    return result.T


def explain(model: RiskModel, model_path: str, df: DataFrame) -> DataFrame:
    """Score ``df`` with the model saved at ``model_path``, adding ``base_value`` and a ``contributions`` array.

    Contributions follow the model's feature order. Their sum plus the base value equals the row's log-odds.
    """
    spark = df.sparkSession
    num_features = len(model.preparation.features)
    weights = [model.calibration.slope * weight for weight in model.trees.treeWeights]
    leaves = read_leaves(spark.read.parquet(f"{model_path}/trees/data"), weights)
    broadcast_tables = spark.sparkContext.broadcast(build_lookup_tables(leaves))

    @F.arrow_udf("array<double>")
    def compute_contributions(features: pa.Array) -> pa.Array:
        shap_values = look_up_contributions(
            broadcast_tables.value,
            features.flatten().to_numpy().reshape(-1, num_features),
        )
        return pa.ListArray.from_arrays(
            np.arange(0, shap_values.size + 1, num_features, dtype=np.int32),
            shap_values.ravel(),
        )

    base_value = literal(model.calibration.intercept + expected_value(leaves))
    scored_df = with_columns(
        model.score_features(model.with_features(df)), base_value=base_value
    )
    return scored_df.withColumn(
        "contributions", compute_contributions("features")
    ).drop("features")


def _build_shared_table(splits: list[Split], leaves: list[Leaf]) -> SharedTable:
    patterns = np.arange(2 ** len(splits))
    split_outcomes = {split: (patterns >> bit) & 1 for bit, split in enumerate(splits)}
    feature_tables = {}
    for leaf in leaves:
        leaf_patterns = np.zeros_like(patterns)
        for bit, (feature, (low, high, _)) in enumerate(leaf.conditions.items()):
            leaf_patterns += (
                split_outcomes.get((feature, high), 1)
                > split_outcomes.get((feature, low), 0)
            ) << bit
        for feature, contributions in zip(
            leaf.conditions, build_contribution_table(leaf)
        ):
            feature_tables[feature] = (
                feature_tables.get(feature, 0) + contributions[leaf_patterns]
            )
    return splits, feature_tables
