"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate.

By design, each tree is fitted on a few hundred rows regardless of table size. Spark samples the rows for all trees
in a single full scan using a seeded hash, then fits the trees in parallel and scores every row.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import literal, quote, with_columns
from creditloom.session import register_pickle_by_value
from creditloom.settings import IsolationForestSettings

_TREE_SCHEMA = "tree int, features array<bigint>, thresholds array<double>, path_lengths array<double>"

register_pickle_by_value(__name__)


def average_path_length(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_rows`` rows."""
    if num_rows <= 2:
        return float(num_rows == 2)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def grow_tree(sample: np.ndarray, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Build an isolation tree, stored as a complete binary tree where node ``n`` has children ``2n`` and ``2n + 1``.

    Nodes that do not split have an infinite threshold, so traversal takes the same number of steps for every row.
    """
    max_depth = math.ceil(math.log2(len(sample)))
    num_leaves = 2**max_depth
    features = np.zeros(num_leaves, np.int64)
    thresholds = np.full(num_leaves, np.inf)
    path_lengths = np.zeros(num_leaves)
    stack = [(1, 0, sample)]
    while stack:
        node, depth, rows = stack.pop()
        low = rows.min(axis=0, initial=np.inf)
        high = rows.max(axis=0, initial=-np.inf)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not splittable_features.size:
            path_lengths[(node << (max_depth - depth)) - num_leaves] = (
                depth + average_path_length(len(rows))
            )
            continue
        features[node] = feature = splittable_features[
            rng.integers(splittable_features.size)
        ]
        thresholds[node] = rng.uniform(low[feature], high[feature])
        right_mask = rows[:, feature] > thresholds[node]
        stack += [
            (2 * node, depth + 1, rows[~right_mask]),
            (2 * node + 1, depth + 1, rows[right_mask]),
        ]
    return {
        "features": features,
        "thresholds": thresholds,
        "path_lengths": path_lengths,
    }


def compute_path_lengths(tree: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Return each row's path length in ``tree``: the number of splits needed to isolate it."""
    num_leaves = len(tree["features"])
    values = rows.ravel()
    row_starts = np.arange(0, rows.size, rows.shape[1])
    node = np.ones(len(rows), np.int64)
    for _ in range(num_leaves.bit_length() - 1):
        node += node + (
            values[row_starts + tree["features"][node]] > tree["thresholds"][node]
        )
    return tree["path_lengths"][node - num_leaves]


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of isolation trees over numeric ``columns``, each fitted on ``sample_size`` rows."""

    columns: tuple[str, ...]
    trees: list[dict[str, np.ndarray]]
    sample_size: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        key_cols: Sequence[str],
        seed: int,
        settings: IsolationForestSettings = IsolationForestSettings(),
    ) -> "IsolationForest":
        """Fit a forest on non-null ``columns``. Sampling depends on the unique key ``key_cols``, not on row order."""
        num_rows = df.count()
        rows_per_tree = settings.rows_per_tree

        def fit_tree(candidates: pa.Table) -> pa.Table:
            tree_id = candidates["_tree"][0].as_py()
            sampled_rows = candidates.sort_by("_ticket")[:rows_per_tree]
            sample = np.column_stack(
                [sampled_rows[name].to_numpy() for name in columns]
            ).astype(float)
            tree = grow_tree(sample, np.random.default_rng([seed, tree_id]))
            return pa.table(
                {
                    "tree": pa.array([tree_id], pa.int32()),
                    **{name: [values] for name, values in tree.items()},
                }
            )

        candidates_df = _sample_rows_per_tree(
            df,
            key_cols,
            seed,
            settings.trees,
            share=2 * rows_per_tree / max(num_rows, 1),
        )
        grouped = candidates_df.select("_tree", "_ticket", *columns).groupBy("_tree")
        tree_rows = sorted(grouped.applyInArrow(fit_tree, _TREE_SCHEMA).collect())
        trees = [
            {
                name: np.array(row[name])
                for name in ("features", "thresholds", "path_lengths")
            }
            for row in tree_rows
        ]
        return cls(tuple(columns), trees, min(num_rows, rows_per_tree))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an anomaly score in (0, 1]: about 0.5 or less for inliers and close to 1 for outliers."""
        broadcast_trees = df.sparkSession.sparkContext.broadcast(self.trees)
        expected_total = len(self.trees) * average_path_length(max(self.sample_size, 2))

        @F.arrow_udf("double")
        def anomaly_score(*columns: pa.Array) -> pa.Array:
            rows = np.column_stack([column.to_numpy() for column in columns])
            return pa.array(
                np.exp2(
                    -sum(
                        compute_path_lengths(tree, rows)
                        for tree in broadcast_trees.value
                    )
                    / expected_total
                )
            )

        return df.withColumn(output_col, anomaly_score(*self.columns))


def _sample_rows_per_tree(
    df: DataFrame, key_cols: Sequence[str], seed: int, trees: int, share: float
) -> DataFrame:
    """Sample a fraction ``share`` of rows independently per ``_tree``, with a random ``_ticket`` for subsampling.

    The index of the first tree to sample a row is geometrically distributed. Drawing it directly means most rows
    need one hash instead of one per tree, because their index falls beyond the last tree.
    """

    def uniform_expr(salt: str) -> str:
        return f"shiftrightunsigned(xxhash64({', '.join(map(quote, key_cols))}, {seed}, {salt}), 11) / {2**53}D"

    first_tree_expr = (
        "1"
        if share >= 1
        else f"1 + floor(ln(1 - {uniform_expr('0')}) / {literal(math.log1p(-share))})"
    )
    eligible_df = with_columns(df, _first=first_tree_expr).filter(f"_first <= {trees}")
    exploded_df = with_columns(
        eligible_df, _tree=f"explode(sequence(int(_first), {trees}))"
    )
    sampled_df = exploded_df.filter(
        f"_tree = _first OR {uniform_expr('_tree')} < {literal(share)}"
    )
    return with_columns(sampled_df, _ticket=uniform_expr("-_tree"))
