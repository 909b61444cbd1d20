"""Pearson correlations, using built-in aggregates for a few columns and matrix products for many."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.numeric import clip, pearson
from creditloom.functions.sql import (
    literal,
    named,
    quote,
    named_struct,
    explode_structs,
    with_columns,
)
from creditloom.functions.windows import ranking
from creditloom.operators.imputation import means
from creditloom.operators.reshape import value_at_position, melt, with_null_row
from creditloom.session import register_pickle_by_value

_SUMS = ("n", "x", "y", "xx", "yy", "xy")
_RANGES = ("min_x", "max_x", "min_y", "max_y")

register_pickle_by_value(__name__)


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Rank features by their absolute correlation with ``target``.

    ``correlation`` treats missing values as 0 and is 0 where undefined. ``correlation_complete`` excludes
    missing values and is null where undefined.
    """
    long_df = melt(with_null_row(df), features, [target])
    target_expr = f"double({quote(target)})"
    correlations_df = long_df.groupBy("position").agg(
        *named(
            feature=value_at_position(features),
            correlation=f"coalesce({pearson('coalesce(value, 0D)', target_expr)}, 0D)",
            correlation_complete=pearson("value", target_expr),
        )
    )
    return with_columns(
        correlations_df, importance="100 * abs(correlation)"
    ).selectExpr(
        "feature",
        "correlation",
        "importance",
        f"{ranking('round(importance, 6) DESC, feature')} AS ranking",
        "correlation_complete",
    )


def correlated_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Return the column pairs whose absolute correlation exceeds ``threshold``.

    Intended for a small number of columns. ``variable_a`` is the one that comes first in ``columns``.
    """
    pairs = list(combinations(columns, 2))
    pair_values_df = df.selectExpr(
        explode_structs(
            named_struct(
                position=str(position),
                x=f"double({quote(x_col)})",
                y=f"double({quote(y_col)})",
            )
            for position, (x_col, y_col) in enumerate(pairs)
        )
    )
    x_cols, y_cols = zip(*pairs)
    correlations_df = pair_values_df.groupBy("position").agg(
        *named(
            variable_a=value_at_position(x_cols),
            variable_b=value_at_position(y_cols),
            correlation=pearson("x", "y"),
        )
    )
    return correlations_df.drop("position").filter(
        f"abs(correlation) > {literal(threshold)}"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the pairwise-complete ``correlation`` for each (``earlier``, ``later``) index pair in ``columns``.

    Fifty columns yield 1,225 pairs, too many for one aggregate each. Instead, each task computes partial sums
    for all pairs with matrix products, and Spark merges them by pair. Columns are mean-centred first to avoid
    precision loss in the sums of squares.
    """
    column_means = means(df, columns)
    centred_df = df.selectExpr(
        *(
            f"double({quote(name)}) - {literal(column_means.get(name, 0.0))} AS c{i}"
            for i, name in enumerate(columns)
        )
    )
    schema = ", ".join(
        [
            "earlier bigint",
            "later bigint",
            *(f"{name} double" for name in _SUMS + _RANGES),
        ]
    )
    partial_stats_df = centred_df.mapInArrow(
        lambda batches: _compute_pair_stats(batches, len(columns)), schema
    )
    totals_df = partial_stats_df.groupBy("earlier", "later").agg(
        *named(**{name: f"sum({name})" for name in _SUMS}),
        *named(defined="min(min_x) < max(max_x) AND min(min_y) < max(max_y)"),
    )
    r = "try_divide(n * xy - x * y, sqrt(greatest((n * xx - x * x) * (n * yy - y * y), 0D)))"
    return totals_df.selectExpr(
        "int(earlier)",
        "int(later)",
        f"if(defined, {clip(r, -1.0, 1.0)}, NULL) AS correlation",
    )


def _compute_pair_stats(
    batches: Iterator[pa.RecordBatch], num_cols: int
) -> Iterator[pa.RecordBatch]:
    """Compute ``_SUMS`` and ``_RANGES`` for each column pair in one partition.

    Matrix entry [i, j] describes column i over the rows where column j is not missing.
    """
    n, x, xx, xy = np.zeros((4, num_cols, num_cols))
    mins = np.full((num_cols, num_cols), np.inf)
    maxs = np.full((num_cols, num_cols), -np.inf)
    for batch in batches:
        raw_values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        valid_mask = ~np.isnan(raw_values)
        weights = valid_mask.astype(float)
        values = np.where(valid_mask, raw_values, 0.0)
        n += weights @ weights.T
        x += values @ weights.T
        xx += (values * values) @ weights.T
        xy += values @ values.T
        # Ranges are only used to detect a constant column within a pair, so skip entries that already have min < max.
        for j in range(num_cols):
            constant_idx = np.flatnonzero(mins[:, j] >= maxs[:, j])
            paired_values = raw_values[np.ix_(constant_idx, valid_mask[j])]
            mins[constant_idx, j] = np.fmin(
                mins[constant_idx, j], np.fmin.reduce(paired_values, 1, initial=np.inf)
            )
            maxs[constant_idx, j] = np.fmax(
                maxs[constant_idx, j], np.fmax.reduce(paired_values, 1, initial=-np.inf)
            )
    row_idx, col_idx = np.triu_indices(num_cols, 1)
    matrices = (n, x, x.T, xx, xx.T, xy, mins, maxs, mins.T, maxs.T)
    pair_stats = [row_idx, col_idx, *(matrix[row_idx, col_idx] for matrix in matrices)]
    yield pa.record_batch(pair_stats, names=["earlier", "later", *_SUMS, *_RANGES])
