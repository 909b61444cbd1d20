"""Outlier detection. Statistics are inlined as literals, so the input rows are never shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.functions.numeric import flag
from creditloom.functions.sql import (
    literal,
    concat_matching_names,
    quote,
    with_columns,
    with_wide_columns,
)
from creditloom.operators.quantiles import exact_quantiles
from creditloom.operators.scaling import learn_scales

# Prevents floating-point error from flagging a value that lies exactly on an IQR fence.
FENCE_TOLERANCE = 1e-9
QUARTILES = (0.25, 0.75)


def flag_iqr_outliers(
    df: DataFrame,
    columns: Sequence[str],
    factor: float = 1.5,
    skip_zero_iqr: bool = True,
    quartiles: Mapping[str, Sequence[float]] | None = None,
) -> DataFrame:
    """Add ``n_extreme``, ``extreme_columns`` and ``is_outlier`` using fences ``factor`` IQRs beyond the quartiles.

    Nulls are never flagged. A column with zero IQR is skipped if ``skip_zero_iqr`` is set; otherwise any value
    that differs from its quartiles is flagged. Pass precomputed ``quartiles`` to avoid scanning the table.
    """
    if quartiles is None:
        quartiles = exact_quantiles(df, columns, QUARTILES)
    conditions = {}
    for name, (q1, q3) in quartiles.items():
        if q1 < q3:
            margin = factor * (q3 - q1)
            lower_fence = q1 - margin - FENCE_TOLERANCE
            upper_fence = q3 + margin + FENCE_TOLERANCE
            conditions[name] = (
                f"{quote(name)} < {literal(lower_fence)} OR {quote(name)} > {literal(upper_fence)}"
            )
        elif not skip_zero_iqr:
            conditions[name] = f"{quote(name)} <> {literal(q1)}"
    counts_df = with_wide_columns(
        df,
        n_extreme=_count_true(list(conditions.values())),
        extreme_columns=concat_matching_names(conditions),
    )
    return with_columns(counts_df, is_outlier="n_extreme > 0")


def flag_zscore_outliers(
    df: DataFrame, columns: Sequence[str], threshold: float = 1.5
) -> DataFrame:
    """Add ``n_extreme``, ``max_z`` and ``is_outlier`` based on absolute z-scores.

    Uses the sample standard deviation. Nulls and constant columns have no z-score and are ignored.
    """
    scales = learn_scales(df, columns, sample=True)
    zscore_exprs = [
        f"abs({scale.standardize(quote(name))})"
        for name, scale in scales.items()
        if scale.deviation
    ]
    zscores_df = with_wide_columns(
        df, _z=f"CAST(array({', '.join(zscore_exprs)}) AS array<double>)"
    )
    extreme_count_expr = f"size(filter(_z, z -> z > {literal(threshold)}))"
    counts_df = with_columns(
        zscores_df, n_extreme=extreme_count_expr, max_z="array_max(_z)"
    )
    return with_columns(counts_df, is_outlier="n_extreme > 0").drop("_z")


def split_outliers(flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a flagged DataFrame into (inliers, outliers). Every row appears in exactly one of the two."""
    return flagged_df.filter("NOT is_outlier"), flagged_df.filter("is_outlier")


def _count_true(conditions: Sequence[str]) -> str:
    """Count true conditions with a balanced expression tree, because optimizer cost grows with expression depth."""
    if len(conditions) <= 1:
        return flag(conditions[0]) if conditions else "0"
    mid = len(conditions) // 2
    return f"({_count_true(conditions[:mid])} + {_count_true(conditions[mid:])})"
