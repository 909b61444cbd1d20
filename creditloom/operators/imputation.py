"""Missing value detection and imputation."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from creditloom.functions.sql import any_of, literal, named, quote, with_columns
from creditloom.operators.quantiles import exact_quantiles
from creditloom.operators.reshape import melt
from creditloom.session import run_in_parallel
from creditloom.sources.tables import get_columns_by_type

FillValues = Mapping[str, float | str | None]

NUMERIC_STRATEGIES = ("median", "mean", "zero")
STRING_STRATEGIES = ("mode", "unknown")


class NullCounts(NamedTuple):
    """A table's row count and per-column null counts."""

    rows: int
    nulls: dict[str, int]

    def sparse(self, threshold: float) -> list[str]:
        """Return the columns whose null fraction exceeds ``threshold``."""
        return [
            name
            for name, null_count in self.nulls.items()
            if null_count and null_count / self.rows > threshold
        ]


def count_nulls(df: DataFrame, columns: Sequence[str]) -> NullCounts:
    """Count total rows and nulls per column in a single scan."""
    count_exprs = ", ".join(
        ["count(*)", *(f"count({quote(name)})" for name in columns)]
    )
    row_count, *non_null_counts = df.selectExpr(f"array({count_exprs})").collect()[0][0]
    return NullCounts(
        row_count,
        {name: row_count - count for name, count in zip(columns, non_null_counts)},
    )


def has_missing(columns: Sequence[str]) -> str:
    """Build a predicate that is true when any of ``columns`` is null."""
    return any_of(f"{quote(name)} IS NULL" for name in columns)


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each column, omitting all-null columns."""
    return {
        name: median for name, (median,) in exact_quantiles(df, columns, [0.5]).items()
    }


def means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the mean of each column, omitting all-null columns."""
    means_df = (
        melt(df, columns).filter("value IS NOT NULL").groupBy("position").avg("value")
    )
    return {columns[position]: mean for position, mean in means_df.collect()}


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Compute each column's mode as a string, omitting all-null columns. Ties go to the smallest by code point."""
    counts_df = (
        melt(df, columns, as_type="string")
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .count()
    )
    modes_df = counts_df.groupBy("position").agg(
        *named(mode="min_by(value, struct(-count, value))")
    )
    return {columns[position]: mode for position, mode in modes_df.collect()}


def compute_fill_values(
    df: DataFrame,
    columns: Sequence[str],
    numeric_strategy: str = "median",
    string_strategy: str = "mode",
    unknown_label: str = "Unknown",
) -> FillValues:
    """Compute the fill value for each numeric or string column in ``columns``.

    Numeric columns use the ``median``, ``mean`` or ``zero`` strategy, and stay null if the statistic is undefined.
    String columns use their ``mode``, or ``unknown_label`` if the strategy is ``unknown`` or the column is all null.
    """
    if (
        numeric_strategy not in NUMERIC_STRATEGIES
        or string_strategy not in STRING_STRATEGIES
    ):
        raise ValueError(
            f"fill numbers by one of {NUMERIC_STRATEGIES} and text by one of {STRING_STRATEGIES}"
        )
    numeric_cols = [
        name for name in get_columns_by_type(df, NumericType) if name in columns
    ]
    string_cols = [
        name for name in get_columns_by_type(df, StringType) if name in columns
    ]
    statistic_fn = {"median": medians, "mean": means}.get(numeric_strategy)
    numeric_fills, string_fills = run_in_parallel(
        df.sparkSession,
        lambda: (
            statistic_fn(df, numeric_cols)
            if statistic_fn
            else dict.fromkeys(numeric_cols, 0.0)
        ),
        lambda: (
            compute_modes(df, string_cols)
            if string_cols and string_strategy == "mode"
            else {}
        ),
    )
    return (
        dict.fromkeys(numeric_cols)
        | numeric_fills
        | dict.fromkeys(string_cols, unknown_label)
        | string_fills
    )


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace nulls with ``fill_values``.

    Numeric columns are cast to double because the median of integers can be fractional.
    """
    fill_exprs = {
        name: f"coalesce({'string' if isinstance(value, str) else 'double'}({quote(name)}), {literal(value)})"
        for name, value in fill_values.items()
    }
    return with_columns(df, **fill_exprs)
