"""Column profiling.

Distinct values are counted by grouping on the value itself, so even a column of unique strings is distributed
across the cluster, and a dominant value is partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from creditloom.functions.numeric import percent, ratio, total, is_non_constant
from creditloom.functions.sql import (
    holds,
    map_lookup,
    named,
    one_of,
    quote,
    with_columns,
)
from creditloom.functions.windows import ranking
from creditloom.operators.quantiles import positional_quartiles
from creditloom.operators.reshape import (
    value_at_position,
    melt,
    union_all,
    with_null_row,
)
from creditloom.sources.tables import get_columns_by_type

MISSING_VALUE_MARKERS = ("", "NULL")
CRITICAL_MISSING_PCT = 50


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and value, with the value in ``number_value`` or ``text_value`` by type.

    Every column gets a row with both value fields null that holds its null count, even if that count is zero.
    """
    numeric_cols = set(get_columns_by_type(df, NumericType))
    weighted_df = with_null_row(df.selectExpr("*", "1 AS _weight"), _weight=0)

    def count_values(names: list[str], as_type: str, value_col: str) -> DataFrame:
        grouped = melt(weighted_df, names, ["_weight"], as_type).groupBy(
            "position", "value"
        )
        counts_df = grouped.agg(*named(n_rows="sum(_weight)"))
        return counts_df.selectExpr(
            f"string({value_at_position(names)}) AS column_name",
            f"value AS {value_col}",
            "n_rows",
        )

    numeric_counts_df = count_values(
        [name for name in columns if name in numeric_cols], "double", "number_value"
    )
    string_counts_df = count_values(
        [name for name in columns if name not in numeric_cols], "string", "text_value"
    )
    return union_all([numeric_counts_df, string_counts_df])


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its type, missing count, exact distinct count, and numeric min, max and mean.

    Long strings are only needed for the distinct count, so they are replaced by SHA-512 digests before the shuffle.
    """
    string_cols = {name: quote(name) for name in get_columns_by_type(df, StringType)}
    digests = {
        name: f"if(octet_length({col}) < 128, {col}, sha2({col}, 512))"
        for name, col in string_cols.items()
    }
    is_present = holds(
        f"number_value IS NOT NULL OR NOT {one_of('text_value', MISSING_VALUE_MARKERS)}"
    )
    missing_count_expr = f"sum(if({is_present}, 0, n_rows))"
    counts_df = value_counts(with_columns(df, **digests), columns)
    profile_df = counts_df.groupBy("column_name").agg(
        *named(
            n_missing=missing_count_expr,
            missing_pct=percent(missing_count_expr, "sum(n_rows)"),
            n_distinct=f"count_if({is_present})",
            min_value="min(number_value)",
            max_value="max(number_value)",
            mean_value=ratio(
                "sum(number_value * n_rows)", f"sum(n_rows) - {missing_count_expr}"
            ),
        )
    )
    dtypes = dict(df.dtypes)
    return profile_df.selectExpr(
        "column_name",
        f"{map_lookup('column_name', {name: dtypes[name] for name in columns})} AS data_type",
        "n_missing",
        "missing_pct",
        f"{holds(f'missing_pct > {CRITICAL_MISSING_PCT}')} AS critical",
        f"{ranking('n_missing DESC, column_name')} AS missing_ranking",
        "n_distinct",
        "min_value",
        "max_value",
        "mean_value",
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], top_n: int = 5, cardinality_limit: int = 20
) -> DataFrame:
    """Return each column's distinct count, min and max, with its ``top_n`` most frequent values by ``ranking``.

    An all-null column, or a numeric column with at least ``cardinality_limit`` distinct values, gets a single
    row with ranking 0.
    """
    counts_df = value_counts(df, columns)
    has_value = "number_value IS NOT NULL OR text_value IS NOT NULL"
    summary_df = counts_df.groupBy("column_name").agg(
        *named(
            n_distinct=f"count_if({has_value})",
            min_value="min(number_value)",
            max_value="max(number_value)",
        )
    )
    # Spark also applies a row-number filter before the shuffle, so each task shuffles only its local top N rows.
    rank_expr = ranking("n_rows DESC, number_value, text_value", ["column_name"])
    top_values_df = (
        counts_df.filter(has_value)
        .selectExpr("*", f"{rank_expr} AS ranking")
        .filter(f"ranking <= {top_n}")
    )
    join_condition = F.expr(
        f"column_name = leader_of AND (min_value IS NULL OR n_distinct < {cardinality_limit})"
    )
    joined_df = summary_df.join(
        top_values_df.withColumnRenamed("column_name", "leader_of"),
        join_condition,
        "left",
    )
    return joined_df.selectExpr(
        "column_name",
        "coalesce(ranking, 0) AS ranking",
        "n_distinct",
        "min_value",
        "max_value",
        "text_value",
        "number_value",
        "n_rows",
    )


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, exact median, sample stddev, min, max and positional quartiles per ``variable``."""
    quartiles = positional_quartiles(df, columns)
    q1, median, q3 = (
        f"double({value_at_position(values)})"
        for values in zip(*(quartiles.get(name, [None] * 3) for name in columns))
    )
    stats_df = (
        melt(with_null_row(df), columns)
        .groupBy("position")
        .agg(
            *named(
                variable=value_at_position(columns),
                n="count(value)",
                mean_value="avg(value)",
                median_value=median,
                std_value=f"CASE WHEN {is_non_constant('value')} THEN stddev_samp(value) WHEN count(value) > 0 THEN 0D END",
                min_value="min(value)",
                max_value="max(value)",
                q25=q1,
                q75=q3,
            )
        )
    )
    return stats_df.drop("position")


def herfindahl_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's Herfindahl index (sum of squared value shares) and largest share, ignoring nulls."""
    category_sizes_df = value_counts(df, columns).selectExpr(
        "column_name",
        "if(number_value IS NULL AND text_value IS NULL, NULL, n_rows) AS size",
    )
    return category_sizes_df.groupBy("column_name").agg(
        *named(
            n_values=total("size"),
            n_categories="count(size)",
            herfindahl=ratio("sum(pow(size, 2))", "pow(sum(size), 2)"),
            top_share=ratio("max(size)", "sum(size)"),
        )
    )
