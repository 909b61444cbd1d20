"""Reshape wide tables to long format, so that a single aggregation handles any number of columns."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from creditloom.functions.dates import month_index, month_label
from creditloom.functions.sql import literal, quote

ALL = "ALL"
ALL_MONTHS = -1


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_columns``, ``position`` (0-based index in ``columns``) and ``value``."""
    cast_exprs = ", ".join(f"CAST({quote(name)} AS {as_type})" for name in columns)
    explode_expr = f"posexplode(CAST(array({cast_exprs}) AS array<{as_type}>)) AS (position, value)"
    return df.selectExpr(*map(quote, id_columns), explode_expr)


def value_at_position(values: Sequence[object]) -> str:
    """Return a SQL expression that indexes ``values`` by a melted row's ``position``."""
    return f"{literal(list(values))}[position]"


def with_null_row(df: DataFrame, **overrides: object) -> DataFrame:
    """Append a row that is null in every column except those set in ``overrides``.

    Aggregates skip nulls, so the row affects no metric but ensures its groups appear even for empty input.
    """
    column_exprs = (
        f"CAST({literal(overrides.get(field.name))} AS {field.dataType.simpleString()}) AS {quote(field.name)}"
        for field in df.schema
    )
    return df.union(df.sparkSession.sql(f"SELECT {', '.join(column_exprs)}"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_month_and_overall_groups(df: DataFrame, date_expr: str) -> DataFrame:
    """Emit each row under both its ``month`` and ``ALL_MONTHS``, so one scan aggregates both levels.

    Rows with a null date appear only in the overall group. A null row preserves that group for empty input.
    """
    months_expr = f"if({date_expr} IS NULL, array({ALL_MONTHS}), array({ALL_MONTHS}, {month_index(date_expr)}))"
    return with_null_row(
        df.selectExpr(f"explode({months_expr}) AS month", "*"), month=ALL_MONTHS
    )


def label_months(df: DataFrame) -> DataFrame:
    """Replace ``month`` from ``with_month_and_overall_groups`` with a leading ``cut_month``: ``yyyy-MM`` or ``ALL``."""
    label_expr = f"if(month = {ALL_MONTHS}, '{ALL}', {month_label('month')})"
    return df.selectExpr(f"{label_expr} AS cut_month", "* EXCEPT (month)")
