"""Aggregations that combine sums with an exact distinct count, without shuffling the sums at the count's grain."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.functions.sql import (
    literal,
    named,
    quote,
    named_struct,
    explode_structs,
    with_columns,
)
from creditloom.operators.reshape import union_all


def summarize(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by non-null ``keys`` and aggregate, computing ``count(DISTINCT ...)`` measures separately.

    In a single aggregation, Spark shuffles a buffer of all other measures for each distinct value. Separating them
    shuffles only the distinct values themselves and reduces the sums to one row per group per task.
    """
    distinct_measures = {
        name: measure
        for name, measure in measures.items()
        if measure.startswith("count(DISTINCT ")
    }
    other_measures = {
        name: measure
        for name, measure in measures.items()
        if name not in distinct_measures
    }
    grouped = df.groupBy(*keys)
    joined_df = grouped.agg(*named(**other_measures)).join(
        grouped.agg(*named(**distinct_measures)).hint("shuffle_hash"), list(keys)
    )
    return joined_df.selectExpr(*map(quote, [*keys, *measures]))


def roll_up(
    df: DataFrame,
    keys: Sequence[str],
    hierarchies: Mapping[str, Sequence[str]],
    distinct_col: str,
    sums: Mapping[str, str],
) -> DataFrame:
    """Compute additive ``sums`` and the ``n_distinct`` count of ``distinct_col`` per key, ``hierarchy`` and ``node``.

    Each hierarchy lists its string columns from the top level down. A node is the array of labels on its path, so
    the root is an empty array. Rows are pre-aggregated by leaf before being exploded per level. For the distinct
    count, each value is reduced to its set of leaves (usually one), and values with the same set are counted together.
    """
    leaf_exprs = {
        name: f"array({', '.join(map(quote, levels))})"
        for name, levels in hierarchies.items()
    }
    leaf_sets_df = df.groupBy(*keys, distinct_col).agg(
        *named(**{name: f"collect_set({leaf})" for name, leaf in leaf_exprs.items()})
    )

    def aggregate_by_leaves(
        source_df: DataFrame, leaf_sets: Mapping[str, str], measures: Mapping[str, str]
    ) -> DataFrame:
        explode_expr = explode_structs(
            named_struct(hierarchy=literal(name), leaves=leaf_set)
            for name, leaf_set in leaf_sets.items()
        )
        return (
            source_df.selectExpr("*", explode_expr)
            .groupBy(*keys, "hierarchy", "leaves")
            .agg(*named(**measures))
        )

    partial_dfs = [
        aggregate_by_leaves(
            df, {name: f"array({leaf})" for name, leaf in leaf_exprs.items()}, sums
        ),
        aggregate_by_leaves(
            leaf_sets_df,
            {name: quote(name) for name in leaf_exprs},
            {"n_distinct": f"count({quote(distinct_col)})"},
        ),
    ]
    ancestors_expr = "transform(leaves, leaf -> transform(sequence(0, size(leaf)), depth -> slice(leaf, 1, depth)))"
    nodes_df = with_columns(
        union_all(partial_dfs),
        node=f"explode(array_distinct(flatten({ancestors_expr})))",
    )
    total_exprs = {name: f"sum({quote(name)})" for name in (*sums, "n_distinct")}
    return nodes_df.groupBy(*keys, "hierarchy", "node").agg(*named(**total_exprs))
