"""Dimension table operations: upserts, surrogate keys, point-in-time lookups and rating bands."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.sql import named, quote, struct_of, with_columns
from creditloom.operators.cumulative import number_rows
from creditloom.operators.joins import lookup_join
from creditloom.session import materialize

OPEN_END_DATE = "DATE '9999-12-31'"

# Band bounds have four decimal places.
_STEPS = 10_000


def upsert(
    dimension_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Merge ``changes_df``, which has one row per key, into the dimension (SCD Type 1) and add ``merge_action``.

    New keys are ``inserted`` with all their columns. Existing keys are ``updated`` in ``update_cols`` only, which
    preserves surrogate keys. All other rows are ``kept``.
    """
    target_df = with_columns(dimension_df, _stored="true")
    source_df = changes_df.selectExpr(
        *map(quote, keys), f"{struct_of(changes_df.columns)} AS _sent"
    )

    def build_merge_expr(name: str) -> str:
        if name in keys or name not in changes_df.columns:
            return quote(name)
        use_source = "_sent IS NOT NULL" if name in update_cols else "_stored IS NULL"
        return f"if({use_source}, _sent.{quote(name)}, {quote(name)}) AS {quote(name)}"

    action_expr = "CASE WHEN _stored IS NULL THEN 'inserted' WHEN _sent IS NULL THEN 'kept' ELSE 'updated' END"
    joined_df = target_df.join(source_df, list(keys), "full")
    return joined_df.selectExpr(
        *map(build_merge_expr, dimension_df.columns), f"{action_expr} AS merge_action"
    )


def with_surrogate_keys(
    new_df: DataFrame, dimension_df: DataFrame, id_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign sequential ids after the dimension's maximum id. A unique ``order_by`` makes the ids deterministic."""
    max_id = dimension_df.selectExpr(f"coalesce(max({quote(id_col)}), 0)").scalar()
    numbered_df = number_rows(new_df, [], order_by, id_col)
    return numbered_df.withColumn(id_col, numbered_df[id_col] + max_id)


def with_version_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col`` with ``columns`` of the version of ``key`` valid on ``date_col``, or null if none.

    A version is valid from ``fecha_inicio`` through ``fecha_fin``, and a null end date is open-ended. If versions
    overlap, the one that sorts highest by ``columns`` is used, so put the surrogate key first.

    Joining rows directly to versions would overload one task with a large customer's rows times its versions.
    Instead, distinct dates are joined to distinct validity periods, both bounded by the calendar, and the result
    is used as a lookup table.
    """
    periods_df = versions_df.groupBy(key, "fecha_inicio", "fecha_fin").agg(
        *named(_version=f"max({struct_of(columns)})")
    )
    candidates_df = df.select(key, date_col).distinct().join(periods_df, key)
    valid_df = candidates_df.filter(
        f"{quote(date_col)} BETWEEN fecha_inicio AND coalesce(fecha_fin, {OPEN_END_DATE})"
    )
    lookup_df = valid_df.groupBy(key, date_col).agg(
        *named(**{output_col: "max(_version)"})
    )
    return lookup_join(df, materialize(lookup_df), [key, date_col])


def with_rating_band(
    df: DataFrame, scale_df: DataFrame, pd_score: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the band where ``pd_minimo <= pd_score < pd_maximo``, or nulls if no band matches.

    An upper bound of 1 is inclusive. If bands overlap, the smallest ``id_riesgo`` is used. The range join is
    rewritten as an equi-join on buckets: each possible bound maps to an even bucket and each gap between bounds to
    an odd one. Each row thus costs one hash probe, and a score on a bound is distinguished exactly from nearby scores.
    """
    first = f"int(pd_minimo * {2 * _STEPS})"
    last = f"int(pd_maximo * {2 * _STEPS}) - if(pd_maximo = 1, 0, 1)"
    exploded_df = with_columns(
        scale_df.filter(f"{first} <= {last}"),
        _cell=f"explode(sequence({first}, {last}))",
    )
    buckets_df = exploded_df.groupBy("_cell").agg(*named(_band_id="min(id_riesgo)"))
    bands_df = scale_df.selectExpr("id_riesgo AS _band_id", *map(quote, columns))

    score = f"double({quote(pd_score)})"
    nearest = f"rint({score} * {_STEPS})"
    keyed_df = with_columns(
        df,
        _cell=f"try_cast(2 * {nearest} + signum({score} - {nearest} / {_STEPS}) AS int)",
    )
    return lookup_join(
        lookup_join(keyed_df, buckets_df, ["_cell"]), bands_df, ["_band_id"]
    ).drop("_cell", "_band_id")
