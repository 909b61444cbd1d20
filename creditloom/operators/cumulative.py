"""Running totals and row numbers that stay parallel for skewed keys and unpartitioned windows.

A window processes each key in a single task. Above ``ROWS_PER_SLICE`` rows, the data is therefore
range-partitioned into slices of about that size. Totals are computed per key and slice, and a small table
of offsets adds the sums of the key's preceding slices. Slice boundaries are sampled once and inlined as
literals: they affect load balancing but never the result, and a retried task assigns rows to the same slices.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import (
    literal,
    named,
    one_of,
    quote,
    named_struct,
    struct_of,
    with_columns,
)

ROWS_PER_SLICE = 100_000
MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 32


class _Slicing(NamedTuple):
    slice_of_row: str
    key_is_cut: str


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, str],
    overall: Mapping[str, str] | None = None,
    population: DataFrame | None = None,
) -> DataFrame:
    """Add per-key sums: ``running`` sums through the current row, and ``overall`` sums over all of the key's rows.

    The ``order_by`` columns sort ascending and must be unique within a key. The summed expressions must not be
    null. ``population`` is an optional cheaper DataFrame to count and sample instead of ``df``, such as its input
    before deduplication; it must have the key and sort columns and at least as many rows.
    """
    overall = overall or {}
    slicing = _plan_slices(df if population is None else population, keys, order_by)
    if slicing is None:
        return _window_sums(df, keys, order_by, running, overall)

    sliced_df = with_columns(df, _key=_key(keys), _slice=slicing.slice_of_row)
    # A key spans multiple slices only if it contains a boundary, so the broadcast has at most two rows per boundary.
    offsets_df = _compute_slice_offsets(
        sliced_df.filter(slicing.key_is_cut), running, overall
    )
    local_sums_df = _window_sums(
        sliced_df, [*keys, "_slice"], order_by, running, overall
    )
    return with_columns(
        local_sums_df.join(F.broadcast(offsets_df), ["_key", "_slice"], "left"),
        **{
            name: f"{quote(name)} + coalesce(_carried.{quote(name)}, 0)"
            for name in running
        },
        **{
            name: f"coalesce(_carried.{quote(name)}, {quote(name)})" for name in overall
        },
    ).drop("_key", "_slice", "_carried")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    population: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each key, as a bigint."""
    return running_totals(df, keys, order_by, {output_col: "1"}, population=population)


def _window_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, str],
    overall: Mapping[str, str],
) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(map(quote, keys))}" if keys else ""
    running_window = f"{partition_clause} ORDER BY {', '.join(map(quote, order_by))} ROWS UNBOUNDED PRECEDING"
    return with_columns(
        df,
        **{
            name: f"sum({expr}) OVER ({running_window})"
            for name, expr in running.items()
        },
        **{
            name: f"sum({expr}) OVER ({partition_clause})"
            for name, expr in overall.items()
        },
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, running: Mapping[str, str], overall: Mapping[str, str]
) -> DataFrame:
    sum_exprs = {name: f"sum({expr})" for name, expr in {**running, **overall}.items()}
    preceding_window = "PARTITION BY _key ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_struct = named_struct(
        **{name: f"sum({quote(name)}) OVER ({preceding_window})" for name in running},
        **{name: f"sum({quote(name)}) OVER (PARTITION BY _key)" for name in overall},
    )
    slice_totals_df = sliced_df.groupBy("_key", "_slice").agg(*named(**sum_exprs))
    return slice_totals_df.selectExpr("_key", "_slice", f"{offsets_struct} AS _carried")


def _key(keys: Sequence[str]) -> str:
    return struct_of(keys) if keys else "0"


def _plan_slices(
    population: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> _Slicing | None:
    """Choose evenly spaced slice boundaries from a bounded sample of sort keys. Return None if one slice is enough."""
    row_count = population.count()
    num_slices = min(math.ceil(row_count / ROWS_PER_SLICE), MAX_SLICES)
    if num_slices <= 1:
        return None
    sort_key = struct_of([*keys, *order_by])
    key_hash = f"xxhash64({_key(keys)})"
    step = min(_SAMPLES_PER_SLICE, row_count // num_slices)
    sample_df = population.select(*named(sort_key=sort_key, key_hash=key_hash)).sample(
        step * num_slices / row_count, seed=0
    )
    bounds_agg = f"filter(sort_array(collect_list(struct(sort_key, key_hash))), (cut, n) -> (n + 1) % {step} = 0)"
    bounds_json, hashes = (
        sample_df.select(*named(cuts=bounds_agg))
        .selectExpr("to_json(cuts.sort_key)", "cuts.key_hash")
        .first()
    )

    array_type = (
        f"array<struct<{sample_df.schema['sort_key'].dataType.toNullable().toDDL()}>>"
    )
    bounds = f"from_json({literal(bounds_json)}, {literal(array_type)})"
    strides = literal([2**power for power in range(len(hashes).bit_length(), -1, -1)])
    binary_search = f"(passed, stride) -> if(get({bounds}, passed + stride - 1) <= {sort_key}, passed + stride, passed)"
    return _Slicing(
        f"aggregate({strides}, 0, {binary_search})",
        one_of(key_hash, sorted(set(hashes))),
    )
