"""Deduplication by key.

All operations are aggregations. Partial aggregation reduces each key to one row per task before the shuffle,
so a skewed key holding a third of the table costs no more than any other.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import named, quote, struct_of, with_columns
from creditloom.operators import joins
from creditloom.session import input_bytes, materialize


class DedupeResult(NamedTuple):
    """The deduplicated ``rows`` and the duplicate candidates (``rivals``), which include every dropped row."""

    rows: DataFrame
    rivals: DataFrame


def prefer_smallest(integer_column: str) -> str:
    """Build a precedence expression that prefers the smallest value. Unlike negation, bitwise NOT cannot overflow."""
    return f"~{quote(integer_column)}"


def max_by_precedence(columns: Sequence[str], precedence: Sequence[str]) -> str:
    """Build an aggregate that selects ``columns`` from the row with the highest ``precedence``.

    Precedence expressions are compared in order, with nulls sorting lowest.
    """
    return f"max_by({struct_of(columns)}, struct({', '.join(precedence)}))"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the highest-precedence row for each key. ``precedence`` should end with a tie-breaker."""
    non_key_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        *named(_row=max_by_precedence(non_key_cols, precedence))
    )
    return latest_df.selectExpr(
        *(quote(name) if name in keys else f"_row.{quote(name)}" for name in df.columns)
    )


def latest_per_repeated_key(
    df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    store_rivals: bool = False,
) -> DedupeResult:
    """Deduplicate like ``latest_per_key``, for a wide table that is cheaper to rescan than to sort and shuffle.

    An initial scan finds duplicate key hashes. Only the matching rows are deduplicated, on the actual keys; the
    rest pass through. A small table, or one with too many duplicate hashes to broadcast, is deduplicated in full.
    With ``store_rivals``, the selected candidates are materialized so that reading them needs no further scan.
    """
    if input_bytes(df) <= joins.SMALL_INPUT_BYTES:
        return DedupeResult(latest_per_key(df, keys, precedence), df)
    hashed_df = with_columns(df, _key_hash=f"xxhash64({', '.join(map(quote, keys))})")
    dup_hashes_df = materialize(
        hashed_df.groupBy("_key_hash").count().filter("count > 1").drop("count")
    )
    if dup_hashes_df.count() > joins.BROADCAST_ROWS:
        return DedupeResult(latest_per_key(df, keys, precedence), df)
    unique_df, candidates_df = (
        hashed_df.join(F.broadcast(dup_hashes_df), "_key_hash", how).drop("_key_hash")
        for how in ("left_anti", "left_semi")
    )
    if store_rivals:
        candidates_df = materialize(candidates_df)
    return DedupeResult(
        unique_df.unionByName(latest_per_key(candidates_df, keys, precedence)),
        candidates_df,
    )


def find_duplicate_rows(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return all but the first row for each key, as ordered by the unique ``row_id``. Keys may be expressions."""
    group_cols = named(**{f"_key{position}": key for position, key in enumerate(keys)})
    first_ids_df = df.groupBy(*group_cols).agg(
        *named(**{row_id: f"min({quote(row_id)})"})
    )
    return df.join(first_ids_df.select(row_id), row_id, "left_anti")
