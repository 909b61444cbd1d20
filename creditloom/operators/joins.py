"""Skew-aware joins against lookup tables of any size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import (
    literal,
    named,
    one_of,
    quote,
    struct_of,
    with_columns,
)
from creditloom.operators.reshape import melt
from creditloom.session import input_bytes
from creditloom.sources import files

SMALL_INPUT_BYTES = 16 * 2**20
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 * 2**20
HOT_KEY_SHARE = 0.001
SAMPLED_BYTES = 64 * 2**20
# Salts hash to arbitrary partitions, so balancing the load takes many more salts than tasks.
SALTS_PER_TASK = 128

_MAX_FOOTERS_TO_READ = 16
_HOT_KEYS = "hot_keys"


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has at most one row per join key; ``how`` is ``left`` or ``inner``.

    The lookup table is broadcast if it is verified to be small. Otherwise a salted shuffle join spreads each
    hot key across many partitions and replicates its lookup row to all of them.
    """
    if _has_small_files(lookup_df) or _fits_broadcast_threshold(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(rows, lookup_df, on, how)


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join, salting each key with more than ``HOT_KEY_SHARE`` of ``rows`` in proportion to its share.

    The salt is a hash of the row, so a retried task sends every row to the same partition.
    """
    key_hash = _key_hash(on)
    cached_shares = rows.schema[on[0]].metadata.get(_HOT_KEYS) if len(on) == 1 else None
    shares = (
        hot_keys(rows, on)[0]
        if cached_shares is None
        else {int(key): share for key, share in cached_shares.items()}
    )
    if not shares:
        return rows.join(lookup_df, list(on), how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = [
        math.ceil(share * num_partitions * SALTS_PER_TASK) for share in shares.values()
    ]
    num_salts_expr = (
        f"map_from_arrays({literal(list(shares))}, {literal(salt_counts)})[{key_hash}]"
    )
    is_hot = one_of(key_hash, shares)
    salted_df = with_columns(
        rows,
        _salt=f"if({is_hot}, pmod(hash({struct_of(rows.columns)}), {num_salts_expr}), 0)",
    )
    replicated_df = with_columns(
        lookup_df, _salt=f"explode(sequence(0, if({is_hot}, {num_salts_expr} - 1, 0)))"
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def hot_keys(rows: DataFrame, *join_keys: Sequence[str]) -> list[dict[int, float]]:
    """For each set of join columns, map up to ``1 / HOT_KEY_SHARE`` hot key hashes to their estimated share of rows.

    All joins use the same sample, taken in a single scan. Missing a hot key causes skew but never affects the result.
    """
    sample_fraction = min(1.0, SAMPLED_BYTES / max(input_bytes(rows), 1))
    hash_exprs = {
        f"key{position}": _key_hash(on) for position, on in enumerate(join_keys)
    }
    sample_df = rows.select(*named(**hash_exprs, every_row="0")).sample(
        sample_fraction, seed=0
    )
    counts_df = (
        melt(sample_df, sample_df.columns, as_type="bigint")
        .groupBy("position", "value")
        .count()
    )
    top_keys = counts_df.orderBy(F.desc("count")).take(
        len(join_keys) * round(1 / HOT_KEY_SHARE)
    )
    sample_size = sum(
        count for position, _, count in top_keys if position == len(join_keys)
    )
    return [
        {
            key: count / sample_size
            for position, key, count in top_keys
            if position == i and count > HOT_KEY_SHARE * sample_size
        }
        for i in range(len(join_keys))
    ]


def with_hot_keys(
    rows: DataFrame, column: str, shares: Mapping[int | str, float]
) -> DataFrame:
    """Attach precomputed ``hot_keys`` shares as column metadata so that joins on ``column`` skip sampling."""
    return rows.withMetadata(
        column, {_HOT_KEYS: {str(key): share for key, share in shares.items()}}
    )


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'string({quote(name)})' for name in on)})"


def _has_small_files(df: DataFrame) -> bool:
    """Check that the input files are small in both bytes and rows. Small compressed files can hold millions of rows."""
    if input_bytes(df) > SMALL_INPUT_BYTES:
        return False
    paths = df.inputFiles()
    if len(paths) > _MAX_FOOTERS_TO_READ or not all(
        path.endswith(".parquet") for path in paths
    ):
        return False
    return (
        sum(files.count_parquet_rows(df.sparkSession, path) for path in paths)
        <= BROADCAST_ROWS
    )


def _fits_broadcast_threshold(df: DataFrame) -> bool:
    if df.count() > BROADCAST_ROWS:
        return False
    size_expr = f"coalesce(sum(octet_length(string({struct_of(df.columns)}))), 0)"
    return df.selectExpr(size_expr).first()[0] <= BROADCAST_BYTES
