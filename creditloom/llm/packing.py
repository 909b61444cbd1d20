"""Pack documents into fixed-capacity training sequences with little padding and no unnecessary splits."""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sql import quote, with_columns
from creditloom.llm.batches import Columns, map_groups, temp_column_name
from creditloom.llm.bin_completion import pack_bins
from creditloom.operators.joins import lookup_join
from creditloom.session import materialize

SEQUENCE_TOKENS = 4096


def split_into_pieces(
    tokenized: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split ``with_token_ids`` output into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids``.

    A document that fits in ``capacity`` is one piece. A longer one is split into full pieces plus any remainder.
    """
    pieces_expr = f"transform(sequence(0, int(n_tokens) - 1, {capacity}), at -> substr(token_ids, 4 * at + 1, {4 * capacity}))"
    return tokenized.selectExpr(
        "doc_id", f"posexplode({pieces_expr}) AS (piece, token_ids)"
    ).selectExpr(
        "doc_id",
        "piece",
        f"bigint(piece) * {capacity} AS start",
        "length(token_ids) div 4 AS length",
        "token_ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    keys: Sequence[str] = ("doc_id", "piece"),
    pool_size: int = 20_000,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to every piece. ``length`` must be from 1 to ``capacity``.

    Pieces are hash-partitioned on ``keys`` into pools of about ``pool_size``, each a representative sample of the
    lengths, and each pool is packed by bin completion. A pool leaves one partly filled sequence among thousands, so
    this is nearly as efficient as packing globally, and the result does not depend on the cluster.

    Null keys and duplicate rows are packed like any others, and a hot key that would overfill its pool is salted
    across all pools. ``keys`` break ties between pieces of equal length. Empty input returns no rows. Packing uses
    only keys and lengths; other columns are shuffled once to join the assignments, so drop ``token_ids`` if you
    only need the layout.
    """
    row_id_col, hash_col, count_col, pool_col = (temp_column_name() for _ in range(4))
    pieces = pieces.drop("sequence_id", "offset")
    key_cols = [quote(name) for name in keys]
    key_hash = F.xxhash64(*key_cols, "length")
    keyed = materialize(
        pieces.withColumns(
            {hash_col: key_hash, row_id_col: F.monotonically_increasing_id()}
        )
    )
    num_pools = max(1, math.ceil(keyed.count() / pool_size))
    hot_keys = materialize(
        keyed.groupBy(hash_col)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > pool_size / 4)
    )
    pool_expr = f"pmod(if({count_col} IS NULL, {hash_col}, xxhash64({row_id_col})), {num_pools})"
    pooled = with_columns(
        lookup_join(keyed, hot_keys, [hash_col]), **{pool_col: pool_expr}
    ).select(*key_cols, "length", pool_col, row_id_col)

    def pack_pools(batch: pa.RecordBatch, bounds: Sequence[int]) -> Columns:
        lengths = batch["length"].fill_null(0).to_pylist()
        positions = np.concatenate(
            [
                _assign_bins(lengths[start:stop], capacity)
                for start, stop in pairwise(bounds)
            ]
        )
        return (
            batch[row_id_col],
            positions[:, 0] * num_pools + batch[pool_col].to_numpy(),
            positions[:, 1],
        )

    num_partitions = min(
        num_pools, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    assignments = map_groups(
        pooled,
        pool_col,
        [*key_cols, row_id_col],
        pack_pools,
        f"{row_id_col} long, sequence_id long, offset long",
        num_partitions,
    )
    return keyed.join(assignments.hint("shuffle_hash"), row_id_col).drop(
        row_id_col, hash_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
            "aggregate(parts.token_ids, X'', (joined, ids) -> concat(joined, ids)) AS token_ids",
        )
    )


def _assign_bins(lengths: list[int], capacity: int) -> np.ndarray:
    """Return the bin and offset of each piece in one pool."""
    pieces_by_length = defaultdict(list)
    for piece, length in enumerate(lengths):
        pieces_by_length[length].append(piece)
    positions = [None] * len(lengths)
    for bin_id, bin_lengths in enumerate(pack_bins(lengths, capacity)):
        offset = 0
        for length in bin_lengths:
            positions[pieces_by_length[length].pop()] = bin_id, offset
            offset += length
    return np.array(positions, np.int64)
