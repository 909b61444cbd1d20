"""Hilbert curve sharding that clusters rows on several metadata columns, so a filter on any of them can skip files.

Uses only DataFrame and SQL expressions; no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.sql import literal, one_of, quote, named_struct, with_columns
from creditloom.operators.cumulative import running_totals
from creditloom.session import run_in_parallel
from creditloom.sources import files


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tiebreakers: Sequence[str] = ("doc_id",),
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (zero-based) and ``slot`` (zero-based row number within the shard) to every row.

    Each dimension is quantised into ``2 ** bits`` cells at its exact quantiles, which preserves order and evens
    out skew. Rows are sorted along the Hilbert curve through those cells, then by ``tiebreakers``, and split into
    contiguous shards. Shard row counts differ by at most one; with ``weight``, each shard's sum of that column
    instead differs from the mean by at most the largest row weight. A cell with many rows can span several shards.

    Nulls sort first in each dimension, and a null or negative weight counts as 0. Rows still tied after
    ``tiebreakers`` get distinct slots in arbitrary order. With fewer rows than shards some shards are empty, and
    empty input returns no rows. The named columns are read several times, so they should be stored, not derived.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "there must be a shard and a dimension, and the curve index must fit into 63 bits"
        )
    all_boundaries = run_in_parallel(
        df.sparkSession,
        *(partial(_quantile_boundaries, df, name, bits) for name in dimensions),
    )
    cells = [
        _cell(quote(name), boundaries)
        for name, boundaries in zip(dimensions, all_boundaries)
    ]
    sort_keys = {"curve_index": hilbert_index(cells, bits)} | {
        f"tie{n}": quote(name) for n, name in enumerate(tiebreakers)
    }
    keyed = df.selectExpr(
        "struct(*) AS doc",
        f"greatest(bigint({quote(weight) if weight else 1}), 0) AS weight",
        *(f"{expr} AS {name}" for name, expr in sort_keys.items()),
    )
    ranked = running_totals(
        keyed,
        [],
        list(sort_keys),
        {"rank": "1", "so_far": "weight"},
        {"total": "weight"},
    )

    if weight:
        midpoint_shard = f"CAST(2 * so_far - weight AS decimal(20)) * {num_shards} div greatest(2 * total, 1)"
        sharded = with_columns(
            ranked, shard=f"int(least({midpoint_shard}, {num_shards - 1}))"
        )
        first_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
        sharded = sharded.join(F.broadcast(first_ranks), "shard")
    else:
        sharded = with_columns(
            ranked, shard=f"int((rank - 1) * {num_shards} div total)"
        )
        sharded = with_columns(
            sharded,
            first_rank=f"(shard * total + {num_shards - 1}) div {num_shards} + 1",
        )
    input_cols = [
        f"doc.{quote(name)}" for name in df.drop("curve_index", "shard", "slot").columns
    ]
    return sharded.selectExpr(
        *input_cols, "curve_index", "shard", "rank - first_rank AS slot"
    )


def hilbert_index(cells: Sequence[str], bits: int) -> str:
    """Build a SQL expression for the Hilbert index of the point with coordinates ``cells``, each ``bits`` bits wide.

    Uses Skilling's method (2004). From the highest bit down, the first ``aggregate`` inverts or swaps the lower bits
    to match the orientation of the sub-cube. The second interleaves the bits and decodes them as a Gray code.
    """
    step_structs = (
        named_struct(bit=f"{2**bit}L", axis=str(axis))
        for bit in reversed(range(bits))
        for axis in range(len(cells))
    )
    steps = f"array({', '.join(step_structs)})"
    is_set = "(point[step.axis] & step.bit) != 0"
    rotated = f"""transform(point, (value, axis) -> CASE
        WHEN {is_set} THEN if(axis = 0, value ^ (step.bit - 1), value)
        WHEN axis IN (0, step.axis) THEN value ^ ((point[0] ^ point[step.axis]) & (step.bit - 1))
        ELSE value END)"""
    decoded = f"aggregate({steps}, 0L, (index, step) -> 2 * index + ((index & 1) ^ int({is_set})))"
    initial_point = f"CAST(array({', '.join(cells)}) AS array<bigint>)"
    return f"aggregate({steps}, {initial_point}, (point, step) -> {rotated}, point -> {decoded})"


def write_shards(sharded: DataFrame, path: str, dimensions: Sequence[str]) -> None:
    """Write the output of ``assign_shards`` to a new directory, with per-shard min/max statistics for each dimension.

    Files hold consecutive slots, and a large shard is written by several tasks.
    """
    spark = sharded.sparkSession
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(f"{path}/rows")
    files.write_text(spark, f"{path}/schema.ddl", sharded.schema.toDDL())
    extents = [
        F.struct(F.min(quote(name)).alias("low"), F.max(quote(name)).alias("high"))
        for name in dimensions
    ]
    extent = F.struct(
        *(column.alias(name) for column, name in zip(extents, dimensions))
    )
    _read_shard_rows(spark, path).groupBy("shard").agg(
        extent.alias("extent")
    ).write.parquet(f"{path}/ranges")


def find_overlapping_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[object, object]]
) -> list[int]:
    """Return the shards whose min/max statistics overlap the inclusive ``(low, high)`` of every given dimension."""
    extents = spark.read.parquet(f"{path}/ranges")
    for name, (low, high) in ranges.items():
        extents = extents.filter(
            (extents.extent[name].high >= low) & (extents.extent[name].low <= high)
        )
    return sorted(row.shard for row in extents.select("shard").collect())


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[object, object]]
) -> DataFrame:
    """Read the rows within ``ranges``, scanning only the shards that ``find_overlapping_shards`` returns."""
    df = _read_shard_rows(spark, path).filter(
        one_of("shard", find_overlapping_shards(spark, path, ranges))
    )
    for name, (low, high) in ranges.items():
        df = df.filter(F.col(quote(name)).between(low, high))
    return df


def _read_shard_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(files.read_text(spark, f"{path}/schema.ddl")).parquet(
        f"{path}/rows"
    )


def _quantile_boundaries(df: DataFrame, name: str, bits: int) -> list:
    """Return, for each cell after the first, the lowest value whose midrank falls in that cell or a later one."""
    counts = df.groupBy(F.col(quote(name)).alias("value")).agg(F.count("*").alias("n"))
    ranked = running_totals(
        counts, [], ["value"], {"so_far": "n"}, {"total": "n"}
    ).filter("value IS NOT NULL")
    cells = ranked.groupBy(F.expr(f"floor((so_far - n / 2) / total * {2**bits})")).agg(
        F.min("value")
    )
    boundaries = []
    for cell, min_value in sorted(cells.collect()):
        boundaries += [min_value] * (cell - len(boundaries))
    return boundaries


def _cell(value: str, boundaries: list) -> str:
    """Build a SQL binary search that counts how many of the ascending ``boundaries`` are at most ``value``."""
    if not boundaries:
        return "0"
    strides = literal(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    )
    increment = f"if(get({literal(boundaries)}, search.passed + stride - 1) <= search.value, stride, 0)"
    step = named_struct(value="search.value", passed=f"search.passed + {increment}")
    return f"aggregate({strides}, {named_struct(value=value, passed='0')}, (search, stride) -> {step}).passed"
