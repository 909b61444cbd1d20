"""Exact quantiles for multiple columns, without a global sort or collecting a column's values in one task.

Spark's exact ``percentile`` keeps every distinct value of a column in one buffer. Here, the first scan builds
a histogram of logarithmic buckets about 0.5% wide to locate the bucket containing each target rank. Later scans
subdivide only those buckets, and read only their columns, until each rank is the minimum or maximum of its
bucket. Two scans usually suffice. Each is a hash aggregate whose size is bounded by the number of buckets,
regardless of row count or data skew, and only the few buckets around the target ranks are collected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from creditloom.functions.sql import any_of, literal, named, with_columns
from creditloom.functions.windows import grand_total, running_sum
from creditloom.operators.reshape import value_at_position, melt, with_null_row

DECILES = tuple(i / 10 for i in range(1, 10))
SUBDIVISIONS = 32_768

# The logarithm of a double lies in (-745, 710), so bucket IDs preserve value order and are bounded in number.
_BUCKET_EXPR = "int(signum(value) * (least(ln(abs(value)), 710) + 750) * 200)"
_BUCKET_AGGREGATES = {"size": "count(*)", "low": "min(value)", "high": "max(value)"}


@dataclass
class OrderStatistics:
    """A column's value count and selected values, keyed by 0-based rank."""

    count: int = 0
    at: dict[int, float] = field(default_factory=dict)

    def position(self, share: float) -> Fraction:
        """Return a quantile's exact fractional rank. In floating point, 0.7 * 90 would fall just short of 63."""
        return (self.count - 1) * Fraction(str(share))

    def quantile(self, share: float) -> float:
        """Return the linearly interpolated quantile."""
        position = self.position(share)
        lower = self.at[math.floor(position)]
        upper = self.at[math.ceil(position)]
        return lower + float(position % 1) * (upper - lower)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], shares: Sequence[float]
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles per column, ignoring nulls and omitting columns with no values."""
    stats_by_column = order_statistics(df, columns, shares)
    return {
        name: [stats.quantile(share) for share in shares]
        for name, stats in stats_by_column.items()
    }


def positional_quartiles(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float, float]]:
    """Return (Q1, median, Q3) for each non-empty column, selecting Q1 and Q3 by rank without interpolation.

    Columns with four or fewer values use the minimum and maximum as Q1 and Q3.
    """

    def get_quartiles(found: OrderStatistics) -> tuple[float, float, float]:
        q1_rank, q3_rank = (
            (found.count // 4, 3 * found.count // 4)
            if found.count > 4
            else (0, found.count - 1)
        )
        return found.at[q1_rank], found.quantile(0.5), found.at[q3_rank]

    return {
        name: get_quartiles(stats)
        for name, stats in order_statistics(df, columns, [0.25, 0.5, 0.75]).items()
    }


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 4_000,
) -> DataFrame:
    """Estimate a quantile per ``column_name`` and ``pct`` in one scan, with rank error at most ``n / accuracy``."""
    shares = literal([percentile / 100 for percentile in percentiles])
    grouped = melt(with_null_row(df), columns).groupBy("position")
    quantiles_df = grouped.agg(
        *named(
            n="count(value)", found=f"percentile_approx(value, {shares}, {accuracy})"
        )
    )
    exploded_df = quantiles_df.selectExpr(
        "*", f"posexplode({literal(list(percentiles))}) AS (place, pct)"
    )
    return exploded_df.selectExpr(
        f"{value_at_position(columns)} AS column_name",
        "pct",
        "n",
        "found[place] AS quantile_value",
    )


def order_statistics(
    df: DataFrame, columns: Sequence[str], shares: Sequence[float]
) -> dict[str, OrderStatistics]:
    """For each non-empty column, find the values at the floor of each quantile's ``position`` and the next rank."""
    stats_by_column = {name: OrderStatistics() for name in columns}
    histogram_df = _initial_histogram(_bucket_values(df, columns)) if columns else None
    while histogram_df is not None:
        is_near_target = any_of(
            f"{literal(share)} * (total - 1) BETWEEN first - 2 AND first + size + 1"
            for share in shares
        )
        buckets = histogram_df.filter(is_near_target).collect()
        unresolved = [
            bucket
            for bucket in buckets
            if not _resolve_ranks(
                stats_by_column[columns[bucket.position]], bucket, shares
            )
        ]
        histogram_df = (
            _refine_histogram(df, columns, unresolved) if unresolved else None
        )
    return {name: stats for name, stats in stats_by_column.items() if stats.count}


def _resolve_ranks(
    found: OrderStatistics, bucket: Row, shares: Sequence[float]
) -> bool:
    """Record the values at the bucket's target ranks in ``found``. Return False if it needs subdividing first."""
    found.count, last_rank = bucket.total, bucket.first + bucket.size - 1
    target_ranks = {
        math.floor(found.position(share)) + offset
        for share in shares
        for offset in (0, 1)
    }
    if bucket.low < bucket.high and any(
        bucket.first < rank < last_rank for rank in target_ranks
    ):
        return False
    found.at |= {
        rank: bucket.high if rank == last_rank else bucket.low
        for rank in target_ranks
        if bucket.first <= rank <= last_rank
    }
    return True


def _bucket_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return with_columns(
        melt(df, columns).filter("value IS NOT NULL AND NOT isnan(value)"),
        bucket=_BUCKET_EXPR,
    )


def _initial_histogram(values: DataFrame) -> DataFrame:
    buckets_df = values.groupBy("position", "bucket").agg(*named(**_BUCKET_AGGREGATES))
    first_rank = f"{running_sum('size', 'low', ['position'])} - size"
    return with_columns(
        buckets_df, first=first_rank, total=grand_total("size", ["position"])
    )


def _refine_histogram(
    df: DataFrame, columns: Sequence[str], parents: Sequence[Row]
) -> DataFrame:
    positions = sorted({bucket.position for bucket in parents})
    values_df = with_columns(
        _bucket_values(df, [columns[i] for i in positions]),
        position=value_at_position(positions),
    )
    parents_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist([bucket.asDict() for bucket in parents])
    )
    bounds_df = parents_df.selectExpr(
        "position", "bucket", "total", "first AS offset", "low AS start", "high AS stop"
    )
    # There is at most one parent bucket per target rank, so the broadcast does not grow with the data.
    in_range_df = values_df.join(F.broadcast(bounds_df), ["position", "bucket"]).filter(
        "value BETWEEN start AND stop"
    )
    sub_bucket = named(part=f"int((value - start) / (stop - start) * {SUBDIVISIONS})")
    buckets_df = in_range_df.groupBy(
        "position", "bucket", "total", "offset", *sub_bucket
    ).agg(*named(**_BUCKET_AGGREGATES))
    first_rank = f"offset + {running_sum('size', 'low', ['position', 'offset'])} - size"
    return with_columns(buckets_df, first=first_rank).drop("offset", "part")
