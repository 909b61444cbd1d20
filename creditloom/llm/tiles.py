"""Pairwise comparison within groups of any size, using tiles of bounded size.

A large group is split into slices, and each slice is compared internally and against a pivot, the group's most
central member. Members connected to the pivot are marked ``settled`` and need no further comparison with each other.
Only unsettled members are compared with every other slice. A huge group of near duplicates therefore takes linear
time, without missing any link that could change a connected component. Tasks emit spanning forests, never all pairs.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.sql import named, with_columns
from creditloom.llm.arrays import segment_ids
from creditloom.llm.batches import Columns, map_groups
from creditloom.llm.components import local_components
from creditloom.session import materialize

_NUM_SALTS = 64
# The pivot pass replicates only the pivot, so its slices can be this much smaller, reducing comparisons within them.
_REFINEMENT_FACTOR = 8
_PIVOT, _BOTH, _LEFT, _RIGHT = range(4)


class Tiles(NamedTuple):
    """Tile ``t`` compares the rows ``bounds[t]:left_stops[t]`` with the rows ``right_starts[t]:bounds[t + 1]``.

    The two sides are either disjoint or identical.
    """

    bounds: np.ndarray
    left_stops: np.ndarray
    right_starts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, bounds: np.ndarray) -> "Tiles":
        """Build tiles from a batch whose rows are sorted by ``side`` within each tile."""
        sides = batch["side"].to_numpy()
        starts = bounds[:-1]
        num_left_only, num_right_only = (
            np.add.reduceat(sides == side, starts, dtype=np.int64)
            for side in (_LEFT, _RIGHT)
        )
        return cls(bounds, bounds[1:] - num_right_only, starts + num_left_only)

    def blocks(self) -> Iterator[tuple[slice, slice]]:
        """Return the left and right row slices of each tile."""
        return zip(
            map(slice, self.bounds, self.left_stops),
            map(slice, self.right_starts, self.bounds[1:]),
        )

    def partners(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each row, the start index and count of the later rows it must be compared with."""
        tile_ids = segment_ids(np.diff(self.bounds))
        rows = np.arange(self.bounds[-1])
        starts = np.maximum(self.right_starts[tile_ids], rows + 1)
        return starts, np.where(
            rows < self.left_stops[tile_ids], self.bounds[tile_ids + 1] - starts, 0
        )


# Takes the payloads of a batch of tiles and returns enough similar row pairs to preserve the connected components.
Linker = Callable[[pa.Array, Tiles], tuple[np.ndarray, np.ndarray]]


def with_group_totals(
    members: DataFrame, condition: str, **aggregates: str
) -> DataFrame:
    """Add per-group ``aggregates`` to the (``group``, ``id``) rows, keeping only groups that satisfy ``condition``.

    Totals are partially aggregated before the shuffle, replicated once per salt that the group uses, and joined back
    on the salted key.
    """
    salted = with_columns(members, salt=f"int(pmod(xxhash64(id), {_NUM_SALTS}))")
    totals = (
        salted.groupBy("group")
        .agg(*named(**aggregates, salt="bit_or(shiftleft(1L, salt))"))
        .filter(condition)
    )
    salted_totals = with_columns(
        totals,
        salt=f"explode(filter(sequence(0, {_NUM_SALTS - 1}), bit -> getbit(salt, bit) = 1))",
    )
    return salted.join(salted_totals, ["group", "salt"]).drop("salt")


def filter_multi_member_groups(memberships: DataFrame) -> DataFrame:
    """Drop single-member groups and add the columns that ``find_spanning_links`` expects, with a load of 1 per row.

    An id's centrality is estimated as the total size of the remaining groups it belongs to.
    """
    with_sizes = with_group_totals(memberships, "group_load > 1", group_load="count(*)")
    return with_columns(
        with_sizes, load="1L", centrality="sum(group_load) OVER (PARTITION BY id)"
    )


def find_spanning_links(
    members: DataFrame, payloads: DataFrame, linker: Linker, slice_load: int
) -> DataFrame:
    """Return materialized links (``id``, ``other``) with the same connectivity as all similar pairs within groups.

    ``members`` is a materialized DataFrame of ``group``, ``id``, ``centrality``, ``load`` and ``group_load`` (the
    group's total load). ``payloads`` holds the ``payload`` of each ``id``, which ``linker`` compares.
    """

    def link_batch(batch: pa.RecordBatch, bounds: Sequence[int]) -> Columns:
        ids = batch["id"].to_numpy()
        sides = batch["side"].to_numpy()
        roots = local_components(
            len(ids), *linker(batch["payload"], Tiles.of(batch, bounds))
        )
        tile_starts = np.repeat(bounds[:-1], np.diff(bounds))
        compared_to_pivot = (sides[tile_starts] == _PIVOT) & (sides != _PIVOT)
        rows = np.flatnonzero(compared_to_pivot | (ids != ids[roots]))
        linked_to_pivot = pa.array(roots == tile_starts, mask=~compared_to_pivot).take(
            rows
        )
        return (
            batch["group"].take(rows),
            ids[rows],
            batch["load"].take(rows),
            ids[roots[rows]],
            linked_to_pivot,
        )

    def compare_tiles(tiled: DataFrame) -> DataFrame:
        schema = "group long, id long, load long, other long, settled boolean"
        return materialize(map_tiles(tiled, payloads, link_batch, schema))

    num_slices_expr = f"if(group_load > {slice_load}, ceil({_REFINEMENT_FACTOR} * group_load / {slice_load}), 1)"
    sliced = with_columns(members, slices=num_slices_expr)
    pivots = (
        sliced.filter("slices > 1")
        .groupBy("group", "slices")
        .agg(*named(id="max_by(id, (centrality, ~id))"))
    )
    assignments = sliced.selectExpr(
        "group",
        "id",
        "load",
        "pmod(xxhash64(id, group), slices) AS slice",
        f"{_BOTH} AS side",
    )
    assignments = assignments.union(
        pivots.selectExpr(
            "group", "id", "0L", "explode(sequence(0L, slices - 1))", f"{_PIVOT}"
        )
    )
    links = compare_tiles(with_columns(assignments, tile="xxhash64(group, slice)"))
    if links.filter("NOT settled").count():
        links = links.union(
            compare_tiles(cross_tiles(links.filter("settled IS NOT NULL"), slice_load))
        )
    return links.select("id", "other")


def cross_tiles(members: DataFrame, slice_load: int) -> DataFrame:
    """Assign members (``group``, ``id``, ``load``) to tiles so that each pair in a group is compared exactly once.

    Pairs in which both members are ``settled`` are skipped.
    """
    with_slice_counts = with_group_totals(
        members.select("group", "id", "load", "settled"),
        "loose > 0",
        loose=f"ceil(sum(if(settled, 0, load)) / {slice_load})",
        firm=f"ceil(sum(if(settled, load, 0)) / {slice_load})",
    )
    slice_expr = "if(settled, loose + pmod(xxhash64(group, id), firm), pmod(xxhash64(group, id), loose))"
    replicated = with_slice_counts.selectExpr(
        "*",
        f"{slice_expr} AS own",
        "explode(sequence(0L, if(settled, loose, loose + firm) - 1)) AS met",
    )
    return with_columns(
        replicated,
        tile="xxhash64(group, least(own, met), greatest(own, met))",
        side=f"CASE WHEN own < met THEN {_LEFT} WHEN own > met THEN {_RIGHT} ELSE {_BOTH} END",
    )


def map_tiles(
    tiled: DataFrame,
    payloads: DataFrame,
    func: Callable[[pa.RecordBatch, Sequence[int]], Columns],
    schema: str,
) -> DataFrame:
    """Join each tile member to its ``payload`` and apply ``func`` to batches of complete tiles."""
    with_payloads = tiled.select("tile", "side", "group", "id", "load").join(
        payloads.select("id", "payload"), "id"
    )
    return map_groups(with_payloads, "tile", ["side", "id"], func, schema)
