"""Distributed connected components that never requires a whole component to fit in one process.

Nodes are hash-partitioned. Passes alternate between the small-star and large-star steps of Kiveris et al. (2014),
and each task contracts its local subgraph. As in Park et al. (2016), a node points to its component's lowest node in
the same partition and only that node points to the root, so the root of a huge component does not become a hot key.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.sql import with_columns
from creditloom.llm.batches import Columns, map_batches, map_groups
from creditloom.session import materialize

EDGES_PER_TASK = 1_000_000

_EDGE_SCHEMA = "node long, parent long"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the ``id`` and ``component`` (the component's lowest id) of every node connected to another node.

    ``input_edges`` is a materialized edge list with columns ``id`` and ``other``.
    """
    num_partitions = max(
        input_edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(input_edges.count() / EDGES_PER_TASK),
    )

    def run_step(
        edges: DataFrame,
        partition_expr: str,
        func: Callable[[_View], Columns],
        schema: str,
    ) -> DataFrame:
        def process_groups(batch: pa.RecordBatch, bounds: Sequence[int]) -> Columns:
            results = [
                func(_View.of(batch[start:stop])) for start, stop in pairwise(bounds)
            ]
            return [np.concatenate(column) for column in zip(*results)]

        keyed_edges = edges.filter("node != parent").selectExpr(
            "node",
            "parent",
            *(
                f"int(pmod(xxhash64({endpoint}), {num_partitions})) AS {endpoint}_part"
                for endpoint in ("node", "parent")
            ),
        )
        return map_groups(
            with_columns(keyed_edges, part=partition_expr),
            "part",
            [],
            process_groups,
            schema,
            tasks=num_partitions,
        )

    edges = map_batches(
        input_edges.select("id", "other"), _contract_batches, _EDGE_SCHEMA
    )
    both_partitions_expr = "explode(array_distinct(array(node_part, parent_part)))"
    while True:
        small_star_edges = run_step(edges, "node_part", _small_star, _EDGE_SCHEMA)
        edges = materialize(
            run_step(
                small_star_edges,
                both_partitions_expr,
                _large_star,
                f"{_EDGE_SCHEMA}, root long, own boolean, open boolean",
            )
        )
        if not edges.filter("open").count():
            return edges.filter("own").selectExpr("node AS id", "root AS component")


def local_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's component, for an in-memory graph with edges ``(left[i], right[i])``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


class _View(NamedTuple):
    """One partition's subgraph. Edges run from ``higher`` to ``lower``, both indices into the sorted ``ids``."""

    ids: np.ndarray
    parts: np.ndarray
    own: np.ndarray
    higher: np.ndarray
    lower: np.ndarray
    roots: np.ndarray

    @classmethod
    def of(cls, edges: pa.RecordBatch) -> "_View":
        ids, (higher, lower) = np.unique(
            [edges["node"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
        )
        partition_ids = np.empty(len(ids), np.int64)
        partition_ids[higher], partition_ids[lower] = (
            edges["node_part"].to_numpy(),
            edges["parent_part"].to_numpy(),
        )
        is_local = partition_ids == edges["part"][0].as_py()
        return cls(
            ids,
            partition_ids,
            is_local,
            higher,
            lower,
            local_components(len(ids), higher, lower),
        )

    def relinked(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and new parent ids of ``nodes``, which must be sorted in ascending order.

        Each node points to the lowest of ``nodes`` in its partition and component, which in turn points to the root.
        """
        keys = self.roots[nodes] << 32 | self.parts[nodes]
        _, first_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
        local_roots = nodes[first_idx[inverse]]
        return (
            self.ids[nodes],
            self.ids[np.where(local_roots == nodes, self.roots[nodes], local_roots)],
        )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        ids, endpoints = np.unique(
            [batch["id"].to_numpy(), batch["other"].to_numpy()], return_inverse=True
        )
        yield ids, ids[local_components(len(ids), *endpoints)]


def _small_star(view: _View) -> Columns:
    return view.relinked(np.arange(len(view.ids)))


def _large_star(view: _View) -> Columns:
    """Run the large-star step and flag unconverged nodes.

    A node has not converged if it has multiple parents, or has both a parent and a child in another partition.
    """
    num_nodes = len(view.ids)
    parent_counts = np.bincount(
        np.unique(view.higher * num_nodes + view.lower) // num_nodes,
        minlength=num_nodes,
    )
    has_remote_child = (
        np.bincount(view.lower[~view.own[view.higher]], minlength=num_nodes) > 0
    )
    is_unconverged = view.own & (parent_counts + has_remote_child > 1)
    nodes = np.flatnonzero(view.own | (parent_counts > 0))
    return (
        *view.relinked(nodes),
        view.ids[view.roots[nodes]],
        view.own[nodes],
        is_unconverged[nodes],
    )
