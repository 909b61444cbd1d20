"""Near-duplicate detection for embeddings, using cosine similarity within each label.

Vectors that share a leaf of a random-projection forest are candidates, and are linked by exact cosine similarity.
Connected components are computed over the edges from all trees, and each vector's degree is then counted exactly
within its component.

Only the upper levels of the trees require a shuffle. The task that receives a branch builds many trees over it in
memory, so a vector is shuffled once per branch it is assigned to rather than once per leaf.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.functions.sql import holds, named, with_columns
from creditloom.llm.arrays import run_bounds
from creditloom.llm.batches import Columns, map_batches
from creditloom.llm.components import connected_components, local_components
from creditloom.llm.projection_forest import Forest
from creditloom.llm.tiles import (
    Tiles,
    cross_tiles,
    map_tiles,
    filter_multi_member_groups,
    find_spanning_links,
    with_group_totals,
)
from creditloom.operators.joins import lookup_join
from creditloom.session import materialize

VECTORS_PER_SLICE = 512
PAIRS_AT_ONCE = 2**18


def find_embedding_duplicates(
    embeddings: DataFrame, cosine: float = 0.93, forest: Forest = Forest()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``, ``label``) row.

    Two vectors are linked if they have the same label and dimension and their double-precision cosine similarity is
    at least ``cosine``. The lowest id in each component is used as the component id and marked as kept.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or contains a null or non-finite
    value. A row with a null id also has no component, and is kept. Rows that share an id are deduplicated to the
    lowest valid vector and all receive its result. Empty input returns no rows; other columns are ignored.
    """
    valid_df = embeddings.filter(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    )
    deduped_df = valid_df.groupBy(*named(id="bigint(vec_id)")).agg(
        *named(row="min((embedding, label))")
    )
    space_expr = "xxhash64(row.label, size(row.embedding))"
    vectors = materialize(
        deduped_df.selectExpr(
            "id", "row.embedding AS payload", f"{space_expr} AS space"
        )
    )

    space_stats = materialize(
        vectors.groupBy("space").agg(
            *named(count="count(*)", dimensions="max(size(payload))")
        )
    )
    upper_tier, lower_tier = forest.tiers(
        space_stats.selectExpr("coalesce(max(dimensions), 1)").first()[0]
    )
    vectors_with_stats = lookup_join(vectors, space_stats, ["space"])
    branches = materialize(
        map_batches(
            vectors_with_stats,
            partial(_find_leaves, upper_tier, cosine),
            "group long, id long",
        )
    )
    members = materialize(filter_multi_member_groups(branches))
    edges = find_spanning_links(
        members,
        vectors,
        partial(_link_similar_vectors, lower_tier, cosine),
        2 * upper_tier.leaf_size,
    )
    components = connected_components(edges)

    assignments = embeddings.selectExpr("bigint(vec_id) AS id").join(
        components, "id", "left"
    )
    return assignments.join(
        _compute_degrees(vectors, components, cosine), "id", "left"
    ).selectExpr(
        "id AS vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(component, id) AS component_id",
        "coalesce(component = id, true) AS kept",
    )


def _compute_degrees(
    vectors: DataFrame, components: DataFrame, cosine: float
) -> DataFrame:
    """Compute the degree (``n_links``) of each linked vector.

    Vectors within half the threshold angle of a component's centroid form a clique, so this core is counted without
    pairwise comparisons. Only the remaining vectors are compared against the whole component.
    """

    def count_links(batch: pa.RecordBatch, bounds: Sequence[int]) -> Columns:
        degrees = np.zeros(batch.num_rows, np.int64)
        for left, right, is_similar in _compare_tiles(
            cosine, batch["payload"], Tiles.of(batch, bounds)
        ):
            degrees[left] += is_similar.sum(axis=1)
            degrees[right] += is_similar.sum(axis=0)
        return batch["id"], degrees

    linked_df = vectors.join(components.withColumnRenamed("component", "group"), "id")
    max_abs_expr = "array_max(transform(payload, x -> abs(double(x))))"
    scaled_df = with_columns(
        with_columns(linked_df, largest=max_abs_expr),
        scaled="transform(payload, x -> x / largest)",
    )
    scaled_df = materialize(scaled_df.select("group", "id", "scaled"))
    by_dimension = scaled_df.selectExpr("group", "posexplode(scaled)").groupBy(
        "group", "pos"
    )
    sums = by_dimension.agg(*named(total="sum(col)", n="count(*)")).filter(
        f"n > {VECTORS_PER_SLICE}"
    )
    centroids = sums.groupBy("group").agg(
        *named(centre="sort_array(collect_list((pos, total))).total")
    )

    norms_expr = f"sqrt({_dot('scaled', 'scaled')} * {_dot('centre', 'centre')})"
    in_core_expr = f"{_dot('scaled', 'centre')} > {math.sqrt((1 + cosine) / 2) + 1e-9}D * {norms_expr}"
    members = lookup_join(scaled_df, materialize(centroids), ["group"])
    members = materialize(
        members.selectExpr(
            "group", "id", "1L AS load", f"{holds(in_core_expr)} AS settled"
        )
    )
    core_degrees = with_group_totals(
        members.filter("settled"), "true", n="count(*) - 1"
    ).select("id", "n")
    pairwise_degrees = map_tiles(
        cross_tiles(members, VECTORS_PER_SLICE), vectors, count_links, "id long, n long"
    )
    return (
        core_degrees.union(pairwise_degrees).groupBy("id").agg(*named(n_links="sum(n)"))
    )


def _dot(vector: str, other: str) -> str:
    return f"aggregate(zip_with({vector}, {other}, (x, y) -> x * y), 0D, (total, term) -> total + term)"


def _find_leaves(
    forest: Forest, cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        space_stats = zip(batch["count"].to_pylist(), batch["dimensions"].to_pylist())
        shapes = np.array(
            [
                (*forest.shape(count, cosine), dimensions)
                for count, dimensions in space_stats
            ]
        )
        for shape in np.unique(shapes, axis=0):
            sub_batch = batch.filter((shapes == shape).all(axis=1))
            for rows, leaves in forest.leaves(
                _l2_normalize(sub_batch["payload"]),
                sub_batch["space"].to_numpy(),
                *shape[:2].tolist(),
            ):
                yield leaves, sub_batch["id"].take(rows)


def _link_similar_vectors(
    forest: Forest, cosine: float, vectors: pa.Array, tiles: Tiles
) -> tuple[np.ndarray, np.ndarray]:
    roots = [
        start
        + _find_tile_components(forest, cosine, _l2_normalize(vectors[start:stop]))
        for start, stop in pairwise(tiles.bounds)
    ]
    return np.arange(len(vectors)), np.concatenate(roots)


def _find_tile_components(
    forest: Forest, cosine: float, unit_vectors: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each vector's component, linking similar pairs that share a leaf of ``forest``."""
    roots = np.arange(len(unit_vectors))
    for rows, leaves in forest.leaves(
        unit_vectors,
        np.zeros(len(unit_vectors), np.int64),
        *forest.shape(len(unit_vectors), cosine),
    ):
        order = np.lexsort((roots[rows], leaves))
        for leaf in np.split(rows[order], run_bounds(leaves[order])[1:-1]):
            block_size = math.ceil(PAIRS_AT_ONCE / len(leaf))
            for start in range(0, len(leaf), block_size):
                block = leaf[start : start + block_size]
                candidates = leaf[start + 1 :]
                # Tree splits cannot separate a dense cluster of near-duplicates, so skip already connected pairs.
                if (roots[block] == roots[block[0]]).all():
                    candidates = candidates[roots[candidates] != roots[block[0]]]
                left, right = np.nonzero(
                    (unit_vectors[block] @ unit_vectors[candidates].T >= cosine)
                    & (roots[block, None] != roots[candidates])
                )
                if len(left):
                    roots = local_components(
                        len(unit_vectors), roots[block[left]], roots[candidates[right]]
                    )[roots]
    return roots


def _compare_tiles(
    cosine: float, vectors: pa.Array, tiles: Tiles
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield each tile's left and right slices, and a boolean matrix that marks each similar pair once."""
    for left, right in tiles.blocks():
        if left.start < left.stop and right.start < right.stop:
            is_similar = (
                _l2_normalize(vectors[left]) @ _l2_normalize(vectors[right]).T >= cosine
            )
            yield left, right, np.triu(is_similar, 1) if left == right else is_similar


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a matrix of unit-norm rows, scaling first to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
