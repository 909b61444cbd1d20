"""Test embedding links and connected components against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from creditloom.llm import embedding_duplicates
from creditloom.llm.embedding_duplicates import find_embedding_duplicates
from creditloom.llm.projection_forest import Forest
from tests.helpers import create_df, rows
from tests.llm.corpora import find_connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_similarity(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("population", [2_000, 1_000_000])
def test_pairs_at_threshold_share_a_leaf_and_unrelated_pairs_rarely_do(population):
    forest = Forest()
    rng = np.random.default_rng(0)
    num_pairs = 1000
    base_vectors = normalize_vectors(rng.normal(size=(num_pairs, 64)))
    vectors = np.vstack(
        [base_vectors, make_vectors_with_similarity(base_vectors, 0.93, rng)]
    )
    leaves = [set() for _ in range(2 * num_pairs)]
    depth, num_trees = forest.shape(population, 0.93)
    for row_indices, leaf_ids in forest.leaves(
        vectors, np.zeros(len(vectors), np.int64), depth, num_trees
    ):
        for row, leaf in zip(row_indices, leaf_ids):
            leaves[row].add(leaf)
    assert (
        np.mean([bool(leaves[n] & leaves[n + num_pairs]) for n in range(num_pairs)])
        >= 0.99
    )
    assert (
        np.mean([len(leaves[n] & leaves[n + 1]) for n in range(num_pairs)])
        < 5 * num_trees * forest.leaf_size / population
    )
    assert np.mean(list(map(len, leaves))) > 1.2 * num_trees


def test_two_tier_search_finds_pairs_at_threshold(spark):
    rng, num_pairs = np.random.default_rng(2), 3000
    base_vectors = normalize_vectors(rng.normal(size=(num_pairs, 32)))
    vectors = np.vstack(
        [base_vectors, make_vectors_with_similarity(base_vectors, 0.930001, rng)]
    ).tolist()
    df = create_df(
        spark, SCHEMA, [(id_, vector, 0) for id_, vector in enumerate(vectors)]
    )
    actual = find_embedding_duplicates(
        df, forest=Forest(leaf_size=32, branch_values=32 * 500)
    ).toPandas()
    assert (
        actual.component_id % num_pairs == actual.vec_id % num_pairs
    ).all() and actual.n_links.mean() >= 0.997


@pytest.mark.parametrize(
    ("per_slice", "per_branch"), [(512, 10_000), (16, 150), (16, 32)]
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, per_slice, per_branch
):
    monkeypatch.setattr(embedding_duplicates, "VECTORS_PER_SLICE", per_slice)
    monkeypatch.setattr(embedding_duplicates, "PAIRS_AT_ONCE", per_slice**2)
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(400, 24)))
    near_threshold = make_vectors_with_similarity(
        base_vectors[:150], rng.uniform(0.91, 0.96, (150, 1)), rng
    )
    dense_cluster = make_vectors_with_similarity(
        base_vectors[[200] * 250],
        rng.choice([1, 0.999, 0.99, 0.95, 0.92], (250, 1)),
        rng,
    )
    vectors = np.vstack([base_vectors, near_threshold, dense_cluster])
    labels = np.arange(len(vectors)) % 2
    ids = rng.permutation(len(vectors)).tolist()

    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    df = create_df(
        spark,
        SCHEMA,
        zip(
            ids, (vectors * rng.uniform(1, 9, (len(ids), 1))).tolist(), labels.tolist()
        ),
    )
    assert rows(
        find_embedding_duplicates(df, forest=Forest(32, branch_values=24 * per_branch))
    ) == sorted(
        (id_, count, component_ids[id_], component_ids[id_] == id_)
        for id_, count in zip(ids, adjacency.sum(axis=1))
    )


def test_invalid_and_unmatched_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    isolated_rows = [
        (10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)
    ]
    isolated_rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0, 0.0, 0.0], 1),
    ]
    linked_rows = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1e299], 1),
        (3, [1e-300, 0.0], 1),
    ]
    df = create_df(
        spark, SCHEMA, [(None, [1.0, 0.0], 1), *linked_rows, *isolated_rows]
    ).selectExpr("*", "0 AS id", "0 AS n_links")
    assert rows(find_embedding_duplicates(df)) == [
        (None, 0, None, True),
        *((id_, 2, 1, id_ == 1) for id_, *_ in linked_rows),
        *((id_, 0, id_, True) for id_, *_ in isolated_rows),
    ]


def test_empty_table_has_no_components(spark):
    assert rows(find_embedding_duplicates(create_df(spark, SCHEMA, []))) == []
