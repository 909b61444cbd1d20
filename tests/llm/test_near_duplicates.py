"""Test MinHash signatures against weighted Jaccard similarity, and duplicate groups against brute force."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from creditloom.llm import near_duplicates
from creditloom.llm.components import connected_components
from creditloom.llm.dart_minhash import WeightedSets, compute_signatures
from creditloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from creditloom.llm.tiles import cross_tiles
from tests.helpers import create_df, rows
from tests.llm.corpora import (
    find_connected_components,
    replace_random_words,
    generate_text,
    split_words,
)


def compute_shingle_weights(text):
    words = split_words(text)
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1), (5, 0.3), (40, 1), (40, 30), (5000, 2)]
)
def test_signature_match_rate_estimates_weighted_jaccard(elements, scale):
    num_pairs = 60
    rng = np.random.default_rng(elements)
    weights = rng.uniform(0.2, 2, (2, elements)) * scale
    hashes = rng.integers(0, 2**63, (num_pairs, 1, elements), np.uint64).repeat(
        2, axis=1
    )
    signatures = compute_signatures(
        WeightedSets(
            hashes.ravel(),
            np.tile(weights.ravel(), num_pairs),
            np.arange(121) * elements,
        ),
        256,
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        similarity, abs=0.02
    )
    assert not (signatures[:-2] == signatures[2:]).any()
    unbatched = compute_signatures(
        WeightedSets(hashes[7, 0], weights[0], np.array([0, elements])), 256
    )
    assert np.array_equal(unbatched[0], signatures[14])


def test_connected_components_of_long_chains_large_star_and_random_edges(spark):
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(range(300)),
        *itertools.pairwise(rng.sample(range(1000, 1300), 300)),
    ]
    edges += [(9999, leaf) for leaf in range(5000, 8000)] + [(77_777, 77_777)]
    edges += [tuple(rng.sample(range(-900, 0), 2)) for _ in range(500)]
    expected = find_connected_components(
        set(itertools.chain(*edges)) - {77_777},
        [edge for edge in edges if 77_777 not in edge],
    )
    actual_df = connected_components(
        create_df(spark, "id long, other long", edges).repartition(7)
    )
    assert rows(actual_df) == sorted(expected.items())


def test_tiles_are_bounded_and_scale_with_unsettled_members_only(spark):
    members_df = spark.range(20_000).selectExpr(
        "1L AS group", "id", "1L AS load", "id >= 10 AS settled"
    )
    tile_sizes = (
        cross_tiles(members_df, 100).groupBy("tile").count().toPandas()["count"]
    )
    assert tile_sizes.max() < 160 and tile_sizes.sum() < 1.2 * 20_000


@pytest.mark.parametrize("sliced", [False, True])
def test_groups_match_brute_force(spark, monkeypatch, sliced):
    if sliced:
        monkeypatch.setattr(near_duplicates, "SKETCHES_PER_SLICE", 4)
        monkeypatch.setattr(near_duplicates, "TEXT_BYTES_PER_SLICE", 4096)
    edit_chain = list(
        itertools.accumulate(
            range(25),
            lambda text, n: replace_random_words(text, n, 3),
            initial=generate_text(0, 200),
        )
    )
    near_threshold = [
        replace_random_words(generate_text(n // 2, 150), n, n % 2 * (2 + n % 3))
        for n in range(20, 100)
    ]
    dense_cluster = [
        replace_random_words(generate_text(1, 120), n, n % 4) for n in range(80)
    ]
    shared_passage = [
        f"{generate_text(2, 100)} {generate_text(200 + n, 20)}" for n in range(40)
    ]
    repeated_passage = [
        generate_text(3, 60) + f" {generate_text(4, 60)}" * num_repeats
        for num_repeats in (1, 9, 10)
    ]
    texts = [
        *edit_chain,
        *near_threshold,
        *dense_cluster,
        *shared_passage,
        *repeated_passage,
        "Two words",
        "two, WORDS!",
        "two other words",
    ]
    docs = dict(zip(random.Random(1).sample(range(10_000), len(texts)), texts))

    weights = {doc_id: compute_shingle_weights(text) for doc_id, text in docs.items()}
    candidate_pairs = (
        (a, b)
        for a, b in itertools.combinations(docs, 2)
        if not weights[a].keys().isdisjoint(weights[b])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if (weights[a] & weights[b]).total()
        >= 0.8 * (weights[a] | weights[b]).total() - 1e-9
    ]
    expected = find_connected_components(docs, edges)
    actual_df = find_near_duplicates(
        create_df(spark, "doc_id long, text string", docs.items()).repartition(3)
    )
    assert rows(actual_df) == sorted(
        (doc_id, group_id, doc_id == group_id) for doc_id, group_id in expected.items()
    )
    assert 80 < len(set(expected.values())) < 130


def test_edge_case_rows_get_expected_groups(odd_docs):
    min_id, max_id = -(2**63), 2**63 - 1
    groups = [
        (None, None),
        (min_id, min_id),
        (0, 0),
        (1, 0),
        *((n, n) for n in (2, 3, 4, 5, 6, 6)),
        (7, 6),
    ]
    expected = [
        (doc_id, group_id, doc_id == group_id)
        for doc_id, group_id in [*groups, (max_id, min_id)]
    ]
    assert rows(find_near_duplicates(odd_docs)) == expected


def test_deduplication_keeps_one_full_row_per_group(odd_docs):
    assert rows(drop_near_duplicates(odd_docs)) == rows(
        odd_docs.where(
            f"doc_id IS NULL OR doc_id NOT IN (1, 7, {2**63 - 1})"
        ).distinct()
    )


def test_empty_table_has_no_groups(odd_docs):
    assert rows(find_near_duplicates(odd_docs.limit(0))) == []
