"""Test bin completion against exhaustive search, and check that packed sequences round-trip exactly."""

import random
from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pytest
from tokenizers import Tokenizer

from creditloom.llm.bin_completion import best_fit_decreasing, pack_bins
from creditloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from creditloom.llm.tokens import get_tokenizer_path, with_token_ids
from tests.helpers import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS


def compute_optimal_bin_count(sizes, capacity):
    """Return the minimum number of bins, using dynamic programming over all subsets."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(sizes)):
        transitions = (
            (best[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for (n, load), size in transitions
            )
        )
    return best[-1][0]


def validate_and_count_bins(sizes, capacity):
    bins = pack_bins(sizes, capacity)
    assert Counter(chain(*bins)) == Counter(sizes) and all(
        0 < sum(bin_items) <= capacity for bin_items in bins
    )
    return len(bins)


def assert_contiguous_offsets(packed_pdf, capacity):
    for _, pieces in packed_pdf.sort_values("offset").groupby("sequence_id"):
        *starts, end = accumulate(pieces.length, initial=0)
        assert list(pieces.offset) == starts and end <= capacity


def test_small_pools_pack_optimally_even_when_best_fit_does_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(400):
        low, high = rng.choice([(1, 50), (8, 25), (10, 30), (5, 20)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(1, 11))]
        assert (
            num_bins := validate_and_count_bins(sizes, 50)
        ) == compute_optimal_bin_count(sizes, 50), sizes
        num_improved += num_bins < len(best_fit_decreasing(sizes, 50))
    assert num_improved >= 5


@pytest.mark.parametrize(
    ("low", "high"),
    [(1, 4096), (300, 1500), (900, 1700), (1, 3), (1366, 1366), (2040, 2060)],
)
def test_packing_large_pools_terminates_and_is_no_worse_than_best_fit(low, high):
    sizes = np.random.default_rng(low).integers(low, high + 1, 10_000).tolist()
    assert validate_and_count_bins(sizes, 4096) <= len(best_fit_decreasing(sizes, 4096))


def test_bin_completion_beats_best_fit_without_short_documents():
    sizes = np.random.default_rng(0).integers(700, 1900, 10_000).tolist()
    assert validate_and_count_bins(sizes, 4096) < 0.99 * len(
        best_fit_decreasing(sizes, 4096)
    )


def test_pack_bins_accepts_empty_input_and_rejects_oversized_items():
    assert pack_bins([], 8) == []
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_bins([9], 8)


def test_edge_case_documents_round_trip_through_packed_sequences(odd_docs):
    pieces_df = split_into_pieces(
        with_token_ids(odd_docs, get_tokenizer_path(), end_id=1)
    )
    packed_df = pack_pieces(pieces_df.selectExpr("*", "7 AS offset"))
    tokenizer, expected = Tokenizer.from_file(get_tokenizer_path()), []
    for doc_id, text, *_ in EDGE_CASE_DOCUMENTS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = np.split(ids, range(4096, len(ids), 4096))
        expected += [
            (doc_id, n, 4096 * n, len(piece), piece.tobytes())
            for n, piece in enumerate(pieces)
        ]

    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, expected)
    assert_contiguous_offsets(packed_df.toPandas(), 4096)
    assert len(sequences) == -(-sum(row[3] for row in expected) // 4096)


def test_document_at_capacity_is_not_split_and_empty_table_stays_empty(spark):
    docs_df = spark.range(8, 10).selectExpr(
        "id AS doc_id", "id AS n_tokens", "binary(space(4 * int(id))) AS token_ids"
    )
    assert rows(
        split_into_pieces(docs_df, 8), "doc_id", "piece", "start", "length"
    ) == [(8, 0, 0, 8), (9, 0, 0, 8), (9, 1, 8, 1)]
    assert rows(pack_pieces(split_into_pieces(docs_df.limit(0)))) == []


def test_multi_pool_packing_is_efficient_and_independent_of_partitioning(spark):
    pieces_df = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", "pmod(hash(id), 60) + 1 AS length"
    )
    packed_df = pack_pieces(pieces_df, 128, pool_size=1000)
    assert rows(packed_df) == rows(
        pack_pieces(pieces_df.repartition(5), 128, pool_size=1000)
    )
    assert_contiguous_offsets(packed_pdf := packed_df.toPandas(), 128)
    assert packed_pdf.sequence_id.nunique() <= packed_pdf.length.sum() / 128 + 6


def test_duplicate_rows_are_distributed_across_all_pools(spark):
    pieces_df = spark.range(3000).selectExpr(
        "bigint(NULL) AS doc_id", "0 AS piece", "5 AS length"
    )
    assert_contiguous_offsets(
        packed_pdf := pack_pieces(pieces_df, 128, pool_size=500).toPandas(), 128
    )
    assert (
        len(packed_pdf) == 3000
        and (packed_pdf.sequence_id % 6).value_counts().max() < 600
    )
