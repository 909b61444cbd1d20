"""Tests for benchmark decontamination, checked against a brute-force search."""

import numpy as np
import pytest

from creditloom.llm.decontamination import drop_contaminated, find_contamination
from creditloom.llm.wu_manber import WuManber
from tests.helpers import assert_same_rows, create_df, get_physical_plan, rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text, split_words

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "hit_words", "item_ids", "contaminated")
BENCHMARK_TEXT = generate_text(10, 30)
BENCHMARK_ITEMS = [
    (2, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT.upper()),
    (2, "Short, item!"),
    (3, None),
    (4, "..."),
    (None, "one"),
    (5, "ünï cödé"),
]
BENCHMARK_ITEMS += [
    (6, "CöDé 中文"),
    (7, " ".join(generate_text(1, 200_000).split()[-20:])),
]


def compute_expected_contamination(doc_id, text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("length", [1, 2, 3, 7])
def test_wu_manber_finds_all_overlapping_matches(length):
    rng = np.random.default_rng(length)
    text = rng.integers(0, 3, 5000)
    patterns = np.unique(rng.integers(0, 3, (20, length)), axis=0)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert sorted(map(list, zip(*WuManber(patterns).search(text)))) == expected != []


def test_shift_table_prunes_most_candidate_positions():
    rng = np.random.default_rng(0)
    assert (
        len(
            WuManber(rng.integers(0, 999, (500, 13))).possible_ends(
                rng.integers(0, 999, 100_000)
            )
        )
        < 200
    )


@pytest.mark.parametrize("index_bytes", [2**20, 200])
def test_edge_cases_match_brute_force_with_single_or_multiple_indexes(
    spark, odd_docs, index_bytes
):
    words = BENCHMARK_TEXT.split()
    overlapping_docs = [
        (20, f"{generate_text(11, 247)}\n{', '.join(words[3:16]).title()}"),
        (21, f"{generate_text(11, 248)} {' '.join(words[3:16])}"),
        (22, " ".join(words[:12])),
        (23, " ".join(words[12:24])),
        (24, f"{BENCHMARK_TEXT} short item short ITEM"),
    ]
    docs_df = odd_docs.unionByName(
        create_df(spark, "doc_id long, text string", overlapping_docs).coalesce(1), True
    )
    actual_df = find_contamination(
        docs_df,
        create_df(spark, "item_id long, text string", BENCHMARK_ITEMS),
        index_bytes=index_bytes,
    )
    expected = [
        compute_expected_contamination(doc_id, text, BENCHMARK_ITEMS)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS + overlapping_docs
    ]
    assert_same_rows(actual_df.select(*RESULT_COLUMNS).collect(), expected)
    assert [row[-1] for row in expected[-5:]] == [True, False, False, False, True]


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark, odd_docs):
    items_df = create_df(
        spark, "item_id long, text string", [(1, generate_text(2, 60))]
    )
    assert rows(drop_contaminated(odd_docs, items_df)) == rows(
        odd_docs.filter("doc_id IS NULL OR doc_id NOT IN (6, 7)")
    )
    plan = get_physical_plan(drop_contaminated(items_df, items_df))
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_find_contamination_handles_empty_inputs(spark, odd_docs):
    items_df = create_df(spark, "item_id long, text string", BENCHMARK_ITEMS)
    assert rows(find_contamination(odd_docs.limit(0), items_df)) == []
    assert set(
        rows(find_contamination(odd_docs, items_df.limit(0)), "n_hit", "contaminated")
    ) == {(0, False)}
