"""Test Hilbert curve indexing, shard balance and file pruning."""

import itertools

import numpy as np
import pytest

from creditloom.llm.sharding import (
    assign_shards,
    hilbert_index,
    read_shards,
    find_overlapping_shards,
    write_shards,
)
from tests.helpers import create_df, get_physical_plan, rows


def assert_shards_in_curve_order(sharded_pdf):
    sorted_pdf = sharded_pdf.sort_values(["shard", "slot"])
    assert sorted_pdf.curve_index.is_monotonic_increasing
    assert list(sorted_pdf.slot) == list(sorted_pdf.groupby("shard").cumcount())


@pytest.mark.parametrize(
    ("names", "bits"), [("x", 4), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, names, bits):
    points = itertools.product(range(2**bits), repeat=len(names))
    grid_df = create_df(spark, ", ".join(f"{name} int" for name in names), points)
    curve = np.array(rows(grid_df, hilbert_index(names, bits), *names))
    assert list(curve[:, 0]) == list(range(2 ** (bits * len(names))))
    assert (np.abs(np.diff(curve[:, 1:], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("weight", [None, "size"])
def test_shards_are_balanced_despite_skew(spark, either_size, weight):
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'hot', string(id % 17)) AS source",
        "if(id % 3 = 0, 5, id % 101) AS size",
    )
    sharded_df = assign_shards(docs_df, ["source", "size"], 24, weight=weight)
    assert "Python" not in get_physical_plan(sharded_df)
    assert_shards_in_curve_order(sharded_pdf := sharded_df.toPandas())
    shard_sizes = sharded_pdf.groupby("shard")["size"].agg("sum" if weight else "count")
    assert list(shard_sizes.index) == list(range(24)) and sorted(
        sharded_pdf.doc_id
    ) == list(range(1000))
    assert (shard_sizes - shard_sizes.mean()).abs().max() < (100 if weight else 1)


def test_edge_case_rows_are_sharded_with_columns_preserved(odd_docs):
    sharded_df = assign_shards(
        odd_docs.selectExpr("*", "int(NULL) AS void"),
        ["source", "n_chars", "a.b", "void"],
        24,
    )
    assert_shards_in_curve_order(sharded_pdf := sharded_df.toPandas())
    assert sharded_pdf.shard.is_unique and sharded_pdf.shard.between(0, 23).all()
    assert rows(sharded_df.drop("curve_index", "shard", "slot", "void")) == rows(
        odd_docs.drop("shard", "slot")
    )


def test_empty_table_can_be_sharded_written_and_read(spark, odd_docs, tmp_path):
    write_shards(
        assign_shards(odd_docs.limit(0), ["lang"], 24), str(tmp_path), ["lang"]
    )
    assert rows(read_shards(spark, str(tmp_path), {"lang": ("a", "z")})) == []


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    docs_df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "exp(id div 64) AS y"
    )
    write_shards(assign_shards(docs_df, ["x", "y"], 16), str(tmp_path), ["x", "y"])
    assert len(find_overlapping_shards(spark, str(tmp_path), {"x": (3, 9)})) == 4
    assert len(find_overlapping_shards(spark, str(tmp_path), {"y": (2.0, 99.0)})) == 4
    actual_df = read_shards(spark, str(tmp_path), {"x": (10, 20), "y": (2.0, 99.0)})
    assert rows(actual_df, "doc_id") == rows(
        docs_df.where("x BETWEEN 10 AND 20 AND y BETWEEN 2 AND 99"), "doc_id"
    )
