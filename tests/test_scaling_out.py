"""Tests for operators that parallelize skewed keys and global ordering, checked against brute-force results."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from creditloom.functions.sql import with_columns
from creditloom.operators import cumulative, joins, quantiles
from creditloom.operators.aggregation import roll_up, summarize
from creditloom.operators.dedupe import (
    latest_per_key,
    find_duplicate_rows,
    prefer_smallest,
)
from creditloom.operators.dimensions import (
    upsert,
    with_surrogate_keys,
    with_rating_band,
    with_version_as_of,
)
from creditloom.operators.ranking import flag_top_fraction
from creditloom.session import materialize
from tests.helpers import assert_same_rows, create_df, get_physical_plan, rows


def create_skewed_df(spark, num_rows):
    """Create a DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows).selectExpr("id", "if(id % 3 = 0, 0, id % 5000) AS key")


@given(
    st.lists(
        st.none() | st.floats(allow_nan=False) | st.integers(-3, 3).map(float),
        min_size=5,
        max_size=100,
    )
)
@example(
    [1 + step * 2.0**-52 for step in range(50)]
    + [1.001, 0.0, -0.0, 5e-324, -1.7e308, 1.7e308]
)
@example([None, None])
def test_order_statistics_are_exact(spark, values):
    df = create_df(spark, "x double", zip(values))
    sorted_values = sorted(value for value in values if value is not None)
    actual = quantiles.order_statistics(
        df, ["x"], [step / 50 for step in range(51)]
    ).get("x", quantiles.OrderStatistics())
    assert actual == quantiles.OrderStatistics(
        len(sorted_values), dict(enumerate(sorted_values))
    )


def test_dense_column_quantiles_match_numpy_after_multiple_refinements(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "SUBDIVISIONS", 16)
    rng = np.random.default_rng(1)
    columns = {
        "narrow": 1000 + rng.random(5000) * 1e-6,
        "wide": rng.lognormal(0, 9, 5000) - 1,
    }
    columns["tied"] = np.where(rng.random(5000) < 0.4, 7.0, rng.normal(7, 1, 5000))
    df = create_df(
        spark, "narrow double, wide double, tied double", zip(*columns.values())
    )
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    for name, actual in quantiles.exact_quantiles(
        df, list(columns), probabilities
    ).items():
        assert actual == pytest.approx(
            np.quantile(columns[name], probabilities), rel=1e-12
        )


def test_quantile_at_integer_rank_returns_exact_value(spark):
    assert quantiles.exact_quantiles(spark.range(91), ["id"], [0.7]) == {"id": [63.0]}


def test_positional_quartiles_do_not_interpolate(spark):
    df = spark.range(1, 9).selectExpr(
        "id AS eight", "if(id <= 4, id, NULL) AS four", "double(NULL) AS none"
    )
    assert quantiles.positional_quartiles(df, df.columns) == {
        "eight": (3, 4.5, 7),
        "four": (1, 2.5, 4),
    }


def test_running_totals_with_hot_null_and_special_character_keys(spark, either_size):
    rng = random.Random(2)
    keys = ["hot"] * 8 + [None, "", "it's", "${x}", "\U0001f600", "\uffee", *"abcdefgh"]
    data = [
        (
            rng.choice(keys),
            rng.choice([None, 1, 2]),
            i,
            Decimal(rng.randint(-999, 999)) / 100,
        )
        for i in range(600)
    ]
    df = create_df(spark, "key string, step int, id int, amount decimal(10,2)", data)
    result_df = cumulative.running_totals(
        df, ["key"], ["step", "id"], {"n": "1", "sum": "amount"}, {"all": "amount"}
    )

    totals = defaultdict(Decimal)
    counts = Counter()
    sums = defaultdict(Decimal)
    expected = []
    for key, _, _, amount in data:
        totals[key] += amount
    for key, _, row_id, amount in sorted(data, key=lambda row: (row[1] or 0, row[2])):
        counts[key] += 1
        sums[key] += amount
        expected.append((row_id, counts[key], sums[key], totals[key]))
    assert rows(result_df, "id", "n", "sum", "`all`") == sorted(expected)


def test_hot_key_is_split_across_slices(spark, monkeypatch):
    monkeypatch.setattr(cumulative, "ROWS_PER_SLICE", 1000)
    df = create_skewed_df(spark, 60_000)
    slice_counts_df = (
        with_columns(
            df, slice=cumulative._plan_slices(df, ["key"], ["id"]).slice_of_row
        )
        .groupBy("slice")
        .count()
    )
    assert max(size for _, size in slice_counts_df.collect()) < 3000


def test_global_row_numbers_are_consecutive(spark, either_size):
    numbered_df = cumulative.number_rows(
        spark.range(500).selectExpr("-id AS x"), [], ["x"], "place"
    )
    assert rows(numbered_df) == [
        (row_number - 500, row_number) for row_number in range(1, 501)
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_standard_join(spark, either_size, how):
    fact_df = create_skewed_df(spark, 3000).selectExpr(
        "id", "if(id % 11 = 1, NULL, int(key)) AS key"
    )
    lookup_df = spark.range(0, 2000, 2).selectExpr("id AS key", "id * 10 AS value")
    assert rows(joins.lookup_join(fact_df, lookup_df, ["key"], how)) == rows(
        fact_df.join(lookup_df, "key", how)
    )


def test_lookup_join_broadcasts_only_within_byte_limit(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_df = create_skewed_df(session, 100)
    lookup_df = session.range(50).selectExpr("id AS key", "repeat('x', 100) AS label")
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", 0)
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(fact_df, lookup_df, ["key"])
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert "Broadcast" not in get_physical_plan(
        joins.lookup_join(fact_df, lookup_df, ["key"])
    )


def test_salted_join_balances_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined_df = joins.salted_join(
        create_skewed_df(session, 60_000), session.range(5000).toDF("key"), ["key"]
    )
    sizes = [
        size
        for _, size in joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 60_000 and max(sizes) < 1.2 * min(sizes)


def test_latest_per_key_keeps_entire_row_and_ranks_nulls_lowest(spark):
    data = [
        ("a", None, 1, "x"),
        ("a", 5, 3, "y"),
        ("a", 5, 2, None),
        ("b", None, 4, "z"),
        ("b", None, -(2**63), "w"),
    ]
    df = create_df(spark, "key string, time int, id bigint, value string", data)
    assert rows(latest_per_key(df, ["key"], ["time", prefer_smallest("id")])) == [
        data[2],
        data[4],
    ]
    assert rows(find_duplicate_rows(df, ["key"], "id"), "id") == [(2,), (3,), (4,)]


def test_flag_top_fraction_breaks_ties_at_cutoff(spark, either_size):
    df = spark.range(309).selectExpr(
        "id", "CASE WHEN id >= 300 THEN 9D WHEN id % 2 = 0 THEN 5D ELSE 1D END AS score"
    )
    flagged_df = flag_top_fraction(df, "score", 0.1, ["id"], "top")
    assert [row_id for row_id, is_top in rows(flagged_df, "id", "top") if is_top] == [
        *range(0, 42, 2),
        *range(300, 309),
    ]
    assert (
        rows(flag_top_fraction(df.filter("id < 9"), "score", 0.1, ["id"], "top"), "top")
        == [(False,)] * 9
    )


def test_summarize_matches_single_group_by(spark):
    df = create_skewed_df(spark, 900).selectExpr("*", "id % 4 AS part")
    result_df = summarize(df, ["part"], keys="count(DISTINCT key)", total="sum(id)")
    assert result_df.columns == ["part", "keys", "total"]
    assert rows(result_df) == rows(
        spark.sql("SELECT part, count(DISTINCT key), sum(id) FROM {t} GROUP BY 1", t=df)
    )


def test_roll_up_counts_distinct_values_per_node(spark):
    data = [
        (1, "N", "a", "x", 1),
        (1, "N", "b", "x", 2),
        (1, "N", "b", "y", 4),
        (1, None, None, "x", 8),
    ]
    df = create_df(
        spark, "day int, region string, city string, loan string, amount int", data
    )
    result_df = roll_up(
        df, ["day"], {"place": ["region", "city"]}, "loan", {"amount": "sum(amount)"}
    )
    assert {
        tuple(row.node): (row.amount, row.n_distinct) for row in result_df.collect()
    } == {
        (): (15, 2),
        ("N",): (7, 2),
        ("N", "a"): (1, 1),
        ("N", "b"): (6, 2),
        (None,): (8, 1),
        (None, None): (8, 1),
    }


def test_rating_band_boundaries(spark):
    bounds = [
        (3, "0", "0.06"),
        (2, "0.06", "0.29"),
        (1, "0.2", "0.25"),
        (4, "0.57", "1"),
        (5, "0.5", "0.4"),
    ]
    bands_df = create_df(
        spark,
        "id_riesgo bigint, pd_minimo decimal(6,4), pd_maximo decimal(6,4)",
        [(band, Decimal(low), Decimal(high)) for band, low, high in bounds],
    )
    edges = [float(edge) for _, *pair in bounds for edge in pair]
    scores = sorted(
        {
            float(np.nextafter(edge, toward))
            for edge in edges
            for toward in (-1, edge, 2)
        }
        | {1e300}
    )

    def get_expected_band(score):
        matches = [
            band
            for band, low, high in bounds
            if float(low) <= score < float(high) or score == float(high) == 1
        ]
        return min(matches, default=None)

    result_df = with_rating_band(
        create_df(spark, "pd double", [(score,) for score in [None, *scores]]),
        bands_df,
        "pd",
        ["id_riesgo"],
    )
    assert dict(result_df.collect()) == {None: None} | {
        score: get_expected_band(score) for score in scores
    }


def test_as_of_join_returns_version_effective_on_date(spark, either_size):
    def jan(day):
        return date(2024, 1, day)

    schema = "code string, id int, fecha_inicio date, fecha_fin date"
    versions = [
        ("a", 1, jan(1), jan(10)),
        ("a", 3, jan(9), jan(9)),
        ("a", 2, jan(20), None),
        ("b", 4, jan(5), jan(1)),
    ]
    expected = [
        ("a", jan(9), 3),
        ("a", jan(10), 1),
        ("a", jan(11), None),
        ("a", jan(31), 2),
        ("b", jan(3), None),
    ]
    expected += [(None, jan(1), None), ("a", jan(9), 3)]
    df = create_df(spark, "code string, day date", [row[:2] for row in expected])
    result_df = with_version_as_of(
        df, create_df(spark, schema, versions), "code", "day", ["id"], "version"
    )
    assert_same_rows(rows(result_df, "code", "day", "version.id"), expected)


def test_upsert_preserves_ids_and_updates_only_specified_columns(spark):
    target_df = create_df(
        spark,
        "id bigint, code string, price int, note string",
        [(7, "a", 1, "old"), (9, "b", 2, "old")],
    )
    updates_df = create_df(
        spark,
        "code string, price int, note string",
        [("b", None, "new"), ("c", 4, "new")],
    )
    merged_df = upsert(target_df, updates_df, ["code"], ["price"])
    assert rows(merged_df) == [
        (None, "c", 4, "new", "inserted"),
        (7, "a", 1, "old", "kept"),
        (9, "b", None, "old", "updated"),
    ]
    assert rows(
        with_surrogate_keys(updates_df, target_df, "id", ["code"]), "code", "id"
    ) == [("b", 10), ("c", 11)]


def test_lookup_join_broadcasts_only_within_row_limit(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = materialize(session.range(5000).toDF("key"))
    assert "Broadcast" in get_physical_plan(
        joins.lookup_join(create_skewed_df(session, 10), lookup_df, ["key"])
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 4999)
    assert "Broadcast" not in get_physical_plan(
        joins.lookup_join(create_skewed_df(session, 10), lookup_df, ["key"])
    )
