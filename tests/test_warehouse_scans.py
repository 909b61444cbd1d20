"""Tests for loan table scan counts and edge-case row handling in warehouse builds and refreshes."""

from datetime import date

import pytest

from creditloom.operators import joins
from creditloom.plans.warehouse import build
from creditloom.plans.warehouse.refresh import warehouse_monthly_refresh
from creditloom.session import materialize
from creditloom.settings import DEFAULTS
from creditloom.sources.schemas import FACT_PRESTAMOS_SCHEMA
from tests.helpers import track_rows_read, create_df, loan, rows

EARLY, LATE = date(2025, 1, 1), date(2025, 2, 1)
EDGE_CASE_LOANS = [
    loan(1, numero_prestamo="alone", fecha_proceso=EARLY),
    loan(2, numero_prestamo="corrected", fecha_proceso=LATE),
    loan(3, numero_prestamo="corrected", fecha_proceso=EARLY),
    loan(1, numero_prestamo="corrected", fecha_proceso=EARLY),
    loan(4, numero_prestamo=None, fecha_proceso=EARLY),
    loan(5, numero_prestamo=None, fecha_proceso=None),
    *[loan(6, numero_prestamo="copied", fecha_proceso=EARLY)] * 2,
]


@pytest.mark.parametrize("small_input_bytes", [joins.SMALL_INPUT_BYTES, -1])
def test_build_scans_loans_three_times(
    spark, tiny_dir, output, monkeypatch, small_input_bytes
):
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", small_input_bytes)
    loans_df, rows_read = track_rows_read(
        materialize(create_df(spark, FACT_PRESTAMOS_SCHEMA, EDGE_CASE_LOANS))
    )
    build.build_warehouse(output, tiny_dir, loans_df, DEFAULTS)

    columns = ("id_prestamo", "numero_prestamo", "dias_mora")
    stored_df = build.open_warehouse(spark, output.root)["fact_prestamos"]
    assert rows(stored_df, *columns) == [
        (1, "alone", 0),
        (2, "corrected", 0),
        (4, None, 0),
        (6, "copied", 0),
    ]
    assert rows(output.read("errors/superseded_loans"), *columns) == [
        (3, "corrected", None),
        (5, None, None),
    ]
    assert rows_read.value == 3 * len(EDGE_CASE_LOANS)


def test_refresh_samples_hot_keys_once_and_skips_null_counts(
    spark, tiny_dir, output, monkeypatch
):
    def spy_hot_keys(loans_df, *join_keys):
        calls.append(join_keys)
        return joins.hot_keys(loans_df, *join_keys)

    calls = []
    monkeypatch.setattr(build, "hot_keys", spy_hot_keys)
    monkeypatch.delattr(build, "count_nulls")
    assert rows(warehouse_monthly_refresh(spark, tiny_dir, output.root))
    assert calls == [(["id_cliente"], ["id_producto"], ["id_riesgo"])]


def test_hot_keys_for_multiple_joins_use_single_scan(spark):
    keys_df = spark.range(2000).selectExpr(
        "id", "if(id < 400, NULL, id) AS often_null", "7 AS constant"
    )
    tracked_df, rows_read = track_rows_read(keys_df)
    actual = joins.hot_keys(tracked_df, ["id"], ["often_null"], ["constant"])
    assert [list(frequencies.values()) for frequencies in actual] == [[], [0.2], [1.0]]
    assert rows_read.value == 2000
    assert joins.hot_keys(keys_df, ["often_null"]) == [actual[1]]
    assert joins.hot_keys(keys_df.filter("id < 0"), ["id"], ["constant"]) == [{}, {}]
