"""Tests that a merge deduplicates and stages only conflicting rows, with the same result as a full deduplication."""

from datetime import date

import pytest

from creditloom.operators import dedupe, joins
from creditloom.plans.warehouse.facts import loan_fact_table
from creditloom.session import materialize
from creditloom.sources import upsert
from creditloom.sources.output import OutputFolder
from tests.helpers import create_df, rows

COLUMNS = ("id_fecha", "numero_prestamo", "fecha_proceso", "id_prestamo")
EARLY, LATE = date(2025, 1, 1), date(2025, 2, 1)

EXISTING_ROWS = [(1, "a", EARLY, 1), (1, "b", EARLY, 2)]
INCREMENTAL_ROWS = [
    (1, "a", LATE, 3),
    (2, "a", EARLY, 5),
    (2, "a", LATE, 4),
    (3, "a", LATE, 6),
]
EXPECTED_MERGED_ROWS = [
    (1, "a", LATE, 3),
    (1, "b", EARLY, 2),
    (2, "a", LATE, 4),
    (3, "a", LATE, 6),
]


def create_batch_df(spark, data):
    return materialize(
        create_df(
            spark,
            "id_fecha int, numero_prestamo string, fecha_proceso date, id_prestamo long",
            data,
        )
    )


@pytest.mark.parametrize(("broadcast_rows", "n_compared"), [(3, 7), (2, 27)])
def test_merge_compares_only_duplicate_keys_when_within_broadcast_limit(
    spark, output, monkeypatch, broadcast_rows, n_compared
):
    def latest_per_key_spy(df, *args, original=dedupe.latest_per_key):
        row_counts.append(df.count())
        return original(df, *args)

    row_counts = []
    unique_rows = [
        (day, str(n), EARLY, 10 * day + n) for day in (1, 2) for n in range(10)
    ]
    latest_rows = [
        (1, "corrected", LATE, 2),
        (1, None, LATE, 4),
        (2, "copied", EARLY, 6),
    ]
    duplicate_rows = [
        (1, "corrected", LATE, 1),
        (1, "corrected", EARLY, 3),
        (1, None, None, 5),
        (2, "copied", EARLY, 6),
    ]
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(dedupe, "latest_per_key", latest_per_key_spy)
    table = loan_fact_table(output)
    assert table.merge(
        create_batch_df(spark, duplicate_rows + unique_rows + latest_rows)
    ) == (23, 0)
    assert rows(table.read(), *COLUMNS) == rows(
        create_batch_df(spark, unique_rows + latest_rows)
    )
    assert row_counts == [n_compared]


def test_new_partitions_are_not_staged(spark, output, monkeypatch):
    def staging_spy(df, path, original=upsert._staged):
        staged_dates.update(rows(staged_df := original(df, path), "id_fecha"))
        return staged_df

    staged_dates = set()
    table = loan_fact_table(output)
    table.merge(create_batch_df(spark, EXISTING_ROWS))
    monkeypatch.setattr(upsert, "_staged", staging_spy)
    assert table.merge(create_batch_df(spark, INCREMENTAL_ROWS)) == (2, 1)
    assert rows(table.read(), *COLUMNS) == EXPECTED_MERGED_ROWS
    assert staged_dates == {(1,)}


def test_merge_retry_after_partial_write_creates_no_duplicates(
    spark, output, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("stopped")

    table = loan_fact_table(output)
    table.merge(create_batch_df(spark, EXISTING_ROWS))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(OutputFolder, "replace_partitions", raise_os_error)
        table.merge(create_batch_df(spark, INCREMENTAL_ROWS))
    table.merge(create_batch_df(spark, INCREMENTAL_ROWS))
    assert rows(table.read(), *COLUMNS) == EXPECTED_MERGED_ROWS
