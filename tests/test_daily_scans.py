"""Test that the daily ETL avoids redundant scans and deduplication, and matches its steps run separately."""

from dataclasses import replace
from datetime import timedelta

import pytest

from creditloom.plans.applications.cleaning import CLEAN_TABLE, clean_applications
from creditloom.plans.snapshots.daily import write_snapshot
from creditloom.plans.snapshots.daily_run import run_daily_etl
from creditloom.plans.snapshots.history import history_table, read_history
from creditloom.session import materialize
from creditloom.settings import DEFAULTS
from creditloom.sources import output as output_module
from creditloom.sources import upsert
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import APPLICATION_FILE_SCHEMA, SNAPSHOT_FEED_SCHEMA
from tests.helpers import (
    track_rows_read,
    create_df,
    get_physical_plan,
    read_report,
    rows,
)

TODAY = DEFAULTS.business_date
TOMORROW = TODAY + timedelta(1)
COLUMNS = ("row_id", "loan_id", "loan_grade", "loan_amnt")
EDGE_CASE_APPLICATIONS = [
    (1, "a", "A", 100),
    (2, "a", "B", 200),
    (3, None, None, None),
    (4, "", "B", 300),
    *[(5, "copied", "G", 400)] * 2,
    (6, "large", "B", 90_000),
]


def applications(spark, data):
    schema = f"row_id long, loan_id string, {APPLICATION_FILE_SCHEMA.toDDL()}"
    return materialize(
        create_df(spark, schema, [dict(zip(COLUMNS, row)) for row in data])
    )


def create_snapshot_df(spark, snapshot_date, *loan_ids):
    return create_df(
        spark,
        SNAPSHOT_FEED_SCHEMA,
        [
            {"row_id": n, "loan_id": str(n), "snapshot_date": snapshot_date}
            for n in loan_ids
        ],
    )


def test_snapshot_adds_one_scan_beyond_cleaning(spark, output, tmp_path):
    raw_df = applications(spark, EDGE_CASE_APPLICATIONS)
    standalone_output = OutputFolder(spark)
    (cleaning_input_df, cleaning_reads), (daily_input_df, daily_reads) = (
        track_rows_read(raw_df),
        track_rows_read(raw_df),
    )
    clean_df = clean_applications(standalone_output, cleaning_input_df, DEFAULTS)
    run_daily_etl(daily_input_df, "applications.csv", output)
    assert daily_reads.value == cleaning_reads.value + len(EDGE_CASE_APPLICATIONS)

    expected_df = write_snapshot(
        standalone_output, raw_df, "applications.csv", DEFAULTS
    )
    history_df = read_history(output)
    assert rows(output.read(CLEAN_TABLE)) == rows(clean_df) and rows(
        clean_df.filter("is_outlier"), "row_id"
    ) == [(6,)]
    assert rows(history_df, *expected_df.columns) == rows(expected_df)
    assert rows(history_df, "row_id", "loan_grade", "loan_amnt") == [
        (1, "A", 100),
        (3, "B", 350),
        (4, "B", 300),
        (5, "G", 400),
        (6, "B", 90_000),
    ]
    assert rows(history_df.filter("high_risk_flag = 1"), "row_id") == [(3,)]
    assert read_report(tmp_path, f"daily_run_{DEFAULTS.stamp}")["merge"] == {
        "inserted": 5,
        "replaced": 0,
    }


def test_date_without_applications_is_excluded_from_history(spark, output, tmp_path):
    run_daily_etl(applications(spark, []), "applications.csv", output)
    assert read_history(output).isEmpty()
    report = read_report(tmp_path, f"daily_snapshot_{DEFAULTS.stamp}")
    assert report == {"snapshot_date": str(TODAY), "rows": 0, "qc_error_rows": 0}

    next_day_settings = replace(DEFAULTS, run_time=DEFAULTS.run_time + timedelta(1))
    run_daily_etl(
        applications(spark, EDGE_CASE_APPLICATIONS[:1]),
        "applications.csv",
        output,
        next_day_settings,
    )
    assert rows(read_history(output), "snapshot_date", "origination_date") == [
        (TOMORROW, None)
    ]


def test_checked_partitions_merge_without_shuffle_and_history_reads_in_two_scans(
    spark, output, monkeypatch
):
    monkeypatch.delattr(upsert, "latest_per_key")
    monkeypatch.delattr(output_module, "partitioned_writer")
    for snapshot_date in (TOMORROW, TODAY):
        assert history_table(output).merge(
            create_snapshot_df(spark, snapshot_date, 1, 2),
            checked_partition=snapshot_date,
        ) == (2, 0)
    assert get_physical_plan(read_history(output)).count("ReadSchema") == 2
    assert rows(read_history(output), "origination_date") == [(TODAY,)] * 4


@pytest.mark.parametrize("copied", [(), (1,)])
def test_merge_recovers_from_interrupted_partition_write(
    spark, output, tmp_path, copied
):
    table = history_table(output)
    table.merge(create_snapshot_df(spark, TODAY, 1), checked_partition=TODAY)
    table.merge(create_snapshot_df(spark, TOMORROW, *copied))
    (tmp_path / table.name / f"snapshot_date={TOMORROW}" / "_temporary").mkdir(
        parents=True
    )
    assert table.spans_partitions() == bool(copied)

    assert table.merge(
        create_snapshot_df(spark, TOMORROW, 1, 2), checked_partition=TOMORROW
    ) == (2 - len(copied), 0)
    assert rows(table.read(), "snapshot_date", "row_id") == [
        (TODAY, 1),
        (TOMORROW, 1),
        (TOMORROW, 2),
    ]
