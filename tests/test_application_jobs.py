"""Test the side outputs written by the landing, cleaning and snapshot jobs."""

from dataclasses import replace
from datetime import date, datetime

from pyarrow import csv

from creditloom.cli import main
from creditloom.operators.rules import InRange
from creditloom.plans.applications.analysis import portfolio_analysis_report
from creditloom.plans.applications.cleaning import (
    CLEAN_TABLE,
    etl_clean_applications,
    etl_run_summary,
)
from creditloom.plans.applications.quality import quality_rule_report
from creditloom.plans.snapshots.checks import check_rows, snapshot_audit
from creditloom.plans.snapshots.daily import (
    SNAPSHOT_TABLE,
    etl_daily_snapshot,
    with_loan_id,
)
from creditloom.plans.snapshots.daily_run import run_daily_etl
from creditloom.plans.snapshots.history import (
    merge_delivery,
    read_history_for_date,
    read_history,
)
from creditloom.settings import DEFAULTS
from creditloom.sources.schemas import SNAPSHOT_SCHEMA, SNAPSHOT_FEED_SCHEMA
from creditloom.sources.tables import read_table
from tests.helpers import list_parquet_files, create_df, read_report, rows

NEXT_DAY_SETTINGS = replace(DEFAULTS, run_time=datetime(2026, 1, 1, 6, 30))


def test_cleaning_retains_versions_and_error_rows(spark, tiny_dir, output):
    etl_clean_applications(spark, tiny_dir, output.root)
    lenient_settings = replace(
        NEXT_DAY_SETTINGS,
        applications=replace(DEFAULTS.applications, outlier_factor=1e9),
    )
    latest_df = etl_clean_applications(spark, tiny_dir, output.root, lenient_settings)
    first_version_df = output.read(f"clean_applications/versions/{DEFAULTS.stamp}")
    assert (
        latest_df.count() == first_version_df.count()
        and latest_df.filter("is_outlier").isEmpty()
    )

    outliers_df = output.read(
        f"errors/clean_applications/batch={DEFAULTS.batch_id}/reason=outlier"
    )
    assert (
        rows(outliers_df, "row_id")
        == rows(first_version_df.filter("is_outlier"), "row_id")
        != []
    )
    incomplete_df = output.read(
        f"errors/raw_applications/batch={DEFAULTS.batch_id}/reason=missing_values"
    )
    assert rows(incomplete_df, "row_id") == rows(
        first_version_df.filter("had_missing"), "row_id"
    )
    assert incomplete_df.dropna().isEmpty()
    columns = set(output.read(CLEAN_TABLE).columns)
    assert {
        "ead_amount",
        "debt_to_income_ratio",
        "age_group",
        "income_bracket",
        "installment_36m",
        "industry",
    } <= columns
    assert not {"outstanding_at_default", "pep_flag"} & columns


def test_summaries_are_written_as_nested_reports(spark, tiny_dir, output, tmp_path):
    etl_clean_applications(spark, tiny_dir, output.root)
    summary = etl_run_summary(spark, tiny_dir, output.root).first()
    clean_df = output.read(CLEAN_TABLE)
    report = read_report(tmp_path, f"etl_summary_{DEFAULTS.stamp}")
    assert (
        report["output"] == {"rows": clean_df.count(), "columns": len(clean_df.columns)}
        and report["row_retention"] == 1
    )
    assert report["validation"] == summary.asDict() and report["locations"][
        "output"
    ] == output.path(CLEAN_TABLE)

    analysis = portfolio_analysis_report(spark, tiny_dir, output.root).first()
    report = read_report(tmp_path, f"portfolio_analysis_{DEFAULTS.stamp}")
    assert (report["dataset_summary"]["loans"], report["business_metrics"]["roa"]) == (
        analysis.loans,
        analysis.roa,
    )


def test_quality_rules_can_be_overridden(spark, tiny_dir):
    report_df = quality_rule_report(
        spark, tiny_dir, [InRange("row_id", 0, 10**9), InRange("absent", 0, 1)]
    )
    assert rows(report_df, "column_name", "all_passed") == [("row_id", True)]


def test_derived_loan_ids_depend_only_on_content(spark):
    data = [
        (1, None, "a", None),
        (2, "", "a", None),
        (3, None, None, "a"),
        (4, None, "a", ""),
        (5, "given", "a", None),
    ]
    df = create_df(spark, "row_id int, loan_id string, x string, y string", data)
    ids = [loan_id for _, loan_id in rows(with_loan_id(df), "row_id", "loan_id")]
    assert ids[0] == ids[1] and len(set(ids)) == 4 and ids[4] == "given"
    assert ids == [
        loan_id
        for _, loan_id in rows(
            with_loan_id(df.select(df.columns[::-1])), "row_id", "loan_id"
        )
    ]


def test_snapshot_overwrites_only_its_date_partition(spark, tiny_dir, output, tmp_path):
    first_run_rows = rows(etl_daily_snapshot(spark, tiny_dir, output.root))
    etl_daily_snapshot(spark, tiny_dir, output.root, NEXT_DAY_SETTINGS)
    next_day_files = list_parquet_files(
        tmp_path / SNAPSHOT_TABLE / "snapshot_date=2026-01-01"
    )
    assert rows(etl_daily_snapshot(spark, tiny_dir, output.root)) == first_run_rows

    snapshot_df = output.read(SNAPSHOT_TABLE)
    assert next_day_files < list_parquet_files(
        tmp_path
    ) and snapshot_df.count() == 2 * len(first_run_rows)
    assert (
        len(SNAPSHOT_SCHEMA) == 35
        and snapshot_df.select(SNAPSHOT_SCHEMA.names).schema == SNAPSHOT_SCHEMA
    )
    assert read_report(tmp_path, f"daily_snapshot_{DEFAULTS.stamp}")[
        "qc_error_rows"
    ] == sum(row[-1] for row in first_run_rows)


def test_scores_are_validated_against_batch_scale(spark):
    scores_by_batch = {
        "points": [-1.0, 150.0],
        "bureau": [250.0, 900.0],
        "mixed": [-1.0, 700.0],
        None: [-2.0],
        "": [-3.0, 999.0],
    }
    data = [
        {"batch_id": batch_id, "risk_score": score}
        for batch_id, scores in scores_by_batch.items()
        for score in scores
    ]
    checked_df = check_rows(
        create_df(spark, SNAPSHOT_FEED_SCHEMA, data), DEFAULTS.business_date
    )
    assert rows(
        checked_df.filter("failed_checks LIKE '%risk_score%'"), "batch_id", "risk_score"
    ) == [(None, -2), ("points", -1)]


def test_audit_exports_duplicates_and_reports_missing_columns(
    spark, tiny_dir, output, tmp_path
):
    overall = (
        snapshot_audit(spark, tiny_dir, output.root)
        .filter("audit_scope = 'ALL'")
        .first()
    )
    assert output.read("errors/snapshot_duplicates").count() == overall.surplus_rows > 0
    missing_columns = read_report(tmp_path, f"snapshot_audit_{DEFAULTS.stamp}")[
        "missing_columns"
    ]
    assert "qc_error" in missing_columns and not {
        "loan_id",
        "monthly_payment_estimate",
    } & set(missing_columns)


def test_late_correction_clears_default_date(spark, output):
    def create_delivery_df(*snapshots):
        columns = (
            "row_id",
            "loan_id",
            "snapshot_date",
            "processing_timestamp",
            "default_flag",
        )
        return create_df(
            spark,
            SNAPSHOT_FEED_SCHEMA,
            [dict(zip(columns, snapshot)) for snapshot in snapshots],
        )

    def read_loan_dates():
        return set(rows(read_history(output), "origination_date", "default_date"))

    monday = date(2025, 12, 1)
    tuesday = date(2025, 12, 2)
    assert read_loan_dates() == set()
    merge_delivery(
        output,
        create_delivery_df(
            (1, "a", tuesday, None, 1),
            (2, "", tuesday, None, 0),
            (3, "a", None, None, 0),
        ),
        "one",
    )
    assert read_loan_dates() == {(None, None)}
    merge_delivery(output, create_delivery_df((4, "a", monday, None, 0)), "two")
    assert read_loan_dates() == {(monday, tuesday)}
    assert rows(read_history_for_date(output, monday)) == [
        tuple(row) for row in read_history(output).collect() if row.row_id == 4
    ]
    merge_delivery(
        output, create_delivery_df((5, "a", tuesday, datetime(2025, 12, 9), 0)), "three"
    )
    assert read_loan_dates() == {(monday, None)}
    assert rows(read_history_for_date(output, tuesday), "row_id") == [(5,)]
    assert rows(output.read("errors/snapshots"), "row_id", "reason") == [
        (2, "missing_loan_id"),
        (3, "missing_date"),
    ]


def test_daily_history_merges_are_order_independent_and_idempotent(
    spark, tiny_dir, output, tmp_path
):
    applications_df = (
        read_table(spark, tiny_dir, "applications")
        .filter("loan_id <> ''")
        .orderBy("row_id")
        .limit(2)
    )

    def run_etl(settings, second_status):
        status_expr = f"if(row_id = min(row_id) OVER (), 'Non Default', '{second_status}') AS loan_status"
        run_daily_etl(
            applications_df.selectExpr("* EXCEPT (loan_status)", status_expr),
            "applications.csv",
            output,
            settings,
        )
        return rows(
            read_history(output),
            "snapshot_date",
            "default_flag",
            "origination_date",
            "default_date",
        )

    first_date = DEFAULTS.business_date
    second_date = NEXT_DAY_SETTINGS.business_date
    run_etl(NEXT_DAY_SETTINGS, "Default")
    expected = [
        (first_date, 0, first_date, None),
        (first_date, 0, first_date, second_date),
    ]
    expected += [
        (second_date, 0, first_date, None),
        (second_date, 1, first_date, second_date),
    ]
    assert (
        run_etl(DEFAULTS, "Non Default")
        == expected
        == run_etl(NEXT_DAY_SETTINGS, "Default")
    )
    assert set(SNAPSHOT_SCHEMA.names) < set(read_history(output).columns)
    report = read_report(tmp_path, f"daily_run_{NEXT_DAY_SETTINGS.stamp}")
    assert report["history"] == {
        "rows": 4,
        "dates": [str(first_date), str(second_date)],
    } and not any(report["merge"].values())
