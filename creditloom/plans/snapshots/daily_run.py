"""Daily ETL: clean the applications, write the daily snapshot and merge it into the history table."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sql import literal, named
from creditloom.operators.outliers import QUARTILES
from creditloom.plans.applications.cleaning import (
    clean_applications,
    compute_cleaning_statistics,
)
from creditloom.plans.snapshots.daily import LOW_SCORE_SHARE, write_snapshot
from creditloom.plans.snapshots.history import (
    HISTORY_KEY,
    LIFECYCLE_CONDITIONS,
    history_table,
    read_history,
)
from creditloom.session import run_in_parallel
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import SNAPSHOT_REQUIRED_COLUMNS
from creditloom.sources.tables import (
    TableValidationError,
    read_table,
    require_columns,
    get_table_path,
)

BACKFILL_DAYS = 3


def run_daily_etl(
    applications: DataFrame,
    source_file: str,
    output: OutputFolder,
    settings: Settings = DEFAULTS,
) -> None:
    """Run the ETL for the date of ``settings.run_time`` and report snapshot and history row counts.

    Each step overwrites or merges only that date, so runs are idempotent and dates can be processed in any order.
    The run fails if the snapshot or history lacks a required column or has duplicate (snapshot_date, loan_id) keys.
    """
    statistics = compute_cleaning_statistics(
        applications, settings.applications, shares=(*QUARTILES, LOW_SCORE_SHARE)
    )
    _, snapshot = run_in_parallel(
        output.spark,
        lambda: clean_applications(output, applications, settings, statistics),
        lambda: write_snapshot(output, applications, source_file, settings, statistics),
    )
    history = history_table(output)
    snapshot_summary = _validate_and_summarise(
        snapshot, f"the snapshot of {settings.business_date}"
    )
    merge_report = history.merge(
        snapshot,
        checked_partition=settings.business_date if snapshot_summary["rows"] else None,
    )
    report = {
        "day": snapshot_summary,
        "merge": merge_report._asdict(),
        "history": _validate_and_summarise(history.read(), "the snapshot history"),
    }
    output.report(f"daily_run_{settings.stamp}", report)


def daily_etl_to_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the last three days and return the history with each loan's lifecycle dates.

    Runs for earlier dates include only applications originated by that date or with no origination date.
    """
    output = OutputFolder(spark, output_dir)
    applications = read_table(spark, data_dir, "applications")
    for days_ago in reversed(range(BACKFILL_DAYS)):
        run_settings = replace(
            settings, run_time=settings.run_time - timedelta(days_ago)
        )
        as_of_applications = applications
        if days_ago and "origination_date" in applications.columns:
            as_of_applications = applications.filter(
                f"(origination_date > {literal(run_settings.business_date)}) IS NOT TRUE"
            )
        run_daily_etl(
            as_of_applications,
            get_table_path(data_dir, "applications"),
            output,
            run_settings,
        )
    return read_history(output).select(
        *(
            "snapshot_date",
            "row_id",
            "loan_id",
            "batch_id",
            "default_flag",
            "status_final",
        ),
        *(
            "loan_amnt",
            "loan_int_rate",
            "high_risk_flag",
            "qc_error",
            *LIFECYCLE_CONDITIONS,
        ),
    )


def _validate_and_summarise(snapshots: DataFrame, name: str) -> dict:
    require_columns(snapshots, SNAPSHOT_REQUIRED_COLUMNS, name)
    daily_counts = (
        snapshots.groupBy("snapshot_date")
        .agg(*named(rows="count(*)", loans="count(DISTINCT loan_id)"))
        .collect()
    )
    if duplicate_count := sum(day.rows - day.loans for day in daily_counts):
        raise TableValidationError(
            f"{name} has {duplicate_count} rows that repeat a ({', '.join(HISTORY_KEY)})"
        )
    return {
        "rows": sum(day.rows for day in daily_counts),
        "dates": sorted(day.snapshot_date for day in daily_counts),
    }
