"""Build the daily portfolio snapshot from loan applications."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.numeric import flag
from creditloom.functions.sql import any_of, literal, struct_of, with_columns
from creditloom.operators.dedupe import latest_per_key, prefer_smallest
from creditloom.plans.applications.cleaning import (
    CleaningStatistics,
    compute_cleaning_statistics,
    prepare_applications,
)
from creditloom.plans.snapshots.checks import (
    DATA_VERSION,
    POINTS_SCORE_RANGE,
    row_failure_conditions,
)
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import BIGINT, SNAPSHOT_SCHEMA, layout
from creditloom.sources.tables import conform_to_schema, read_table, get_table_path

SNAPSHOT_TABLE = "daily_snapshots"

# Row-level high-risk conditions. A loan is also flagged if its score is in the bottom 30% of the batch.
HIGH_RISK_CONDITIONS = (
    "default_flag = 1",
    "debt_to_income_ratio > 0.4D",
    "loan_to_income_ratio > 0.3D",
    "loan_int_rate > 25",
)
LOW_SCORE_SHARE = 0.3

_STATUS_EXPR = """CASE
    WHEN default_flag = 1 THEN 'Default'
    WHEN loan_status RLIKE '(?i)paid|closed' THEN 'Closed'
    ELSE 'Active'
END"""
_STORED_SCHEMA = layout(
    row_id=BIGINT, **{field.name: field.dataType for field in SNAPSHOT_SCHEMA}
)


def with_loan_id(applications: DataFrame) -> DataFrame:
    """Fill each missing ``loan_id`` with a deterministic hash of the row's content."""
    content = struct_of(sorted(set(applications.columns) - {"row_id", "loan_id"}))
    existing_id = "nullif(loan_id, '')" if "loan_id" in applications.columns else "NULL"
    return with_columns(
        applications,
        loan_id=f"coalesce({existing_id}, 'L' || sha2(to_json({content}), 256))",
    )


def build_snapshot(
    applications: DataFrame,
    source_file: str,
    settings: Settings = DEFAULTS,
    statistics: CleaningStatistics | None = None,
) -> DataFrame:
    """Build a quality-checked snapshot from raw applications, with one row per loan and its source ``row_id``."""
    cleaning_stats = statistics or compute_cleaning_statistics(
        applications, settings.applications, ["risk_score"], [LOW_SCORE_SHARE]
    )
    prepared = prepare_applications(
        with_loan_id(applications), settings.applications, cleaning_stats.fills
    )
    cutoffs = cleaning_stats.at(LOW_SCORE_SHARE)
    low_score_conditions = [
        f"risk_score < {literal(cutoff)}" for cutoff in cutoffs.get("risk_score", [])
    ]
    business_date = literal(settings.business_date)
    prepared = with_columns(prepared, status_final=_STATUS_EXPR)
    projected = prepared.selectExpr(
        *(name for name in _STORED_SCHEMA.names if name in prepared.columns)
    )
    loans = latest_per_key(projected, ["loan_id"], [prefer_smallest("row_id")])
    snapshot = with_columns(
        conform_to_schema(loans, _STORED_SCHEMA),
        default_date=f"if(default_flag = 1, {business_date}, NULL)",
        outstanding_at_default="coalesce(outstanding_at_default, if(default_flag = 1, loan_amnt, NULL))",
        high_risk_flag=flag(any_of([*HIGH_RISK_CONDITIONS, *low_score_conditions])),
        snapshot_date=business_date,
        processing_timestamp=literal(settings.run_time),
        batch_id=literal(settings.batch_id),
        source_file=literal(source_file),
        data_version=literal(DATA_VERSION),
    )
    failure_conditions = row_failure_conditions(
        settings.business_date, *map(literal, POINTS_SCORE_RANGE)
    )
    return with_columns(snapshot, qc_error=flag(any_of(failure_conditions.values())))


def write_snapshot(
    output: OutputFolder,
    applications: DataFrame,
    source_file: str,
    settings: Settings,
    statistics: CleaningStatistics | None = None,
) -> DataFrame:
    """Build the snapshot, overwrite its date partition, report row counts, and return the stored rows."""
    snapshot = build_snapshot(applications, source_file, settings, statistics).drop(
        "snapshot_date"
    )
    partition = f"{SNAPSHOT_TABLE}/snapshot_date={settings.business_date}"
    stored, counts = output.store_counted(
        partition, snapshot, rows="true", qc_error_rows="qc_error = 1"
    )
    output.report(
        f"daily_snapshot_{settings.stamp}",
        {"snapshot_date": settings.business_date, **counts},
    )
    return with_columns(stored, snapshot_date=literal(settings.business_date))


def etl_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the quality-checked portfolio snapshot from the day's applications and overwrite its date partition."""
    output = OutputFolder(spark, output_dir)
    applications = read_table(spark, data_dir, "applications")
    return write_snapshot(
        output, applications, get_table_path(data_dir, "applications"), settings
    ).select(
        "row_id",
        "loan_id",
        "snapshot_date",
        "batch_id",
        "default_flag",
        "status_final",
        "default_date",
        "outstanding_at_default",
        "loan_to_income_ratio",
        "monthly_payment_estimate",
        "risk_score",
        "high_risk_flag",
        "qc_error",
    )
