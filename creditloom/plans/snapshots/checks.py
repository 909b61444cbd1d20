"""Row-level data quality checks and audit metrics for the snapshot feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.amortization import LONGEST_TERM, SHORTEST_TERM
from creditloom.functions.numeric import flag, total
from creditloom.functions.sql import (
    any_of,
    holds,
    literal,
    named,
    concat_matching_names,
    with_columns,
)
from creditloom.operators.dedupe import find_duplicate_rows
from creditloom.operators.joins import lookup_join
from creditloom.operators.reshape import ALL, union_all, with_null_row
from creditloom.session import run_in_parallel, materialize
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import SNAPSHOT_REQUIRED_COLUMNS
from creditloom.sources.tables import missing_columns, read_table

DATA_VERSION = "1.0"
BATCH_ID_PATTERN = r"\AETL_[0-9]{8}_[0-9]{6}\z"

# Offices score on one of two scales: the lender's internal points or a credit bureau score.
POINTS_SCORE_RANGE = (0, 150)
BUREAU_SCORE_RANGE = (250, 900)

_AUDIT_KEY = {"loan_id": "coalesce(loan_id, '')", "snapshot_date": "snapshot_date"}


def row_failure_conditions(
    as_of: date, min_score: str, max_score: str
) -> dict[str, str]:
    """Map each check name to the SQL condition under which a snapshot row fails it."""
    required_checks = {
        "default_flag": "default_flag IN (0, 1)",
        "loan_amnt": "loan_amnt > 0",
        "person_income": "person_income > 0",
        "loan_int_rate": "loan_int_rate BETWEEN 0 AND 60",
        "person_age": "person_age BETWEEN 18 AND 90",
        "data_version": f"data_version = {literal(DATA_VERSION)}",
        "source_file": "source_file <> ''",
        "batch_id_pattern": f"batch_id RLIKE {literal(BATCH_ID_PATTERN)}",
        "processing_timestamp_out_of_day": "date(processing_timestamp) = snapshot_date",
    }
    nullable_checks = {
        "debt_to_income_ratio": "debt_to_income_ratio BETWEEN 0 AND 100",
        "loan_to_income_ratio": "loan_to_income_ratio BETWEEN 0 AND 1.5D",
        "person_emp_length": "person_emp_length >= 0",
        "loan_term_est": f"loan_term_est BETWEEN {SHORTEST_TERM} AND {LONGEST_TERM}",
        "risk_score": f"risk_score BETWEEN {min_score} AND {max_score}",
    }
    failures = {
        **{
            name: f"NOT {holds(condition)}"
            for name, condition in required_checks.items()
        },
        **{name: f"NOT ({condition})" for name, condition in nullable_checks.items()},
        "default_date_missing": "default_flag = 1 AND default_date IS NULL",
        "default_date_should_be_null": "default_flag = 0 AND default_date IS NOT NULL",
        "snapshot_date_future": f"snapshot_date > {literal(as_of)}",
        "snapshot_date_invalid": "snapshot_date IS NULL",
    }
    return dict(sorted(failures.items()))


def check_rows(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Add ``failed_checks`` and ``qc_error``. Risk scores are validated against the range inferred for their batch."""
    keyed_snapshots = with_columns(snapshots, _batch="coalesce('#' || batch_id, '')")
    score_range = f"""CASE
        WHEN max(risk_score) <= {POINTS_SCORE_RANGE[1]} THEN {literal(POINTS_SCORE_RANGE)}
        WHEN min(risk_score) >= {BUREAU_SCORE_RANGE[0]} AND max(risk_score) <= {BUREAU_SCORE_RANGE[1]} THEN {literal(BUREAU_SCORE_RANGE)}
    END"""
    enriched = lookup_join(
        keyed_snapshots,
        materialize(keyed_snapshots.groupBy("_batch").agg(*named(_scale=score_range))),
        ["_batch"],
    )
    failures = row_failure_conditions(as_of, "_scale[0]", "_scale[1]")
    checked = with_columns(
        enriched,
        failed_checks=concat_matching_names(failures),
        qc_error=flag(any_of(failures.values())),
    )
    return checked.drop("_batch", "_scale")


def audit_deliveries(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Count rows, distinct keys, duplicates, batches and failed rows per date, for undated rows and for ``ALL``."""
    rows_by_batch = check_rows(snapshots, as_of).groupBy("snapshot_date", "batch_id")
    keys_by_date = (
        snapshots.select(*named(**_AUDIT_KEY)).distinct().groupBy("snapshot_date")
    )
    counts = union_all(
        [
            rows_by_batch.agg(*named(rows="count(*)", failed="sum(qc_error)")),
            keys_by_date.agg(*named(keys="count(*)")),
        ]
    )
    scopes = f"explode(array(coalesce(string(snapshot_date), 'undated'), '{ALL}'))"
    scoped_counts = with_null_row(
        with_columns(counts, audit_scope=scopes), audit_scope=ALL
    )
    return scoped_counts.groupBy("audit_scope").agg(
        *named(
            n_rows=total("rows"),
            n_keys=total("keys"),
            surplus_rows=f"{total('rows')} - {total('keys')}",
            n_dates="size(collect_set(snapshot_date)) + 0L",
            n_batches="count(DISTINCT batch_id)",
            qc_error_rows=total("failed"),
        )
    )


def snapshot_row_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the 18 data quality checks on the snapshot feed and list the failed checks for each row."""
    checked = check_rows(
        read_table(spark, data_dir, "snapshot_feed"), settings.business_date
    )
    return checked.selectExpr("row_id", "failed_checks", "qc_error")


def snapshot_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Audit the snapshot feed per day and overall, quarantine duplicate-key rows and report missing columns."""
    output = OutputFolder(spark, output_dir)
    feed = read_table(spark, data_dir, "snapshot_feed")
    duplicates = with_columns(
        find_duplicate_rows(feed, list(_AUDIT_KEY.values()), "row_id"),
        reason="'duplicate_key'",
    )
    audit, _ = run_in_parallel(
        spark,
        lambda: output.store(
            "snapshot_audit", audit_deliveries(feed, settings.business_date)
        ),
        lambda: output.quarantine("snapshot_duplicates", duplicates, settings.batch_id),
    )
    output.report(
        f"snapshot_audit_{settings.stamp}",
        {"missing_columns": missing_columns(feed, SNAPSHOT_REQUIRED_COLUMNS)},
    )
    return audit
