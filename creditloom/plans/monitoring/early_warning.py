"""Early warning indicators: month-over-month metric alerts, feature drift and score drift."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.credit_lines import HAS_OBSERVED_CCF, deduplicate_statements
from creditloom.functions.dates import month_index, month_label
from creditloom.functions.numeric import round_float_noise, ratio
from creditloom.functions.sql import holds, literal, map_lookup, named, with_columns
from creditloom.models.targets import TARGETS
from creditloom.operators.evaluation import population_stability
from creditloom.plans.monitoring.validation import IS_LABELLED
from creditloom.settings import DEFAULTS, PeriodSettings, Settings
from creditloom.sources.schemas import TAPE_NUMERIC_COLUMNS
from creditloom.sources.tables import read_table, read_tables

# A relative month-over-month change beyond these thresholds triggers an alert.
INCREASE_THRESHOLDS = {
    "default_rate": 0.10,
    "average_utilization": 0.10,
    "average_lgd": 0.05,
    "ccf": 0.05,
}
DECREASE_THRESHOLDS = {"recovery_rate": -0.10, "ccf": -0.05}


def monthly_metrics(df: DataFrame, date_col: str, **metrics: str) -> DataFrame:
    """Aggregate to one row per ``month`` and ``metric``, dropping rows with a null ``metric_value``."""
    monthly = (
        df.filter(f"{date_col} IS NOT NULL")
        .groupBy(*named(month=month_index(date_col)))
        .agg(*named(**metrics))
    )
    return monthly.unpivot("month", list(metrics), "metric", "metric_value").filter(
        "metric_value IS NOT NULL"
    )


def change_alerts(
    series: DataFrame,
    increase_thresholds: dict[str, float],
    decrease_thresholds: dict[str, float],
) -> DataFrame:
    """Add the relative change from the previous calendar month and an ``alert`` flag to ``monthly_metrics`` rows."""
    prev_month_window = "OVER (PARTITION BY metric ORDER BY month RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    with_previous = with_columns(
        series, previous_value=f"max(metric_value) {prev_month_window}"
    )
    relative_change = ratio("metric_value - previous_value", "abs(previous_value)")
    above_threshold = f"{round_float_noise(relative_change)} > {map_lookup('metric', increase_thresholds)}"
    below_threshold = f"{round_float_noise(relative_change)} < {map_lookup('metric', decrease_thresholds)}"
    return with_previous.selectExpr(
        "metric",
        f"{month_label('month')} AS cut_month",
        "metric_value",
        "previous_value",
        f"{relative_change} AS relative_change",
        f"{holds(f'{above_threshold} OR {below_threshold}')} AS alert",
    )


def monitoring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly alerts on default rate, LGD, recovery, utilisation and realised credit conversion factor."""
    scored, credit_lines = read_tables(spark, data_dir, "scored_loans", "credit_lines")
    loan_metrics = monthly_metrics(
        scored,
        "fecha_corte",
        default_rate=f"avg(if({IS_LABELLED}, default_flag, NULL))",
        average_lgd="avg(loss_rate)",
        recovery_rate="1 - avg(loss_rate)",
    )
    ccf_filter = f"FILTER (WHERE {HAS_OBSERVED_CCF})"
    statement_metrics = monthly_metrics(
        deduplicate_statements(credit_lines),
        "statement_date",
        average_utilization="avg(utilization_rate)",
        ccf=ratio(
            f"sum(ead_ratio * credit_limit - current_balance) {ccf_filter}",
            f"sum(credit_limit - current_balance) {ccf_filter}",
        ),
    )
    return change_alerts(
        loan_metrics.union(statement_metrics), INCREASE_THRESHOLDS, DECREASE_THRESHOLDS
    )


def feature_drift_psi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the PSI of each numeric origination feature between the base year and loans issued since."""
    periods = _split_base_and_current(
        read_table(spark, data_dir, "loan_tape"), "issue_d", settings.periods
    )
    return population_stability(*periods, TAPE_NUMERIC_COLUMNS)


def score_drift_psi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the PSI of the PD, LGD and EAD scores between the base year and later snapshots."""
    periods = _split_base_and_current(
        read_table(spark, data_dir, "scored_loans"), "fecha_corte", settings.periods
    )
    return population_stability(*periods, [target.score for target in TARGETS])


def _split_base_and_current(
    df: DataFrame, date_col: str, periods: PeriodSettings
) -> tuple[DataFrame, DataFrame]:
    start = literal(periods.drift_base_start)
    cutoff = literal(periods.scoring_start)
    return df.filter(f"{date_col} >= {start} AND {date_col} < {cutoff}"), df.filter(
        f"{date_col} >= {cutoff}"
    )
