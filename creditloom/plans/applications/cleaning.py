"""The application cleaning job and its run summary."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from creditloom.features.applications import ALL_STAGES, CORE_COLUMNS, RISK_TARGETS
from creditloom.features.derivation import derive_features
from creditloom.functions.bands import UNKNOWN
from creditloom.functions.sql import named, with_columns
from creditloom.operators.imputation import (
    FillValues,
    NullCounts,
    count_nulls,
    fill_missing,
    has_missing,
    compute_fill_values,
)
from creditloom.operators.outliers import QUARTILES, flag_iqr_outliers
from creditloom.operators.profiling import herfindahl_index
from creditloom.operators.quantiles import exact_quantiles
from creditloom.session import run_in_parallel
from creditloom.settings import DEFAULTS, CleaningSettings, Settings
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import APPLICATION_FILE_SCHEMA
from creditloom.sources.tables import read_table, require_columns, get_table_path

CLEAN_TABLE = "clean_applications/latest"
CLEAN_VERSIONS = "clean_applications/versions"

OUTLIER_COLUMNS = (
    *(
        field.name
        for field in APPLICATION_FILE_SCHEMA
        if isinstance(field.dataType, NumericType)
    ),
    "lgd_estimate",
    "risk_score",
)

# A default rate outside this range is more likely to reflect a corrupt status column than a real portfolio.
PLAUSIBLE_DEFAULT_RATE = (0.05, 0.5)
_SUMMARY_COLUMNS = {
    "age": "person_age",
    "income": "person_income",
    "amount": "loan_amnt",
    "rate": "loan_int_rate",
    "risk_score": "risk_score",
}
_DISTINCT_COUNT_COLUMNS = {
    "home_ownerships": "person_home_ownership",
    "intents": "loan_intent",
    "grades": "loan_grade",
}


class CleaningStatistics(NamedTuple):
    """Fill values from the raw applications, and quantiles of the prepared data keyed by column and probability."""

    fills: FillValues
    quantiles: dict[str, dict[float, float]]

    def at(self, *shares: float) -> dict[str, list[float]]:
        """Return the requested quantiles for each non-empty column."""
        return {
            name: [column_quantiles[share] for share in shares]
            for name, column_quantiles in self.quantiles.items()
        }


def compute_cleaning_statistics(
    raw_df: DataFrame,
    cleaning_settings: CleaningSettings,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    shares: Sequence[float] = QUARTILES,
) -> CleaningStatistics:
    """Compute fill values and the quantiles of ``columns`` once, for reuse by all steps on the same applications."""
    fill_values = _compute_core_fill_values(raw_df, cleaning_settings)
    quantiles = exact_quantiles(
        prepare_applications(raw_df, cleaning_settings, fill_values), columns, shares
    )
    return CleaningStatistics(
        fill_values,
        {name: dict(zip(shares, values)) for name, values in quantiles.items()},
    )


def prepare_applications(
    raw_df: DataFrame,
    cleaning_settings: CleaningSettings = DEFAULTS.applications,
    fill_values: FillValues | None = None,
) -> DataFrame:
    """Add risk targets, impute the core columns and derive all features, without dropping rows.

    Targets are derived before imputation, so an imputed status or grade never creates a default or adds to the
    risk score. ``fill_values`` are computed from ``raw_df`` if not provided.
    """
    if fill_values is None:
        fill_values = _compute_core_fill_values(raw_df, cleaning_settings)
    scored_df = with_columns(
        derive_features(raw_df, RISK_TARGETS), had_missing=has_missing(CORE_COLUMNS)
    )
    return derive_features(fill_missing(scored_df, fill_values), *ALL_STAGES)


def etl_clean_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean the raw applications and publish them as the latest table and as a timestamped version.

    Rows with missing values or outliers are flagged and retained, and are also copied to the quarantine folder
    for the source data owners. Sparse optional columns are dropped.
    """
    clean_df = clean_applications(
        OutputFolder(spark, output_dir),
        read_table(spark, data_dir, "applications"),
        settings,
    )
    return clean_df.selectExpr(
        "row_id", *CORE_COLUMNS, *RISK_TARGETS, "had_missing", "is_outlier"
    )


def clean_applications(
    output: OutputFolder,
    raw_df: DataFrame,
    settings: Settings,
    precomputed_stats: CleaningStatistics | None = None,
) -> DataFrame:
    """Publish and return the clean table. It is computed once, then read back for the versioned copy and outliers."""
    spark = output.spark
    cleaning_settings = settings.applications
    stats, null_counts = run_in_parallel(
        spark,
        lambda: precomputed_stats
        or compute_cleaning_statistics(raw_df, cleaning_settings),
        lambda: count_nulls(raw_df, raw_df.columns),
    )
    prepared_df = prepare_applications(raw_df, cleaning_settings, stats.fills)
    flagged_df = flag_iqr_outliers(
        prepared_df,
        OUTLIER_COLUMNS,
        cleaning_settings.outlier_factor,
        quartiles=stats.at(*QUARTILES),
    )
    clean_df = flagged_df.drop(
        "n_extreme", *_get_droppable_columns(null_counts, cleaning_settings)
    )
    incomplete_df = with_columns(
        raw_df.filter(has_missing(CORE_COLUMNS)), reason="'missing_values'"
    )
    published_df, _ = run_in_parallel(
        spark,
        lambda: output.store(CLEAN_TABLE, clean_df),
        lambda: output.quarantine("raw_applications", incomplete_df, settings.batch_id),
    )
    outliers_df = with_columns(published_df.filter("is_outlier"), reason="'outlier'")
    run_in_parallel(
        spark,
        lambda: output.write(f"{CLEAN_VERSIONS}/{settings.stamp}", published_df),
        lambda: output.quarantine("clean_applications", outliers_df, settings.batch_id),
    )
    return published_df


def etl_run_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarise a cleaning run in one row: counts, missing values, duplicates, default rate and key distributions."""
    output = OutputFolder(spark, output_dir)
    cleaning_settings = settings.applications
    raw_df = read_table(spark, data_dir, "applications")
    prepared_df, null_counts, distinct_row_count, cardinalities = run_in_parallel(
        spark,
        lambda: prepare_applications(raw_df, cleaning_settings),
        lambda: count_nulls(raw_df, raw_df.columns),
        lambda: raw_df.drop("row_id").distinct().count(),
        lambda: dict(
            herfindahl_index(raw_df, list(_DISTINCT_COUNT_COLUMNS.values()))
            .select("column_name", "n_categories")
            .collect()
        ),
    )
    min_rate, max_rate = PLAUSIBLE_DEFAULT_RATE
    metric_exprs = {
        "total_rows": "count(*)",
        "duplicate_rows": f"count(*) - {distinct_row_count}",
        "missing_values": f"{sum(null_counts.nulls[name] for name in CORE_COLUMNS)}L",
        "sparse_columns": f"{len(null_counts.sparse(cleaning_settings.sparse_share))}L",
        "default_rate": "avg(default_flag)",
        "default_rate_warning": f"avg(default_flag) < {min_rate}D OR avg(default_flag) > {max_rate}D",
    }
    for name, column in _SUMMARY_COLUMNS.items():
        metric_exprs |= {
            f"mean_{name}": f"avg({column})",
            f"std_{name}": f"stddev_pop({column})",
        }
    metric_exprs |= {
        name: f"{cardinalities[column]}L"
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    summary_df = output.store("etl_summary", prepared_df.agg(*named(**metric_exprs)))

    metrics = summary_df.first().asDict()
    published_columns = {*prepared_df.columns, "is_outlier", "extreme_columns"} - set(
        _get_droppable_columns(null_counts, cleaning_settings)
    )
    output.report(
        f"etl_summary_{settings.stamp}",
        {
            "run_time": settings.run_time,
            "locations": {
                "source": get_table_path(data_dir, "applications"),
                "output": output.path(CLEAN_TABLE),
            },
            "input": {"rows": null_counts.rows, "columns": len(raw_df.columns)},
            "output": {
                "rows": metrics["total_rows"],
                "columns": len(published_columns),
            },
            "row_retention": (
                metrics["total_rows"] / null_counts.rows if null_counts.rows else None
            ),
            "validation": metrics,
        },
    )
    return summary_df


def _compute_core_fill_values(
    raw_df: DataFrame, cleaning_settings: CleaningSettings
) -> FillValues:
    require_columns(raw_df, CORE_COLUMNS, "applications")
    return compute_fill_values(
        raw_df,
        CORE_COLUMNS,
        cleaning_settings.number_fill,
        cleaning_settings.text_fill,
        UNKNOWN,
    )


def _get_droppable_columns(
    null_counts: NullCounts, cleaning_settings: CleaningSettings
) -> list[str]:
    return [
        name
        for name in null_counts.sparse(cleaning_settings.sparse_share)
        if name not in CORE_COLUMNS
    ]
