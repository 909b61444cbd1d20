"""Standalone preprocessing jobs for the loan tape: imputation, outlier detection, encoding and splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType

from creditloom.features.derivation import derive_features
from creditloom.features.tape import DEFAULT_TARGET
from creditloom.functions.sql import named, quote, with_columns
from creditloom.operators.encoding import LabelEncoder, label_codes
from creditloom.operators.imputation import (
    count_nulls,
    fill_missing,
    compute_fill_values,
    means,
)
from creditloom.operators.outliers import flag_iqr_outliers, flag_zscore_outliers
from creditloom.operators.reshape import value_at_position
from creditloom.operators.scaling import learn_scales
from creditloom.operators.splitting import TRAIN, split_rows
from creditloom.session import run_in_parallel
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import TAPE_CATEGORICAL_COLUMNS, TAPE_NUMERIC_COLUMNS
from creditloom.sources.tables import get_columns_by_type, read_table

KEY_NUMERIC_COLUMNS = (
    "loan_amnt",
    "int_rate",
    "annual_inc",
    "dti",
    "revol_util",
    "policy_code",
)


def tape_missing_value_treatment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Drop sparse columns, impute the rest, write the tape, and return a per-column treatment summary.

    Imputation strategies come from ``settings``. The summary reports median, mean and mode regardless of strategy.
    """
    output = OutputFolder(spark, output_dir)
    tape_settings = settings.tape
    tape = read_table(spark, data_dir, "loan_tape")
    columns = get_columns_by_type(tape, DoubleType, StringType)
    numeric_columns = get_columns_by_type(tape, DoubleType)
    null_counts, medians_and_modes, column_means = run_in_parallel(
        spark,
        lambda: count_nulls(tape, columns),
        lambda: compute_fill_values(tape, columns),
        lambda: means(tape, numeric_columns),
    )
    strategies = (tape_settings.number_fill, tape_settings.text_fill)
    fill_values = (
        medians_and_modes
        if strategies == ("median", "mode")
        else compute_fill_values(tape, columns, *strategies)
    )
    sparse_columns = null_counts.sparse(tape_settings.sparse_share)
    stored = output.store(
        "tape_filled", fill_missing(tape, fill_values).drop(*sparse_columns)
    )

    def build_fill_expr(values: dict, value_type: type) -> str:
        applicable_values = {
            name: value
            for name, value in values.items()
            if name not in sparse_columns and isinstance(value, value_type)
        }
        return value_at_position([applicable_values.get(name) for name in columns])

    nulls_after = (
        "bigint(NULL)" if name in sparse_columns else f"count_if({quote(name)} IS NULL)"
        for name in columns
    )
    treatments = [
        (
            "dropped"
            if name in sparse_columns
            else "filled" if null_counts.nulls[name] else "complete"
        )
        for name in columns
    ]
    return stored.selectExpr(
        f"posexplode(array({', '.join(nulls_after)})) AS (position, nulls_after)"
    ).select(
        *named(
            column_name=value_at_position(columns),
            n_null=f"bigint({value_at_position([null_counts.nulls[name] for name in columns])})",
            treatment=value_at_position(treatments),
            median_fill=f"double({build_fill_expr(medians_and_modes, float)})",
            mean_fill=f"double({build_fill_expr(column_means, float)})",
            mode_fill=f"string({build_fill_expr(medians_and_modes, str)})",
            nulls_after="nulls_after",
        )
    )


def tape_outliers_iqr(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the tape into inliers and outliers using IQR bounds on every numeric column."""
    tape = read_table(spark, data_dir, "loan_tape")
    flagged = flag_iqr_outliers(
        tape,
        get_columns_by_type(tape, DoubleType),
        settings.tape.outlier_factor,
        skip_zero_iqr=False,
    )
    stored = _write_partitioned_by_verdict(
        OutputFolder(spark, output_dir), "tape_iqr", flagged
    )
    return stored.selectExpr("row_id", "n_extreme", "extreme_columns", "is_outlier")


def tape_outliers_zscore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the tape into inliers and outliers using z-scores on every numeric column."""
    tape = read_table(spark, data_dir, "loan_tape")
    flagged = flag_zscore_outliers(
        tape, get_columns_by_type(tape, DoubleType), settings.tape.outlier_factor
    )
    stored = _write_partitioned_by_verdict(
        OutputFolder(spark, output_dir), "tape_zscore", flagged
    )
    return stored.selectExpr("row_id", "n_extreme", "max_z", "is_outlier")


def tape_label_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save label codes for the categorical columns, write the encoded tape, and return the codes."""
    output = OutputFolder(spark, output_dir)
    tape = read_table(spark, data_dir, "loan_tape")
    codes = output.store(
        "tape_label_codes", label_codes(tape, TAPE_CATEGORICAL_COLUMNS)
    )
    output.write(
        "tape_encoded", LabelEncoder(codes, TAPE_CATEGORICAL_COLUMNS).encode(tape)
    )
    return codes


def stratified_split_and_scale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Create a stratified 70/15/15 split and standardise numeric columns using training set statistics only."""
    output = OutputFolder(spark, output_dir)
    tape = derive_features(read_table(spark, data_dir, "loan_tape"), DEFAULT_TARGET)
    split_tape = split_rows(
        tape,
        "row_id",
        settings.seed,
        stratum="default_flag",
        shares=settings.split.shares,
    )
    scales = learn_scales(
        split_tape.filter(f"data_split = '{TRAIN}'"), TAPE_NUMERIC_COLUMNS
    )
    output.report(
        "tape_scales", {name: scale._asdict() for name, scale in scales.items()}
    )
    passthrough_columns = ("row_id", "default_flag", "data_split")
    scaled = split_tape.selectExpr(
        *passthrough_columns,
        *(f"{scale.standardize(name)} AS {name}_z" for name, scale in scales.items()),
    )
    stored = output.store_split("tape_splits", scaled, "data_split")
    return stored.selectExpr(
        *passthrough_columns, *(f"{name}_z" for name in KEY_NUMERIC_COLUMNS)
    )


def _write_partitioned_by_verdict(
    output: OutputFolder, name: str, flagged: DataFrame
) -> DataFrame:
    """Write the ``verdict=kept`` and ``verdict=outlier`` partitions in a single pass."""
    return output.store_split(
        name,
        with_columns(flagged, verdict="if(is_outlier, 'outlier', 'kept')"),
        "verdict",
    )
