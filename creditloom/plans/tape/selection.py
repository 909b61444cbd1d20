"""Numeric feature selection on the loan tape for the default prediction model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from creditloom.features.derivation import derive_features
from creditloom.features.tape import DEFAULT_TARGET
from creditloom.operators.selection import (
    chi2_and_anova,
    mutual_information,
    flag_correlated_features,
)
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.tables import get_columns_by_type, read_table


def select_uncorrelated(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag numeric tape features for removal if they are highly correlated with an earlier feature."""
    tape = read_table(spark, data_dir, "loan_tape")
    return flag_correlated_features(
        tape, get_columns_by_type(tape, DoubleType), settings.features.max_correlation
    )


def select_mutual_information(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the top numeric origination features by mutual information with the default flag."""
    return mutual_information(*_load_candidate_features(spark, data_dir, settings))


def select_chi2_anova(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the top numeric origination features by chi-squared and ANOVA scores."""
    return chi2_and_anova(*_load_candidate_features(spark, data_dir, settings))


def _load_candidate_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, tuple[str, ...], str, int]:
    labelled = derive_features(read_table(spark, data_dir, "loan_tape"), DEFAULT_TARGET)
    feature_settings = settings.features
    return (
        labelled.selectExpr("default_flag", *feature_settings.numbers),
        feature_settings.numbers,
        "default_flag",
        feature_settings.top_k,
    )
