"""Associations of application variables with default and with each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from creditloom.features.applications import RISK_TARGETS
from creditloom.features.derivation import derive_features
from creditloom.operators.correlation import correlated_pairs, target_correlations
from creditloom.operators.imputation import fill_missing
from creditloom.operators.selection import category_importance
from creditloom.plans.applications.features import read_applications_with_features
from creditloom.sources.tables import get_columns_by_type, read_table

NUMERIC_FACTORS = (
    "person_age",
    "person_income",
    "person_emp_length",
    "loan_amnt",
    "loan_int_rate",
    "cb_person_cred_hist_length",
    "debt_to_income_ratio",
    "ead_amount",
    "loan_to_income_ratio",
    "lgd_estimate",
    "risk_score",
)
KEY_VARIABLES = (
    "default_flag",
    "risk_score",
    "loan_int_rate",
    "debt_to_income_ratio",
    "person_income",
    "loan_amnt",
)
CORRELATION_THRESHOLD = 0.1


def default_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric application variables by their correlation with default."""
    applications_df = read_applications_with_features(spark, data_dir).selectExpr(
        *NUMERIC_FACTORS, "default_flag"
    )
    return target_correlations(applications_df, NUMERIC_FACTORS, "default_flag")


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of key variables correlated beyond ``CORRELATION_THRESHOLD``. Missing values are imputed as 0."""
    imputed_df = fill_missing(
        read_applications_with_features(spark, data_dir),
        dict.fromkeys(KEY_VARIABLES, 0.0),
    )
    return correlated_pairs(imputed_df, KEY_VARIABLES, CORRELATION_THRESHOLD)


def categorical_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the categorical application columns by the variance of the default rate across their values."""
    applications_df = read_table(spark, data_dir, "applications")
    categorical_columns = [
        name
        for name in get_columns_by_type(applications_df, StringType)
        if name not in ("loan_id", "loan_status")
    ]
    return category_importance(
        derive_features(applications_df, RISK_TARGETS),
        categorical_columns,
        "default_flag",
    )
