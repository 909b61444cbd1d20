"""Per-application risk and affordability features, derived from raw values without imputation."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.applications import ALL_STAGES, BANDS
from creditloom.features.derivation import derive_features
from creditloom.sources.tables import read_table


def read_applications_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the applications and add all targets and features. Spark prunes any columns a query does not use."""
    return derive_features(read_table(spark, data_dir, "applications"), *ALL_STAGES)


def application_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's risk score and its age, income, risk, debt and employment bands."""
    return read_applications_with_features(spark, data_dir).selectExpr(
        "row_id", "risk_score", *BANDS
    )


def loan_installments_and_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's monthly installments and the loan term implied by its declared payment."""
    return read_applications_with_features(spark, data_dir).selectExpr(
        "row_id",
        "interest_monthly_rate",
        "installment_36m",
        "installment_60m",
        "monthly_payment_estimate",
        "loan_to_income_ratio",
        "loan_term_est",
    )
