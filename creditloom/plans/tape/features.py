"""Derive loan-level targets and features from the raw servicing tape."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.derivation import get_derivable_features, derive_features
from creditloom.features.tape import (
    IS_DEFAULT,
    OTHER_STATUS,
    RECOVERY,
    REPAYMENT,
    RISK_TARGETS,
    origination_features,
)
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.output import OutputFolder
from creditloom.sources.tables import read_table


def tape_risk_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise each loan's status and derive its observed default, loss and exposure.

    Unmapped statuses are treated as non-default, so they are written out with their counts for review.
    """
    targets = derive_features(read_table(spark, data_dir, "loan_tape"), RISK_TARGETS)
    unmapped = (
        targets.filter(f"loan_status_clean = '{OTHER_STATUS}'")
        .groupBy("loan_status")
        .count()
    )
    OutputFolder(spark, output_dir).write("unmapped_statuses", unmapped)
    return targets.selectExpr("row_id", *RISK_TARGETS)


def tape_derived_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive the debt burden, credit history, bureau score and repayment features whose input columns are available."""
    tape = read_table(spark, data_dir, "loan_tape")
    known_at_origination = origination_features(settings.business_date)
    debt_burden_features = {
        name: known_at_origination[name]
        for name in ("dti_installment", "loan_to_income")
    }
    features = debt_burden_features | REPAYMENT | known_at_origination
    return derive_features(tape, features).selectExpr(
        "row_id", *get_derivable_features(features, tape.columns)
    )


def lgd_recovery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive recovery and loan age features of defaulted loans for loss given default (LGD) analysis."""
    defaulted_loans = read_table(spark, data_dir, "loan_tape").filter(IS_DEFAULT)
    return derive_features(defaulted_loans, RECOVERY).selectExpr("row_id", *RECOVERY)
