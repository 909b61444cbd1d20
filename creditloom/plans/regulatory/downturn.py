"""Regulatory risk parameters: downturn LGD estimation and credit conversion factor (CCF) backtesting."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.applications import GRADES
from creditloom.features.credit_lines import (
    HAS_OBSERVED_CCF,
    IS_REVOLVING,
    deduplicate_statements,
    with_exposure,
)
from creditloom.features.derivation import derive_features
from creditloom.features.tape import IS_DEFAULT, RISK_TARGETS
from creditloom.functions.numeric import round_float_noise, ratio
from creditloom.functions.sql import literal, named, one_of
from creditloom.plans.regulatory.reports import MARGIN_OF_CONSERVATISM
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.tables import read_table

# Recovery on a defaulted loan is considered complete this many months after its last payment.
WORKOUT_MONTHS = 24
# Years with fewer defaults than this are too noisy to qualify as the worst year.
MIN_DEFAULTS_PER_YEAR = 10


def downturn_lgd(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each grade's downturn LGD as its worst annual realised loss rate plus a margin of conservatism.

    Losses are weighted by funded amount, and the result is floored at the long-run average. Defaults still in
    the workout period are excluded because their recoveries are incomplete.
    """
    is_workout_complete = f"add_months(last_pymnt_d, {WORKOUT_MONTHS}) <= {literal(settings.business_date)}"
    loan_tape = read_table(spark, data_dir, "loan_tape")
    defaulted_loans = loan_tape.filter(
        f"{IS_DEFAULT} AND {is_workout_complete} AND funded_amnt > 0 AND {one_of('grade', GRADES)}"
    )
    losses = derive_features(defaulted_loans, RISK_TARGETS).filter(
        "loss_rate IS NOT NULL"
    )
    yearly_losses = losses.groupBy("grade", *named(year="year(last_pymnt_d)")).agg(
        *named(
            defaults="count(*)",
            lost="sum(loss_rate * funded_amnt)",
            funded="sum(funded_amnt)",
        )
    )
    long_run_lgd = ratio("sum(lost)", "sum(funded)")
    worst_year = f"max(struct(lost / funded AS lgd, year)) FILTER (WHERE defaults >= {MIN_DEFAULTS_PER_YEAR})"
    lgd_by_grade = yearly_losses.groupBy("grade").agg(
        *named(defaults="sum(defaults)", long_run_lgd=long_run_lgd, worst=worst_year)
    )
    return lgd_by_grade.selectExpr(
        "* EXCEPT (worst)",
        "worst.year AS worst_year",
        "worst.lgd AS worst_year_lgd",
        f"least(greatest(worst.lgd, long_run_lgd) + {literal(MARGIN_OF_CONSERVATISM)}, 1D) AS downturn_lgd",
    )


def ccf_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare assumed and realised CCFs of defaulted credit lines by year and product."""
    credit_lines = read_table(spark, data_dir, "credit_lines").filter(
        f"{IS_REVOLVING} AND {HAS_OBSERVED_CCF}"
    )
    realised_ccf = ratio(
        "sum(ead_ratio * credit_limit - current_balance)", "sum(undrawn)"
    )
    stressed_ccf = ratio("sum(ccf_stressed * undrawn)", "sum(undrawn)")
    grouped = with_exposure(deduplicate_statements(credit_lines)).groupBy(
        *named(year="year(statement_date)"), "credit_type"
    )
    return grouped.agg(
        *named(
            statements="count(*)",
            undrawn="sum(undrawn)",
            ccf_realised=realised_ccf,
            ccf_typical=ratio("sum(ccf_typical * undrawn)", "sum(undrawn)"),
            ccf_stressed=stressed_ccf,
            exceeds_stressed=f"{round_float_noise(f'{realised_ccf} - {stressed_ccf}')} > 0",
        )
    )
