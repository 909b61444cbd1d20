"""Risk targets, bands and affordability features for loan applications."""

from collections.abc import Mapping

from creditloom.features.derivation import feature
from creditloom.functions import bands
from creditloom.functions.amortization import (
    implied_term,
    installment,
    interest_only_payment,
    monthly_rate,
)
from creditloom.functions.numeric import flag, ratio
from creditloom.functions.sql import literal, map_lookup
from creditloom.sources.schemas import APPLICATION_FILE_SCHEMA

CORE_COLUMNS = tuple(APPLICATION_FILE_SCHEMA.names)

# Credit grades from best to worst, with their rank, score points and assumed loss given default (LGD).
GRADES = ("A", "B", "C", "D", "E", "F", "G")
GRADE_RANK = {"A": 7, "B": 6, "C": 5, "D": 4, "E": 3, "F": 2, "G": 1}
GRADE_POINTS = {"A": 70, "B": 60, "C": 50, "D": 40, "E": 30, "F": 20, "G": 10}
GRADE_LGD = {"A": 0.1, "B": 0.2, "C": 0.3, "D": 0.4, "E": 0.5, "F": 0.6, "G": 0.7}
UNKNOWN_GRADE_LGD = 0.4

# Score points for a prior default and for the interest rate. Rate points reach their cap at MAX_INTEREST_RATE percent.
PRIOR_DEFAULT_POINTS = 30
RATE_POINTS = 40
MAX_INTEREST_RATE = 23.22


def risk_score(grade_points: Mapping[str, int] = GRADE_POINTS) -> str:
    """Return a risk score of up to 140 from prior default, grade and interest rate. Null inputs contribute 0.

    The default points are highest for grade A, even though the risk bands treat a high score as high risk. Existing
    reports are calibrated to this; pass custom ``grade_points`` for a score that increases monotonically with risk.
    """
    prior_default_score = (
        f"if(cb_person_default_on_file = 'Y', {PRIOR_DEFAULT_POINTS}, 0)"
    )
    rate_score = f"least(coalesce(loan_int_rate, 0D) / {literal(MAX_INTEREST_RATE)} * {RATE_POINTS}, {RATE_POINTS}D)"
    return f"({prior_default_score} + {map_lookup('loan_grade', grade_points, 0)} + {rate_score})"


RISK_TARGETS = {
    "default_flag": feature(flag("loan_status = 'Default'"), "loan_status"),
    "lgd_estimate": feature(
        map_lookup("loan_grade", GRADE_LGD, UNKNOWN_GRADE_LGD), "loan_grade"
    ),
    "risk_score": feature(
        risk_score(), "cb_person_default_on_file", "loan_grade", "loan_int_rate"
    ),
}

RATIOS = {
    "ead_amount": feature("loan_amnt", "loan_amnt"),
    "debt_to_income_ratio": feature("loan_percent_income", "loan_percent_income"),
    "loan_to_income_ratio": feature(
        ratio("loan_amnt", "person_income"), "loan_amnt", "person_income"
    ),
    "interest_monthly_rate": feature(monthly_rate("loan_int_rate"), "loan_int_rate"),
}

BANDS = {
    "grade_numeric": feature(map_lookup("loan_grade", GRADE_RANK), "loan_grade"),
    "risk_bucket": feature(bands.RISK_BUCKET.of("risk_score"), "risk_score"),
    "risk_segment": feature(bands.RISK_SEGMENT.of("risk_score"), "risk_score"),
    "age_group": feature(bands.AGE_GROUP.of("person_age"), "person_age"),
    "income_bracket": feature(
        bands.INCOME_BRACKET.of("person_income"), "person_income"
    ),
    "dti_bucket": feature(
        bands.DEBT_BUCKET.of("debt_to_income_ratio"), "debt_to_income_ratio"
    ),
    "emp_length_bucket": feature(
        bands.EMPLOYMENT_BUCKET.of("person_emp_length"), "person_emp_length"
    ),
    "employment_category": feature(
        bands.EMPLOYMENT_CATEGORY.of("person_emp_length"), "person_emp_length"
    ),
}

_LOAN_INPUTS = ("loan_amnt", "interest_monthly_rate")
AFFORDABILITY = {
    "installment_36m": feature(installment(*_LOAN_INPUTS, months=36), *_LOAN_INPUTS),
    "installment_60m": feature(installment(*_LOAN_INPUTS, months=60), *_LOAN_INPUTS),
    "monthly_payment_estimate": feature(
        interest_only_payment(*_LOAN_INPUTS), *_LOAN_INPUTS
    ),
    "loan_term_est": feature(
        implied_term(*_LOAN_INPUTS, "monthly_payment"), *_LOAN_INPUTS, "monthly_payment"
    ),
}

ALL_STAGES = (RISK_TARGETS | RATIOS, BANDS | AFFORDABILITY)
