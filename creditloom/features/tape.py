"""Observed outcomes and derived features for loans on the servicing tape."""

from datetime import date

from creditloom.features.derivation import Features, feature
from creditloom.functions.dates import complete_months, date_key
from creditloom.functions.numeric import clip, flag, ratio
from creditloom.functions.sql import literal, map_lookup, one_of

# Maps the servicer's raw loan statuses to standard statuses.
STANDARD_STATUS = {
    "Fully Paid": "Paid",
    "Current": "Current",
    "In Grace Period": "Current",
    "Issued": "Current",
    "Charged Off": "Default",
    "Default": "Default",
    "Late (16-30 days)": "Late",
    "Late (31-120 days)": "Late",
}
OTHER_STATUS = "Other"
HIGH_RISK_GRADES = ("E", "F", "G")


def has_status(*statuses: str) -> str:
    """Check whether ``loan_status`` maps to one of the given standard ``statuses``."""
    return one_of(
        "loan_status",
        [
            raw_status
            for raw_status, status in STANDARD_STATUS.items()
            if status in statuses
        ],
    )


IS_DEFAULT = has_status("Default")
IS_OPEN = has_status("Current", "Late")

_LOSS_INPUTS = ("funded_amnt", "total_rec_prncp", "recoveries")
_LOSS = "round(funded_amnt - total_rec_prncp - recoveries, 2)"

DEFAULT_TARGET = {"default_flag": feature(flag(IS_DEFAULT), "loan_status")}
RISK_TARGETS = {
    "loan_status_clean": feature(
        map_lookup("loan_status", STANDARD_STATUS, OTHER_STATUS), "loan_status"
    ),
    **DEFAULT_TARGET,
    "loss_amount": feature(_LOSS, *_LOSS_INPUTS),
    "loss_rate": feature(
        f"if({IS_DEFAULT}, {clip(ratio(_LOSS, 'funded_amnt'), 0.0, 1.0)}, NULL)",
        "loan_status",
        *_LOSS_INPUTS,
    ),
    "ead_amount": feature("out_prncp", "out_prncp"),
    "ead_ratio": feature(ratio("out_prncp", "funded_amnt"), "out_prncp", "funded_amnt"),
}


def origination_features(as_of: date) -> Features:
    """Return the features known at origination, with credit history length measured up to ``as_of``."""
    return {
        "dti_installment": feature(
            ratio("12 * installment", "annual_inc"), "installment", "annual_inc"
        ),
        "loan_to_income": feature(
            ratio("loan_amnt", "annual_inc"), "loan_amnt", "annual_inc"
        ),
        "fico_avg": feature(
            "(fico_range_low + fico_range_high) / 2",
            "fico_range_low",
            "fico_range_high",
        ),
        "credit_utilization_amount": feature("revol_bal", "revol_bal", "revol_util"),
        "credit_history_length": feature(
            f"datediff({literal(as_of)}, earliest_cr_line) / 365.25D",
            "earliest_cr_line",
        ),
        "high_risk_grade": feature(flag(one_of("grade", HIGH_RISK_GRADES)), "grade"),
    }


REPAYMENT = {
    "payment_ratio": feature(
        ratio("total_pymnt", "funded_amnt"), "total_pymnt", "funded_amnt"
    )
}


def _ratio_if_positive(numerator: str, denominator: str) -> str:
    return f"if({denominator} > 0, {ratio(numerator, denominator)}, NULL)"


RECOVERY = {
    "recovery_rate": feature(
        _ratio_if_positive("recoveries", "funded_amnt"), "recoveries", "funded_amnt"
    ),
    "principal_recovery_rate": feature(
        _ratio_if_positive("total_rec_prncp", "funded_amnt"),
        "total_rec_prncp",
        "funded_amnt",
    ),
    "payment_efficiency": feature(
        _ratio_if_positive("total_pymnt", "installment * term"),
        "total_pymnt",
        "installment",
        "term",
    ),
    "interest_recovery_rate": feature(
        _ratio_if_positive("total_rec_int", "installment * term - funded_amnt"),
        "total_rec_int",
        "installment",
        "term",
        "funded_amnt",
    ),
    "vintage_effect": feature("year(issue_d)", "issue_d"),
    "time_to_default": feature(
        f"if(last_pymnt_d >= issue_d, {complete_months(date_key('issue_d'), date_key('last_pymnt_d'))}, NULL)",
        "issue_d",
        "last_pymnt_d",
    ),
}
