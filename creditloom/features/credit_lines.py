"""Behavioral and exposure features for revolving credit lines, derived from monthly statements."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.functions.dates import month_index
from creditloom.functions.numeric import flag, ratio
from creditloom.functions.sql import map_lookup, one_of, with_columns

STATEMENT_KEY = ("account_id", "statement_date")
IS_REVOLVING = one_of("credit_line_type", ("revolving", "loc"))
# A credit conversion factor (CCF) is observed when a default follows a statement with part of its limit undrawn.
HAS_OBSERVED_CCF = "ead_ratio IS NOT NULL AND credit_limit > current_balance"
POSTED_TRANSACTIONS = "filter(transactions, entry -> entry.posted_on IS NOT NULL AND entry.amount IS NOT NULL)"

TREND_MONTHS = (3, 6, 12)
BEHAVIOR_FEATURES = (
    *(f"utilization_trend_{months}m" for months in TREND_MONTHS),
    "balance_volatility",
    "limit_utilization_ratio",
    "credit_limit_changes",
    "transaction_frequency",
    "average_transaction_size",
    "days_since_last_transaction",
)

UTILIZATION_SEGMENT = """CASE
    WHEN utilization_rate IS NULL THEN 'unknown'
    WHEN utilization_rate > 0.8D THEN 'high_utilizers'
    WHEN utilization_rate < 0.2D THEN 'low_utilizers'
    ELSE 'moderate_utilizers'
END"""
AGE_SEGMENT = """CASE
    WHEN months_since_origination IS NULL THEN 'unknown'
    WHEN months_since_origination < 12 THEN 'new_accounts'
    WHEN months_since_origination > 24 THEN 'seasoned_accounts'
    ELSE 'other'
END"""

# The window sort key is month_index * 64 + day. From any day of the month, a range frame of +/-31 around a
# whole-month offset then covers the entire target month and excludes the adjacent months.
_MONTH, _REACH = 64, 31


@dataclass(frozen=True)
class ConversionFactors:
    """CCFs (the share of the undrawn limit drawn before default) by product, with floors by exposure class."""

    typical: Mapping[str, float]
    stressed: Mapping[str, float]
    floors: Mapping[str, float]


STANDARD_FACTORS = ConversionFactors(
    typical={"credit_card": 0.75, "line_of_credit": 0.50, "home_equity_line": 0.60},
    stressed={"credit_card": 0.85, "line_of_credit": 0.70, "home_equity_line": 0.80},
    floors={
        "retail_revolving": 0.20,
        "corporate_commitments": 0.10,
        "retail_commitments": 0.05,
    },
)


def deduplicate_statements(statements_df: DataFrame) -> DataFrame:
    """Keep one row per account and statement date. Duplicate statements are assumed to be identical."""
    return statements_df.dropDuplicates(list(STATEMENT_KEY))


def with_behavior_features(statements_df: DataFrame) -> DataFrame:
    """Deduplicate statements and add ``BEHAVIOR_FEATURES``, computed per account as of each statement date.

    Transaction arrays are aggregated before the shuffle and duplicates are dropped before windowing, so each
    account's partition holds at most one narrow row per day. All window features share a single sort.
    """
    posted_df = with_columns(statements_df, _posted=POSTED_TRANSACTIONS).drop(
        "transactions"
    )
    summary_df = with_columns(
        posted_df,
        transaction_frequency="bigint(coalesce(array_size(_posted), 0))",
        average_transaction_size=ratio(
            "aggregate(_posted, 0D, (size, entry) -> size + abs(entry.amount))",
            "array_size(_posted)",
        ),
        _last_posted="array_max(_posted.posted_on)",
    ).drop("_posted")
    deduped_df = with_columns(
        deduplicate_statements(summary_df),
        _point=f"{month_index('statement_date')} * {_MONTH} + day(statement_date)",
    )

    window_spec = "PARTITION BY account_id ORDER BY _point"
    cumulative_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    trailing_year_window = (
        f"OVER ({window_spec} RANGE {11 * _MONTH + _REACH} PRECEDING)"
    )

    def build_trend_expr(months: int) -> str:
        month_frame = f"RANGE BETWEEN {months * _MONTH + _REACH} PRECEDING AND {months * _MONTH - _REACH} PRECEDING"
        return f"utilization_rate - last(utilization_rate) OVER ({window_spec} {month_frame})"

    flagged_df = with_columns(
        deduped_df,
        _changed=flag(f"credit_limit <> lag(credit_limit) OVER ({window_spec})"),
    )
    return with_columns(
        flagged_df,
        **{
            f"utilization_trend_{months}m": build_trend_expr(months)
            for months in TREND_MONTHS
        },
        balance_volatility=f"stddev_samp(current_balance) {trailing_year_window}",
        limit_utilization_ratio=ratio(
            "current_balance", f"max(credit_limit) {cumulative_window}"
        ),
        credit_limit_changes=f"sum(_changed) {cumulative_window}",
        days_since_last_transaction=f"datediff(statement_date, max(_last_posted) {cumulative_window})",
    ).drop("_point", "_changed", "_last_posted")


def with_exposure(
    statements_df: DataFrame, factors: ConversionFactors = STANDARD_FACTORS
) -> DataFrame:
    """Add the undrawn limit, plus the typical and stressed CCF and exposure at default (EAD)."""
    ccf_floor = map_lookup("exposure_class", factors.floors, 0.0)
    ccf_df = with_columns(
        statements_df,
        undrawn="if(credit_limit < current_balance, 0D, credit_limit - current_balance)",
        ccf_typical=f"greatest({map_lookup('credit_type', factors.typical, 0.0)}, {ccf_floor})",
        ccf_stressed=f"greatest({map_lookup('credit_type', factors.stressed, 0.0)}, {ccf_floor})",
    )
    return with_columns(
        ccf_df,
        ead_typical="current_balance + ccf_typical * undrawn",
        ead_stressed="current_balance + ccf_stressed * undrawn",
    )
