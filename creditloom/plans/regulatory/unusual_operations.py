"""Anti-money-laundering (AML) alerts for unusual payments and card transactions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.credit_lines import POSTED_TRANSACTIONS, STATEMENT_KEY
from creditloom.functions.dates import is_valid_date_key, key_date
from creditloom.functions.numeric import ratio
from creditloom.functions.sql import (
    any_of,
    holds,
    literal,
    named,
    concat_matching_names,
    with_columns,
)
from creditloom.operators.joins import lookup_join
from creditloom.session import run_in_parallel, materialize
from creditloom.sources.tables import read_tables

# Placeholder loan number for payments that could not be matched to a loan.
SUSPENSE_ACCOUNT_NUMBER = "SIN-ASIGNAR"


@dataclass(frozen=True)
class AlertPolicy:
    """Thresholds for the alert rules.

    An amount is out of profile if it is at least ``profile_multiple`` times the geometric mean of the account's
    other operations and ``profile_deviations`` log-scale standard deviations above it. This requires at least
    ``min_history`` other operations. Smaller cash payments count as structuring, and more than
    ``max_daily_operations`` operations as a burst, if their daily total reaches ``reportable_amount``.
    """

    reportable_amount: float = 5_000.0
    min_amount: float = 500.0
    min_history: int = 5
    profile_multiple: float = 5.0
    profile_deviations: float = 3.0
    max_daily_operations: int = 10


STANDARD_POLICY = AlertPolicy()


def build_operations_ledger(payments: DataFrame, credit_lines: DataFrame) -> DataFrame:
    """Union non-reversed payments and posted credit-line transactions in a common schema, and deduplicate them."""
    payment_operations = payments.filter("estado_pago <> 'REVERSADO'").select(
        *named(
            source="'payment'",
            operation_id="string(id_pago)",
            account="numero_prestamo",
            operation_date=f"if({is_valid_date_key('id_fecha_pago')}, {key_date('id_fecha_pago')}, NULL)",
            amount="double(monto_total_pago)",
            is_cash=holds("canal_pago = 'EFECTIVO'"),
        )
    )
    transactions = credit_lines.selectExpr(
        *STATEMENT_KEY,
        f"posexplode(sort_array({POSTED_TRANSACTIONS})) AS (place, entry)",
    )
    credit_line_operations = transactions.select(
        *named(
            source="'credit_line'",
            operation_id="concat_ws('/', account_id, statement_date, place + 1)",
            account="string(account_id)",
            operation_date="entry.posted_on",
            amount="entry.amount",
            is_cash="false",
        )
    )
    return payment_operations.union(credit_line_operations).distinct()


def flag_unusual_operations(
    ledger: DataFrame, policy: AlertPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the ``ledger`` rows that trigger an alert rule, with the matching rule names as ``reasons``.

    Profiles are aggregated per account and per day, then joined back to the operations. This avoids a window
    partitioned by account, which would be skewed by the suspense account.
    """
    account_keys = ["source", "account"]
    daily_keys = ["source", "account", "operation_date"]
    threshold = literal(policy.reportable_amount)
    ledger = with_columns(
        ledger,
        size="ln(abs(amount))",
        is_small_cash=f"is_cash AND amount > 0 AND amount < {threshold}",
    )
    profiles = ledger.groupBy(*account_keys).agg(
        *named(n="count(size)", sizes="sum(size)", squares="sum(size * size)")
    )
    daily_flags = ledger.groupBy(*daily_keys).agg(
        *named(
            is_structured=f"sum(if(is_small_cash, round(amount * 100), 0D)) >= {threshold} * 100",
            is_burst=f"count(*) > {policy.max_daily_operations} AND sum(round(amount * 100)) >= {threshold} * 100",
        )
    )
    is_assigned = f"account <> {literal(SUSPENSE_ACCOUNT_NUMBER)}"
    flagged_days, eligible_profiles = run_in_parallel(
        ledger.sparkSession,
        lambda: materialize(
            daily_flags.filter(f"{is_assigned} AND (is_structured OR is_burst)")
        ),
        lambda: materialize(
            profiles.filter(f"{is_assigned} AND n > {policy.min_history}")
        ),
    )
    enriched = lookup_join(
        lookup_join(ledger, flagged_days, daily_keys), eligible_profiles, account_keys
    )

    # Use leave-one-out statistics so an outlier cannot mask itself by inflating the account's mean and variance.
    enriched = with_columns(enriched, usual=ratio("sizes - size", "n - 1"))
    log_stddev = (
        f"sqrt(greatest({ratio('squares - size * size', 'n - 1')} - usual * usual, 0D))"
    )
    outlier_margin = f"greatest(ln({policy.profile_multiple}), {policy.profile_deviations} * {log_stddev})"
    rules = {
        "burst_of_operations": "is_burst",
        "large_cash": f"is_cash AND amount >= {threshold}",
        "large_refund": f"amount <= -{literal(policy.min_amount)}",
        "large_unassigned": f"NOT {is_assigned} AND amount >= {threshold}",
        "out_of_profile": f"amount >= {literal(policy.min_amount)} AND size - usual >= {outlier_margin}",
        "structured_cash": "is_small_cash AND is_structured",
    }
    return enriched.filter(any_of(rules.values())).selectExpr(
        "source",
        "operation_id",
        "account",
        "operation_date",
        "amount",
        "exp(usual) AS usual_amount",
        f"{concat_matching_names(rules)} AS reasons",
    )


def unusual_operation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unusual payments and credit-line transactions for the anti-money-laundering report."""
    return flag_unusual_operations(
        materialize(
            build_operations_ledger(
                *read_tables(spark, data_dir, "payment_feed", "credit_lines")
            )
        )
    )
