"""Measures on the monthly loan fact table, shared by all views, reports and streams."""

from typing import NamedTuple

from creditloom.functions.numeric import percent, rounded_percent, rounded_ratio
from creditloom.functions.sql import one_of

# Loan states: current, overdue and defaulted loans are active; PAGADO is paid off and CASTIGADO is written off.
ACTIVE_STATES = ("VIGENTE", "VENCIDO", "DEFAULT")
CLOSED_STATES = ("PAGADO", "CASTIGADO")
IS_ACTIVE = one_of("estado_prestamo", ACTIVE_STATES)
IS_ACTIVE_OR_PAID = one_of("estado_prestamo", (*ACTIVE_STATES, "PAGADO"))
HAS_KNOWN_STATE = one_of("estado_prestamo", (*ACTIVE_STATES, *CLOSED_STATES))

# Sort keys for deduplicating a loan's rows: the row with the highest values takes precedence.
LATEST_CORRECTION_ORDER = ("fecha_proceso", "id_prestamo")
LATEST_SNAPSHOT_ORDER = ("id_fecha", *LATEST_CORRECTION_ORDER)

# Columns required to compute ``Totals`` for the active portfolio.
TOTALLED_COLUMNS = (
    "estado_prestamo",
    "en_default",
    "dias_mora",
    "saldo_pendiente",
    "perdida_esperada",
    "provision_constituida",
)

ROWS = "count(*)"
LOAN_COUNT = "count(DISTINCT numero_prestamo)"
DEFAULT_COUNT = "count_if(en_default)"
ORIGINATED = "sum(monto_original)"
BALANCE = "sum(saldo_pendiente)"
EXPECTED_LOSS = "sum(perdida_esperada)"
PROVISIONS = "sum(provision_constituida)"
INTEREST = "sum(total_intereses_pagados)"

DEFAULT_PCT_UNROUNDED = percent(DEFAULT_COUNT, ROWS)
DEFAULT_PCT = rounded_percent(DEFAULT_COUNT, ROWS)
LOSS_RATE_PCT = rounded_percent(EXPECTED_LOSS, BALANCE)
COVERAGE_PCT = rounded_percent(PROVISIONS, EXPECTED_LOSS)
RETURN_PCT = rounded_percent(INTEREST, ORIGINATED)


def balance_at_risk(days: int) -> str:
    """Return the portfolio at risk (PAR): the total balance of loans more than ``days`` days past due."""
    return f"sum(if(dias_mora > {days}, saldo_pendiente, 0))"


def balance_weighted_mean(value: str) -> str:
    """Return the balance-weighted mean of ``value``, rounded to four decimal places."""
    return rounded_ratio(f"sum({value} * saldo_pendiente)", BALANCE, places=4)


def in_millions(amount: str) -> str:
    """Convert an integer or decimal amount to millions, rounded to two decimal places."""
    return rounded_ratio(amount, "1000000", places=2)


class Totals(NamedTuple):
    """Additive aggregates used to compute the dashboard's ratios and alerts."""

    rows: str = ROWS
    defaults: str = DEFAULT_COUNT
    balance: str = BALANCE
    at_risk: str = balance_at_risk(30)
    expected_loss: str = EXPECTED_LOSS
    provisions: str = PROVISIONS
