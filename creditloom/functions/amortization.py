"""Amortization formulas for loans repaid in equal monthly installments."""

from creditloom.functions.numeric import clip

SHORTEST_TERM, LONGEST_TERM = 6, 120


def monthly_rate(annual_rate_pct: str) -> str:
    """Convert an annual rate in percent to a monthly rate as a fraction."""
    return f"(double({annual_rate_pct}) / 100 / 12)"


def interest_only_payment(principal: str, rate: str) -> str:
    """Return one month's interest at the monthly ``rate``."""
    return f"({principal} * {rate})"


def installment(principal: str, rate: str, months: int) -> str:
    """Return the payment that amortizes ``principal`` over ``months``, or null if the monthly rate is -100% or less."""
    annuity = f"try_divide({rate} * {principal}, 1 - pow(1 + {rate}, -{months}))"
    return f"CASE WHEN {rate} = 0 THEN double({principal}) / {months} WHEN {rate} > -1 THEN {annuity} END"


def implied_term(principal: str, rate: str, payment: str) -> str:
    """Return the term in months implied by ``payment``, rounded up and clipped to the range of offered terms.

    The result is null unless all inputs are positive and the payment exceeds the interest.
    """
    principal_share = f"(1 - try_divide({principal} * {rate}, {payment}))"
    months = f"ceil(try_divide(-ln({principal_share}), ln(1 + {rate})))"
    is_amortizing = (
        f"{rate} > 0 AND {principal} > 0 AND {payment} > 0 AND {principal_share} > 0"
    )
    return (
        f"int(if({is_amortizing}, {clip(months, SHORTEST_TERM, LONGEST_TERM)}, NULL))"
    )
