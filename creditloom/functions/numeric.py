"""Numeric expressions with null propagation, safe division and exact rounding of monetary amounts."""

from decimal import Decimal

from creditloom.functions.sql import holds, literal

# The precision fits any summed amount; the scale fits the six decimals of an amount times a probability.
_DECIMAL_TYPE = "DECIMAL(28, 6)"


def flag(condition: str) -> str:
    """Return 1 if ``condition`` is true and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` as a double, or null on division by zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as an unrounded percentage of ``denominator``, or null on division by zero."""
    return f"try_divide(100 * double({numerator}), double({denominator}))"


def clip(value: str, low: float, high: float) -> str:
    """Clip ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    lower, upper = literal(low), literal(high)
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def rounded_ratio(
    numerator: str, denominator: str, places: int, factor: int = 1
) -> str:
    """Return ``factor * numerator / denominator`` for integers or decimals, rounded half away from zero.

    The last digit is determined from the exact remainder, so no intermediate quotient is rounded.
    """
    scaled = f"CAST({numerator} AS {_DECIMAL_TYPE}) * {factor * 10**places}"
    divisor = f"nullif(CAST({denominator} AS {_DECIMAL_TYPE}), 0)"
    adjusted = f"({scaled} + abs({divisor}) * if({numerator} < 0, -0.5, 0.5))"
    quotient = (
        f"CAST(({adjusted} - {adjusted} % {divisor}) / {divisor} AS DECIMAL(30, 0))"
    )
    return f"double({quotient} * {Decimal(1).scaleb(-places):f})"


def rounded_percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, rounded exactly to two decimal places."""
    return rounded_ratio(numerator, denominator, places=2, factor=100)


def round_float_noise(value: str) -> str:
    """Round off floating-point error, which depends on summation order and could affect ties."""
    return f"round({value}, 9)"


def percent_above(numerator: str, denominator: str, threshold: float) -> str:
    """Check whether the exact ratio is strictly above ``threshold`` percent; false if it is undefined."""
    return holds(f"{_compare_percent(numerator, denominator, threshold)} > 0")


def percent_below(numerator: str, denominator: str, threshold: float) -> str:
    """Check whether the exact ratio is strictly below ``threshold`` percent; false if it is undefined."""
    return holds(f"{_compare_percent(numerator, denominator, threshold)} < 0")


def _compare_percent(numerator: str, denominator: str, threshold: float) -> str:
    return f"sign(100 * ({numerator}) - CAST('{threshold}' AS DECIMAL(9, 4)) * ({denominator})) * sign({denominator})"


def total(value: str) -> str:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def rounded_mean(value: str, places: int) -> str:
    """Aggregate function: return the exact mean of integers or decimals, rounded half away from zero."""
    return rounded_ratio(f"sum({value})", f"count({value})", places)


def is_non_constant(value: str) -> str:
    """Aggregate function: check whether there are at least two distinct non-null values.

    Merging partial variances introduces rounding error, so a constant column's variance may not be exactly 0.
    """
    return holds(f"min({value}) < max({value})")


def pearson(x: str, y: str) -> str:
    """Aggregate function: return Pearson's r over non-null pairs, or null if either input is constant over them."""
    paired_x = f"if({y} IS NULL, NULL, {x})"
    paired_y = f"if({x} IS NULL, NULL, {y})"
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({paired_x}) * stddev_pop({paired_y}))"
    return f"if({is_non_constant(paired_x)} AND {is_non_constant(paired_y)}, {clip(r, -1.0, 1.0)}, NULL)"
