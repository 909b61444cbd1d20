"""Window expressions for shares, ranks and trends over aggregated results.

Intended for small results with one row per month, band or column. For loan- or payment-level data, use
``operators.cumulative``, which avoids sending all rows for a key to a single task.
"""

from collections.abc import Sequence

from creditloom.functions.numeric import percent


def _over(order_by: str = "", within: Sequence[str] = (), frame: str = "") -> str:
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    return f"OVER ({partition_clause} {f'ORDER BY {order_by}' if order_by else ''} {frame})"


def grand_total(value: str, within: Sequence[str] = ()) -> str:
    """Sum ``value`` over a window partitioned by ``within``."""
    return f"sum({value}) {_over(within=within)}"


def share_of_total(value: str, within: Sequence[str] = ()) -> str:
    """Return ``value`` as an unrounded percentage of its ``grand_total``."""
    return percent(value, grand_total(value, within))


def ranking(order_by: str, within: Sequence[str] = ()) -> str:
    """Return the 1-based row number. End ``order_by`` with a tie-breaker for deterministic results."""
    return f"row_number() {_over(order_by, within)}"


def earlier(value: str, offset: int, order_by: str, within: Sequence[str] = ()) -> str:
    """Return ``value`` lagged by ``offset`` rows, or null if there is no such row."""
    return f"lag({value}, {offset}) {_over(order_by, within)}"


def lag_difference(
    value: str, offset: int, order_by: str, within: Sequence[str] = ()
) -> str:
    """Return the change from ``offset`` rows earlier: 1 for month over month, 12 for year over year."""
    return f"({value} - {earlier(value, offset, order_by, within)})"


def moving_average(
    value: str, window_size: int, order_by: str, within: Sequence[str] = ()
) -> str:
    """Return the simple mean of the last ``window_size`` rows, including the current row. Early frames are partial."""
    return (
        f"avg({value}) {_over(order_by, within, f'ROWS {window_size - 1} PRECEDING')}"
    )


def running_sum(value: str, order_by: str, within: Sequence[str] = ()) -> str:
    """Return the cumulative sum of ``value``, including the current row."""
    return f"sum({value}) {_over(order_by, within, 'ROWS UNBOUNDED PRECEDING')}"
