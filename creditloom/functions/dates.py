"""Expressions for dates, ``yyyymmdd`` date keys and the warehouse calendar.

Keys are validated and parsed with integer arithmetic. This avoids a join to the calendar table, cannot fail
on an invalid key such as 20240231, and allows partition pruning on fact tables partitioned by date key.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from creditloom.functions.sql import one_of


def date_key(date_expr: str) -> str:
    """Convert a date to its ``yyyymmdd`` key."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def key_year(key: str) -> str:
    """Extract the year from a date key."""
    return f"int({key} div 10000)"


def key_month(key: str) -> str:
    """Extract the month (1-12) from a date key."""
    return f"int({key} div 100 % 100)"


def key_quarter(key: str) -> str:
    """Extract the quarter (1-4) from a date key."""
    return f"int(({key_month(key)} + 2) div 3)"


def quarter_label(year: str, quarter: str) -> str:
    """Format a year and quarter as a label such as ``2023-Q1``."""
    return f"concat({year}, '-Q', {quarter})"


def month_index(date_expr: str) -> str:
    """Return the number of months since year 0, so that adjacent calendar months differ by one."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def key_month_index(key: str) -> str:
    """Return the ``month_index`` of a date key."""
    return f"({key_year(key)} * 12 + {key_month(key)} - 1)"


def month_label(index: str) -> str:
    """Format a ``month_index`` as a label such as ``2024-03``."""
    return f"concat(lpad(string({index} div 12), 4, '0'), '-', lpad(string({index} % 12 + 1), 2, '0'))"


def month_name(month: str) -> str:
    """Return the full English name for a month number."""
    return f"date_format(make_date(2000, {month}, 15), 'MMMM')"


def is_valid_date_key(key: str) -> str:
    """Check whether a date key represents a valid date."""
    year, month = key_year(key), key_month(key)
    is_leap = f"{year} % 4 = 0 AND ({year} % 100 <> 0 OR {year} % 400 = 0)"
    max_day = f"CASE WHEN {month} = 2 THEN if({is_leap}, 29, 28) WHEN {month} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    return f"({key} BETWEEN 10000101 AND 99991231 AND {month} BETWEEN 1 AND 12 AND {key} % 100 BETWEEN 1 AND {max_day})"


def key_date(key: str) -> str:
    """Convert a date key to a date. Keys that fail ``is_valid_date_key`` give a meaningless date but no error."""
    return f"date_add(add_months(DATE '2000-01-01', {key_month_index(key)} - 2000 * 12), int({key} % 100) - 1)"


def complete_months(start_key: str, end_key: str) -> str:
    """Count the whole months between two date keys, truncating toward zero: 31 January to 28 February is 0."""
    months = f"{key_month_index(end_key)} - {key_month_index(start_key)}"
    return f"int((({months}) * 32 + {end_key} % 100 - {start_key} % 100) div 32)"


def _to_date_key(day: date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


@dataclass(frozen=True)
class Calendar:
    """The warehouse's reporting date range."""

    first_day: date = date(2023, 1, 1)
    last_day: date = date(2027, 12, 31)

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the calendar ends on {self.last_day}, before it starts on {self.first_day}"
            )

    def contains(self, key: str) -> str:
        """Check whether a date key is valid and within the calendar range."""
        return f"({key} BETWEEN {_to_date_key(self.first_day)} AND {_to_date_key(self.last_day)} AND {is_valid_date_key(key)})"

    def is_month_end(self, key: str) -> str:
        """Check whether a date key is a month end within the calendar range."""
        days = (
            self.first_day + timedelta(n)
            for n in range((self.last_day - self.first_day).days + 1)
        )
        return one_of(
            key, [_to_date_key(day) for day in days if (day + timedelta(1)).day == 1]
        )
