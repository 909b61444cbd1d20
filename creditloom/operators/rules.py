"""Declarative data quality rules and table constraints, evaluated in a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from creditloom.functions.numeric import percent_below
from creditloom.functions.sql import (
    holds,
    literal,
    named,
    one_of,
    quote,
    named_struct,
    explode_structs,
    struct_of,
)
from creditloom.sources.tables import create_empty_df, missing_columns

_REPORT_SCHEMA = (
    "kind string, column_names string, n_rows bigint, violations bigint, passed boolean"
)


class Rule:
    """Base class for data quality rules that count violations in a table's ``columns``."""

    kind: ClassVar[str]
    columns: tuple[str, ...]

    def violations(self) -> str:
        """Return a SQL aggregate expression that counts violations."""
        raise NotImplementedError

    def passes(self, violation_count: str, row_count: str) -> str:
        """Return a SQL predicate for whether the rule passes. By default, no violations are allowed."""
        return f"{violation_count} = 0"


@dataclass(frozen=True)
class ColumnRule(Rule):
    """A rule evaluated independently on each value of a single column."""

    column: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def is_broken_by(self, value: str) -> str:
        """Return a SQL predicate that is true when ``value`` violates the rule."""
        raise NotImplementedError

    def violations(self) -> str:
        return f"count_if({self.is_broken_by(quote(self.column))})"


@dataclass(frozen=True)
class NotNull(ColumnRule):
    """Require all values to be non-null."""

    kind = "not_null"

    def is_broken_by(self, value: str) -> str:
        return f"{value} IS NULL"


@dataclass(frozen=True)
class Completeness(NotNull):
    """Require at least ``min_pct`` percent of values to be non-null."""

    kind = "completeness"
    min_pct: float = 95.0

    def passes(self, violation_count: str, row_count: str) -> str:
        return f"NOT {percent_below(f'{row_count} - {violation_count}', row_count, self.min_pct)}"


@dataclass(frozen=True)
class InRange(ColumnRule):
    """Require values to be within inclusive bounds. Nulls pass."""

    kind = "range"
    low: float
    high: float

    def is_broken_by(self, value: str) -> str:
        return f"{value} < {literal(self.low)} OR {value} > {literal(self.high)}"


@dataclass(frozen=True)
class InDomain(ColumnRule):
    """Require values to be in ``allowed``. Nulls fail."""

    kind = "domain"
    allowed: tuple[object, ...]

    def is_broken_by(self, value: str) -> str:
        return f"NOT {holds(one_of(value, self.allowed))}"


@dataclass(frozen=True)
class MaxLength(ColumnRule):
    """Require strings to have at most ``limit`` code points. Nulls pass."""

    kind = "length"
    limit: int

    def is_broken_by(self, value: str) -> str:
        return f"length({value}) > {self.limit}"


@dataclass(frozen=True)
class Unique(Rule):
    """Require ``columns`` to form a unique key, treating nulls as equal. Each extra row per key is a violation."""

    kind = "unique"
    columns: tuple[str, ...]

    def violations(self) -> str:
        return f"count(*) - count(DISTINCT {struct_of(self.columns)})"


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with its violation count and ``passed`` flag. Rules on missing columns are skipped."""
    rules = [rule for rule in rules if not missing_columns(df, rule.columns)]
    if not rules:
        return create_empty_df(df.sparkSession, StructType.fromDDL(_REPORT_SCHEMA))
    counts_df = df.agg(
        *named(
            n_rows="count(*)",
            found=f"array({', '.join(rule.violations() for rule in rules)})",
        )
    )
    result_structs = (
        named_struct(
            kind=literal(rule.kind),
            column_names=literal(",".join(rule.columns)),
            n_rows="n_rows",
            violations=f"found[{position}]",
            passed=rule.passes(f"found[{position}]", "n_rows"),
        )
        for position, rule in enumerate(rules)
    )
    return counts_df.selectExpr(explode_structs(result_structs))
