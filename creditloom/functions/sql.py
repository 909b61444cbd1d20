"""Helpers for building SQL expressions safely: identifier quoting, literal escaping and column aliasing."""

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The dollar sign is escaped because Spark substitutes ${...} variables even inside string literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal of the matching Spark type. Lists and tuples become arrays."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return f"({value})"
        case float():
            return (
                f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
            )
        case Decimal():
            return f"({value:f}BD)"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL literal for a {type(value).__name__}")


def one_of(value: str, allowed: Iterable[object]) -> str:
    """Check whether ``value`` is in ``allowed``; false if ``allowed`` is empty."""
    in_list = ", ".join(map(literal, allowed))
    return f"({value} IN ({in_list}))" if in_list else "false"


def map_lookup(
    value: str, mapping: Mapping[object, object], default: object = None
) -> str:
    """Look up ``value`` in a small static mapping. Null and unmapped values fall back to ``default``."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(result)}" for key, result in mapping.items()
    )
    return (
        f"CASE {value} {branches} ELSE {literal(default)} END"
        if branches
        else literal(default)
    )


def holds(condition: str) -> str:
    """Coalesce a null ``condition`` to false, so that every row matches either the result or its negation."""
    return f"coalesce({condition}, false)"


def any_of(conditions: Iterable[str]) -> str:
    """Check whether any condition is true. The result is never null."""
    return holds(" OR ".join(f"({condition})" for condition in conditions) or "false")


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return the comma-separated names of the true conditions, in order, or an empty string if none is true."""
    name_exprs = "".join(
        f", if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws(','{name_exprs})"


def struct_of(columns: Iterable[str]) -> str:
    """Combine ``columns`` into a struct. Structs compare field by field, with nulls first."""
    return f"struct({', '.join(map(quote, columns))})"


def named_struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def explode_structs(structs: Iterable[str]) -> str:
    """Build a SQL generator that explodes each input row into one row per struct."""
    return f"inline(array({', '.join(structs)}))"


def named(**expressions: str) -> list[Column]:
    """Convert expressions to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        F.expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add the named expressions to ``df``, replacing existing columns of the same name."""
    return (
        df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})
        if expressions
        else df
    )


def with_wide_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns that each depend on dozens of others, blocking predicate pushdown so they are safe to filter on.

    Spark would otherwise push the filter below the projections that compute the inputs and infer a constraint for
    every subset of them, which hangs the optimizer. The single-row generator used here acts as a pushdown barrier.
    """
    return df.drop(*expressions).selectExpr(
        "*", explode_structs([named_struct(**expressions)])
    )
