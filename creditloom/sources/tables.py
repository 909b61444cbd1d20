"""Helpers for reading input tables and validating their schemas."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from creditloom.functions.sql import literal, quote
from creditloom.session import run_in_parallel
from creditloom.sources import files, schemas

# Maps an input table name to the directory and schema of the warehouse fact table used as its fallback.
_STORED_FACTS = {
    "fact_prestamos": ("fact_prestamos", schemas.FACT_PRESTAMOS_SCHEMA),
    "payment_feed": ("fact_pagos", schemas.FACT_PAGOS_SCHEMA),
}


class TableValidationError(ValueError):
    """Raised when a table is empty or is missing a required column."""


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, ``<name>.parquet``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its inferred schema, falling back to the matching warehouse table in ``data_dir``."""
    if not files.exists(spark, get_table_path(data_dir, name)):
        if version := next(
            files.iter_complete_versions(spark, f"{data_dir}/{name}"), None
        ):
            return spark.read.parquet(f"{data_dir}/{name}/{version}")
        fact_dir, schema = _STORED_FACTS.get(name, (None, None))
        if fact_dir and files.exists(spark, f"{data_dir}/{fact_dir}"):
            return (
                spark.read.schema(schema)
                .parquet(f"{data_dir}/{fact_dir}")
                .select(schema.names)
            )
    return spark.read.parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in parallel."""
    return run_in_parallel(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote(field.name)}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def get_columns_by_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns with the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns that are missing from ``df``."""
    existing_columns = set(df.columns)
    return [name for name in required if name not in existing_columns]


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise ``TableValidationError`` listing the required columns missing from ``df``, if any."""
    if missing := missing_columns(df, required):
        raise TableValidationError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select and cast to ``schema``, adding missing columns as typed nulls and filling nulls from ``defaults``."""
    existing_columns, defaults = set(df.columns), defaults or {}

    def build_column_expr(field: StructField) -> str:
        expr = quote(field.name) if field.name in existing_columns else "NULL"
        if field.name in defaults:
            expr = f"coalesce({expr}, {literal(defaults[field.name])})"
        return f"CAST({expr} AS {field.dataType.simpleString()}) AS {quote(field.name)}"

    return df.selectExpr(*map(build_column_expr, schema))


def cast_decimals_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (all by default), casting decimals to double. Apply last to keep monetary arithmetic exact."""
    cast_exprs = {
        name: f"double({quote(name)}) AS {quote(name)}"
        for name in get_columns_by_type(df, DecimalType)
    }
    return df.selectExpr(
        *(cast_exprs.get(name, quote(name)) for name in columns or df.columns)
    )
