"""Helpers for building test tables and comparing actual and expected results."""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from creditloom.operators import cumulative, joins
from creditloom.settings import DEFAULTS
from creditloom.sources import output
from creditloom.sources.schemas import FACT_PRESTAMOS_SCHEMA

# Settings for tests that need a model but do not check its accuracy, which is tested with the default settings.
FAST_SETTINGS = replace(DEFAULTS, pd=replace(DEFAULTS.pd, max_trees=3))

INPUT_TABLES = (
    "applications",
    "landing_lines",
    "snapshot_feed",
    "loan_tape",
    "scored_loans",
    "credit_lines",
    "fact_prestamos",
    "payment_feed",
    "dim_cliente",
    "customer_updates",
    "dim_producto_credito",
    "dim_riesgo",
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class Result(NamedTuple):
    """The column types, collected rows and physical plan of a DataFrame."""

    dtypes: list[tuple[str, str]]
    rows: list[Row]
    plan: str

    @classmethod
    def of(cls, df: DataFrame) -> "Result":
        return cls(df.dtypes, df.collect(), get_physical_plan(df))

    @property
    def table(self) -> pd.DataFrame:
        return pd.DataFrame(self.rows, columns=[name for name, _ in self.dtypes])


def run_jobs_concurrently(
    jobs: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, Future[Result]]:
    """Run jobs in a thread pool, since each mostly waits on small tasks. Each future raises its own job's exception."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(lambda job=job: Result.of(job()))
            for name, job in jobs.items()
        }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain`` in formatted mode."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def track_rows_read(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented ``df`` and an accumulator that counts the rows read from it across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.where(count_row_udf()), rows_read


def force_large_table_paths(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the large-table code paths on small inputs: sliced windows, salted joins and rebalanced writes."""
    monkeypatch.setattr(cumulative, "ROWS_PER_SLICE", 20)
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(output, "SMALL_DELIVERY_BYTES", -1)


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Columns missing from a dictionary are null."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def loan(loan_id: int, **values: object) -> dict:
    """Build a fact row for a current loan, with ``values`` as overrides. Amounts may be integers or strings."""
    record = {
        "numero_prestamo": str(loan_id),
        "id_fecha": 20240131,
        "estado_prestamo": "VIGENTE",
    }
    for name, value in values.items():
        is_decimal = (
            isinstance(FACT_PRESTAMOS_SCHEMA[name].dataType, DecimalType)
            and value is not None
        )
        record[name] = Decimal(value) if is_decimal else value
    return {"id_prestamo": loan_id, "id_cliente": 1, "id_producto": 1} | record


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as sorted tuples, optionally selecting the given columns or SQL expressions."""
    return _sort_rows(
        map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    )


def write_table(data_dir: Path, name: str, table: pa.Table) -> None:
    """Write an input table as Parquet to the path the jobs read it from."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, data_dir / f"{name}.parquet")


def read_report(output_dir: Path, name: str) -> dict:
    """Read a JSON report written by a job."""
    return json.loads(
        (output_dir / "reports" / f"{name}.json").read_text(encoding="utf-8")
    )


def list_parquet_files(directory: Path) -> set[Path]:
    """List Parquet files recursively. Spark names every file uniquely, so a rewrite changes this set."""
    return set(directory.rglob("*.parquet"))


def run_duckdb_query(data_dir: Path | str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for name in INPUT_TABLES:
        if (path := Path(data_dir) / f"{name}.parquet").exists() and name in sql:
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return connection.sql(sql)


def assert_matches_sql(result: Result, data_dir: Path | str, sql: str) -> None:
    """Assert that ``result`` matches the DuckDB query in column names, order and types, and in rows (unordered)."""
    expected = run_duckdb_query(data_dir, sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(
        zip(expected.columns, types)
    ), f"{result.dtypes} against {expected.columns} {types}"
    assert_same_rows(result.rows, expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point summation error."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"\nfound    {row}\nexpected {expected_row}"


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot misalign the rows being compared."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (
                value is not None,
                0 if value is None or isinstance(value, float) else value,
            )
            for value in row
        ]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(records, key=sort_key)
