"""Run a full load of the warehouse and register its tables and views for Spark SQL."""

import json
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.numeric import total
from creditloom.functions.sql import literal, named, with_columns
from creditloom.operators.dedupe import latest_per_repeated_key
from creditloom.operators.imputation import count_nulls, has_missing
from creditloom.operators.joins import hot_keys, lookup_join, with_hot_keys
from creditloom.operators.reshape import union_all
from creditloom.plans.warehouse.dimensions import load_calendar
from creditloom.plans.warehouse.facts import loan_fact_table, build_payment_fact
from creditloom.plans.warehouse.quality import DIMENSION_KEYS
from creditloom.plans.warehouse.starter_data import SEED_TABLES
from creditloom.plans.warehouse.views import analytical_views
from creditloom.session import run_in_parallel, materialize
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources import files, schemas
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import COLUMN_DEFAULTS
from creditloom.sources.tables import (
    TableValidationError,
    conform_to_schema,
    create_empty_df,
    read_table,
    get_table_path,
)

DIMENSIONS = {
    "dim_cliente": schemas.DIM_CLIENTE_SCHEMA,
    "dim_producto_credito": schemas.DIM_PRODUCTO_CREDITO_SCHEMA,
    "dim_riesgo": schemas.DIM_RIESGO_SCHEMA,
}
FACTS = {
    "fact_prestamos": schemas.FACT_PRESTAMOS_SCHEMA,
    "fact_pagos": schemas.FACT_PAGOS_SCHEMA,
    "fact_provisiones": schemas.FACT_PROVISIONES_SCHEMA,
}
CONTROL_AMOUNTS = {
    "fact_prestamos": "saldo_pendiente",
    "fact_pagos": "monto_total_pago",
}

# Written last, so it also serves as the build's success marker.
_HOT_KEYS_FILE = "_hot_keys.json"


class LoadResult(NamedTuple):
    """The stored table, its source data (if any), and the source rows superseded during deduplication."""

    stored: DataFrame
    delivered: DataFrame | None = None
    superseded: DataFrame | None = None


def is_built(output: OutputFolder) -> bool:
    """Return whether the output directory contains a completed warehouse build."""
    return files.exists(output.spark, output.path(_HOT_KEYS_FILE))


def open_warehouse(
    spark: SparkSession, warehouse_dir: str, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Register the seven tables and seven views as temp views and return them by name. No fact table is scanned."""
    output = OutputFolder(spark, warehouse_dir)
    if not is_built(output):
        raise TableValidationError(
            f"no complete warehouse has been built in {warehouse_dir}"
        )
    tables = {name: output.published(name) for name in ("dim_tiempo", *DIMENSIONS)}
    return _register_tables_and_views(
        output,
        tables | {name: output.read(name, schema) for name, schema in FACTS.items()},
        settings,
    )


def record_hot_keys(output: OutputFolder, loans: DataFrame) -> None:
    """Save the loan fact table's hot customer, product and rating band keys so later joins can handle skew."""
    key_frequencies = hot_keys(loans, *([key] for key in DIMENSION_KEYS))
    files.write_text(
        output.spark,
        output.path(_HOT_KEYS_FILE),
        json.dumps(dict(zip(DIMENSION_KEYS, key_frequencies))),
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the seven typed tables with their column defaults, register the views, and return control totals.

    The loan and payment fact tables are fully overwritten. The last processed row per loan and date is kept,
    and the others are quarantined. Seed data is used if the source has no rating scale or product catalogue.
    """
    loans = read_table(spark, data_dir, "fact_prestamos")
    output = OutputFolder(spark, output_dir)
    load_results = build_warehouse(output, data_dir, loans, settings)
    record_hot_keys(output, load_results["fact_prestamos"].stored)
    _register_tables_and_views(
        output, {name: load.stored for name, load in load_results.items()}, settings
    )
    return union_all(
        run_in_parallel(
            spark,
            *(
                partial(_control_totals, name, load)
                for name, load in load_results.items()
            ),
        )
    )


def build_warehouse(
    output: OutputFolder, data_dir: str, loans: DataFrame, settings: Settings
) -> dict[str, LoadResult]:
    """Load the tables for ``warehouse_build`` from ``loans`` and the other source tables in ``data_dir``.

    The warehouse can then be opened. Until ``record_hot_keys`` has run, each large join detects its own hot keys.
    """
    spark = output.spark

    def load_dimension(name: str) -> LoadResult:
        use_source_table = name not in SEED_TABLES or files.exists(
            spark, get_table_path(data_dir, name)
        )
        source = (
            read_table(spark, data_dir, name)
            if use_source_table
            else SEED_TABLES[name](spark)
        )
        stored = output.publish(
            name, conform_to_schema(source, DIMENSIONS[name], COLUMN_DEFAULTS)
        )
        return LoadResult(stored, source)

    def load_payments() -> LoadResult:
        source = read_table(spark, data_dir, "payment_feed")
        return LoadResult(
            output.store("fact_pagos", build_payment_fact(source), "periodo"), source
        )

    loaders = {
        "dim_tiempo": lambda: LoadResult(load_calendar(output, settings.calendar)),
        **{name: partial(load_dimension, name) for name in DIMENSIONS},
        "fact_prestamos": lambda: _load_loans(output, loans, settings),
        "fact_pagos": load_payments,
        "fact_provisiones": lambda: LoadResult(_get_or_create_provisions(output)),
    }
    load_results = dict(zip(loaders, run_in_parallel(spark, *loaders.values())))
    files.write_text(spark, output.path(_HOT_KEYS_FILE), json.dumps({}))
    return load_results


def _load_loans(
    output: OutputFolder, loans: DataFrame, settings: Settings
) -> LoadResult:
    """Load loans, deduplicating on warehouse types before applying defaults so superseded rows keep their nulls."""
    fact_table = loan_fact_table(output)
    column_types = {field.name: field.dataType for field in loans.schema}
    column_types |= {
        name: fact_table.schema[name].dataType
        for name in (*fact_table.keys, *fact_table.precedence)
    }
    typed_loans = conform_to_schema(loans, schemas.layout(**column_types))
    latest, duplicates = latest_per_repeated_key(
        typed_loans, fact_table.keys, fact_table.precedence, store_rivals=True
    )
    stored = fact_table.overwrite(
        conform_to_schema(latest, schemas.FACT_PRESTAMOS_SCHEMA, COLUMN_DEFAULTS),
        one_per_key=True,
    )
    superseded_ids = materialize(
        duplicates.select("id_prestamo").join(stored, "id_prestamo", "left_anti")
    )
    superseded = with_columns(
        lookup_join(duplicates, superseded_ids, ["id_prestamo"], "inner"),
        reason="'superseded'",
    )
    return LoadResult(
        stored,
        loans,
        output.store_quarantined("superseded_loans", superseded, settings.batch_id),
    )


def _get_or_create_provisions(output: OutputFolder) -> DataFrame:
    """Read the provisions fact table, creating an empty one if the roll-forward has not populated it yet."""
    if not files.exists(output.spark, output.path("fact_provisiones")):
        output.write(
            "fact_provisiones",
            create_empty_df(output.spark, schemas.FACT_PROVISIONES_SCHEMA),
            "id_fecha",
        )
    return output.read("fact_provisiones", schemas.FACT_PROVISIONES_SCHEMA)


def _count_defaultable_nulls(source: DataFrame | None) -> int:
    """Count nulls in columns that have a default, after deduplicating on those columns and the leading ID column."""
    if source is None:
        return 0
    columns = [name for name in source.columns if name in COLUMN_DEFAULTS]
    rows_with_nulls = (
        source.filter(has_missing(columns))
        .selectExpr(source.columns[0], *columns)
        .distinct()
    )
    return sum(count_nulls(rows_with_nulls, columns).nulls.values())


def _control_totals(name: str, load: LoadResult) -> DataFrame:
    amount = total(CONTROL_AMOUNTS[name]) if name in CONTROL_AMOUNTS else "NULL"
    defaults_filled = _count_defaultable_nulls(
        load.delivered
    ) - _count_defaultable_nulls(load.superseded)
    return load.stored.agg(
        *named(
            table_name=literal(name),
            n_rows="count(*)",
            defaults_filled=f"{defaults_filled}L",
            control_total=f"double({amount})",
        )
    )


def _register_tables_and_views(
    output: OutputFolder, tables: dict[str, DataFrame], settings: Settings
) -> dict[str, DataFrame]:
    loans = tables["fact_prestamos"]
    for key, key_frequencies in json.loads(
        files.read_text(output.spark, output.path(_HOT_KEYS_FILE))
    ).items():
        loans = with_hot_keys(loans, key, key_frequencies)
    tables_and_views = tables | analytical_views(
        loans, *(tables[name] for name in DIMENSIONS), settings
    )
    for name, table in tables_and_views.items():
        table.createOrReplaceTempView(name)
    return tables_and_views
