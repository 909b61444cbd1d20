"""Monthly warehouse refresh: merge new rows, run the quality gate and write the dashboard views."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.dates import date_key
from creditloom.functions.sql import literal, named, with_columns
from creditloom.plans.warehouse.build import (
    DIMENSIONS,
    build_warehouse,
    is_built,
    open_warehouse,
    record_hot_keys,
)
from creditloom.plans.warehouse.facts import LOAN_KEY, loan_fact_table
from creditloom.plans.warehouse.quality import run_quality_gate
from creditloom.plans.warehouse.views import DASHBOARD_VIEW, VIEWS
from creditloom.session import run_in_parallel
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import COLUMN_DEFAULTS, FACT_PRESTAMOS_SCHEMA
from creditloom.sources.tables import (
    TableValidationError,
    conform_to_schema,
    read_table,
)

# Limit memory use: the quality gate and each view hold their own dimension broadcasts while they run.
MAX_CONCURRENT_WRITES = 2

_GATE_COLUMNS = ("incomplete_rows", "orphan_rows", "invalid_rows", "passed")
_DASHBOARD_COLUMNS = (
    *("total_prestamos", "saldo_pendiente_millones"),
    *("tasa_default", "par_30", "cobertura_provision", "top_linea_negocio"),
)


class RefreshResult(NamedTuple):
    """The stored quality gate results and the views written under ``views``."""

    gate: DataFrame
    views: dict[str, DataFrame]


def refresh_warehouse(
    output: OutputFolder, loan_updates: DataFrame, settings: Settings = DEFAULTS
) -> RefreshResult:
    """Upsert loan rows into an existing warehouse, then run the quality gate and write the seven views.

    Invalid rows are reported but not removed. Every step is idempotent, so an interrupted refresh can be rerun.
    """
    if not is_built(output):
        raise TableValidationError(
            f"no complete warehouse has been built in {output.root}"
        )
    spark = output.spark
    fact_table = loan_fact_table(output)
    merge_report = fact_table.merge(
        conform_to_schema(loan_updates, FACT_PRESTAMOS_SCHEMA, COLUMN_DEFAULTS)
    )
    output.report(f"warehouse_refresh_{settings.stamp}", merge_report._asdict())
    record_hot_keys(output, fact_table.read())

    tables = open_warehouse(spark, output.root, settings)
    gate_results, *views = run_in_parallel(
        spark,
        lambda: run_quality_gate(
            output,
            tables["fact_prestamos"],
            [tables[name] for name in DIMENSIONS],
            settings,
        ),
        *(partial(output.publish, f"views/{name}", tables[name]) for name in VIEWS),
        at_once=MAX_CONCURRENT_WRITES,
    )
    return RefreshResult(gate_results, dict(zip(VIEWS, views)))


def warehouse_monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the warehouse and return row counts, quality gate results and dashboard metrics per snapshot date.

    The incremental batch contains the rows processed on or after ``periods.first_refresh``. If the output
    directory has no warehouse, one is first built from the earlier rows.
    """
    output = OutputFolder(spark, output_dir)
    loans = read_table(spark, data_dir, "fact_prestamos")
    is_incremental = f"fecha_proceso >= {literal(settings.periods.first_refresh)}"
    historical_loans = loans.filter(f"NOT {is_incremental}")
    if not is_built(output):
        build_warehouse(output, data_dir, historical_loans, settings)
    gate_results, views = refresh_warehouse(
        output, loans.filter(is_incremental), settings
    )

    existing_keys = with_columns(
        historical_loans.select(*LOAN_KEY).distinct(), was_stored="true"
    )
    merged = (
        loan_fact_table(output)
        .read()
        .filter(is_incremental)
        .join(existing_keys, list(LOAN_KEY), "left")
    )
    merge_counts = merged.groupBy("id_fecha").agg(
        *named(merged_rows="count(*)", replaced_rows="count(was_stored)")
    )
    dashboard = views[DASHBOARD_VIEW].selectExpr(
        f"{date_key('fecha')} AS id_fecha", *_DASHBOARD_COLUMNS
    )
    return (
        gate_results.join(merge_counts, "id_fecha", "left")
        .join(dashboard, "id_fecha", "left")
        .selectExpr(
            "id_fecha",
            "n_rows",
            "coalesce(merged_rows - replaced_rows, 0) AS inserted_rows",
            "coalesce(replaced_rows, 0) AS replaced_rows",
            *_GATE_COLUMNS,
            *_DASHBOARD_COLUMNS,
        )
    )
