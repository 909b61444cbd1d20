"""Load the loan, payment and provision fact tables."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions import dates
from creditloom.functions.bands import ARREARS
from creditloom.functions.dates import Calendar
from creditloom.functions.measures import LATEST_CORRECTION_ORDER, LATEST_SNAPSHOT_ORDER
from creditloom.functions.sql import any_of, holds, literal, named, with_columns
from creditloom.operators.cumulative import number_rows, running_totals
from creditloom.operators.dedupe import latest_per_key
from creditloom.operators.dimensions import with_rating_band, with_version_as_of
from creditloom.operators.joins import lookup_join
from creditloom.operators.reshape import union_all
from creditloom.plans.warehouse.dimensions import PURPOSE_EXPR, read_current_dimension
from creditloom.session import run_in_parallel, materialize
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import (
    COLUMN_DEFAULTS,
    FACT_PAGOS_SCHEMA,
    FACT_PRESTAMOS_SCHEMA,
    FACT_PROVISIONES_SCHEMA,
)
from creditloom.sources.tables import (
    conform_to_schema,
    cast_decimals_to_double,
    read_table,
)
from creditloom.sources.upsert import UpsertTable

LOAN_KEY = ("numero_prestamo", "id_fecha")
IS_APPLIED = "estado_pago = 'APLICADO'"
# The ``usuario_proceso`` value that identifies the scored portfolio's rows in the loan fact table.
SCORED_PORTFOLIO = "scored_loans"

_PAYMENT_QUARTER = dates.quarter_label(
    dates.key_year("id_fecha_pago"), dates.key_quarter("id_fecha_pago")
)
PAYMENT_PERIOD = (
    f"if({dates.is_valid_date_key('id_fecha_pago')}, {_PAYMENT_QUARTER}, 'sin_fecha')"
)

# Maps decimal columns of the loan fact table to their source columns in the scored loans.
_SCORED_AMOUNTS = {
    "monto_original": "monto_aprobado",
    "saldo_pendiente": "saldo_capital",
    "probabilidad_default": "pd_score",
    "perdida_dado_default": "lgd_score",
    "exposicion_en_default": "exposicion_en_default",
    "perdida_esperada": "perdida_esperada",
    "provision_constituida": "provision_constituida",
}
_RUNNING_TOTALS = {
    "payment_no": "1",
    "total_pagos_realizados": "monto_total_pago",
    "total_intereses_pagados": "monto_interes",
    "total_capital_pagado": "monto_capital",
}


def loan_fact_table(output: OutputFolder) -> UpsertTable:
    """Return the loan fact table, which has one row per loan and snapshot date and is partitioned by that date."""
    return UpsertTable(
        output,
        "fact_prestamos",
        FACT_PRESTAMOS_SCHEMA,
        LOAN_KEY,
        "id_fecha",
        LATEST_CORRECTION_ORDER,
        keys_first=True,
    )


def resolve_dimension_keys(
    scored_loans: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rating_scale: DataFrame,
) -> DataFrame:
    """Add date keys, dimension keys, loan status and expected loss to scored loans. Unmatched keys are null."""
    product_ids = products.groupBy(
        *named(_purpose="proposito_credito", loan_grade="grado_credito")
    ).agg(*named(id_producto="min(id_producto)"))
    loans = with_version_as_of(
        scored_loans,
        customers,
        "codigo_cliente",
        "fecha_corte",
        ["id_cliente"],
        "_customer",
    )
    loans = lookup_join(
        with_columns(loans, _purpose=PURPOSE_EXPR),
        product_ids,
        ["_purpose", "loan_grade"],
    )
    return with_columns(
        with_rating_band(loans, rating_scale, "pd_score", ["id_riesgo"]),
        id_fecha=dates.date_key("fecha_corte"),
        id_fecha_originacion=dates.date_key("fecha_originacion"),
        id_cliente="_customer.id_cliente",
        categoria_mora=ARREARS.of("dias_mora"),
        en_default=holds("default_flag = 1"),
        estado_prestamo="""CASE
            WHEN default_flag = 1 THEN 'DEFAULT'
            WHEN saldo_capital = 0 THEN 'PAGADO'
            WHEN dias_mora > 0 THEN 'VENCIDO'
            ELSE 'VIGENTE'
        END""",
        exposicion_en_default="ead_score * monto_aprobado",
        perdida_esperada="ead_score * monto_aprobado * pd_score * lgd_score",
    ).drop("_customer", "_purpose")


def build_payment_fact(payments: DataFrame) -> DataFrame:
    """Conform payments to the fact schema, deduplicate them and add the quarterly partition column ``periodo``."""
    return with_columns(
        conform_to_schema(payments, FACT_PAGOS_SCHEMA, COLUMN_DEFAULTS).distinct(),
        periodo=PAYMENT_PERIOD,
    )


def with_payment_totals(payments: DataFrame) -> DataFrame:
    """Return applied payments with a running count and running totals per loan. Expects deduplicated input."""
    order_by = ["numero_cuota", "id_fecha_pago", "id_pago"]
    return running_totals(
        payments.filter(IS_APPLIED), ["numero_prestamo"], order_by, _RUNNING_TOTALS
    )


def build_monthly_panel(
    loans: DataFrame, calendar: Calendar, *columns: str
) -> DataFrame:
    """Return the latest row per loan and calendar ``month``, with the given columns.

    This limits a per-loan window to the number of months in the calendar, however many duplicates the input has.
    """
    snapshots = loans.filter(calendar.contains("id_fecha")).selectExpr(
        "numero_prestamo",
        f"{dates.key_month_index('id_fecha')} AS month",
        *LATEST_SNAPSHOT_ORDER,
        *columns,
    )
    return latest_per_key(
        snapshots, ["numero_prestamo", "month"], LATEST_SNAPSHOT_ORDER
    )


def build_provision_fact(
    loans: DataFrame, calendar: Calendar = DEFAULTS.calendar
) -> DataFrame:
    """Return each loan's monthly provision, its previous provision and the adjustment between them."""
    monthly_panel = build_monthly_panel(
        loans,
        calendar,
        "coalesce(provision_requerida, 0) AS provision_calculada",
        "coalesce(provision_constituida, 0) AS provision_constituida",
    )
    previous_provision = "coalesce(lag(provision_constituida) OVER (PARTITION BY numero_prestamo ORDER BY month), 0)"
    provisions = with_columns(
        monthly_panel, id_provision="id_prestamo", provision_anterior=previous_provision
    )
    adjusted = with_columns(
        provisions, ajuste_provision="provision_constituida - provision_anterior"
    )
    return conform_to_schema(adjusted, FACT_PROVISIONES_SCHEMA)


def loan_fact_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load scored loans into the loan fact table and return all resolved loans, whether accepted or not.

    The scored portfolio's existing rows are replaced for every snapshot date in the input, even if no new row is
    accepted. Other dates and portfolios are unchanged. A loan is quarantined if it lacks a key or required amount,
    matches no customer, product or rating band, overflows a column, or exists for that date in another portfolio.
    """
    output = OutputFolder(spark, output_dir)
    scored_loans = read_table(spark, data_dir, "scored_loans")
    fact_table = loan_fact_table(output)
    fact_table.recover()
    partitions = fact_table.partitions_of(
        scored_loans.select(*named(id_fecha=dates.date_key("fecha_corte"))).dropna()
    )
    in_portfolio = f"usuario_proceso <=> '{SCORED_PORTFOLIO}'"
    existing = fact_table.read(partitions).selectExpr(
        *LOAN_KEY, "id_prestamo AS stored_id", f"{in_portfolio} AS is_own"
    )
    has_key = "numero_prestamo IS NOT NULL AND fecha_corte IS NOT NULL"
    dimension_names = ("dim_cliente", "dim_producto_credito", "dim_riesgo")
    candidates = resolve_dimension_keys(
        scored_loans.filter(has_key),
        *(read_current_dimension(output, data_dir, name) for name in dimension_names),
    )

    amount_casts = {
        name: f"try_cast({source} AS {FACT_PRESTAMOS_SCHEMA[name].dataType.simpleString()})"
        for name, source in _SCORED_AMOUNTS.items()
    }
    has_overflow = any_of(
        f"{source} IS NOT NULL AND {amount_casts[name]} IS NULL"
        for name, source in _SCORED_AMOUNTS.items()
    )
    rejection_reason = f"""CASE
        WHEN id_cliente IS NULL THEN 'unknown_customer'
        WHEN id_producto IS NULL THEN 'unknown_product'
        WHEN id_riesgo IS NULL THEN 'no_rating_band'
        WHEN id_fecha_originacion IS NULL THEN 'missing_origination_date'
        WHEN monto_aprobado IS NULL OR saldo_capital IS NULL THEN 'missing_amount'
        WHEN {has_overflow} THEN 'value_out_of_range'
        WHEN NOT is_own THEN 'loan_of_another_portfolio'
    END"""
    latest = latest_per_key(candidates, LOAN_KEY, ["row_id"]).join(
        existing, list(LOAN_KEY), "left"
    )
    resolved = materialize(with_columns(latest, reason=rejection_reason))

    accepted = _with_surrogate_keys(
        resolved.filter("reason IS NULL"), fact_table.read()
    )
    audit_columns = {
        "fecha_proceso": literal(settings.business_date),
        "usuario_proceso": literal(SCORED_PORTFOLIO),
    }
    facts = conform_to_schema(
        with_columns(accepted, **audit_columns, **amount_casts),
        FACT_PRESTAMOS_SCHEMA,
        COLUMN_DEFAULTS,
    )
    rejected = [
        with_columns(scored_loans.filter(f"NOT ({has_key})"), reason="'missing_key'"),
        resolved.filter("reason IS NOT NULL").selectExpr(
            *scored_loans.columns, "reason"
        ),
    ]
    run_in_parallel(
        spark,
        lambda: fact_table.replace_where(partitions, in_portfolio, facts),
        lambda: output.quarantine(
            "scored_loans", union_all(rejected), settings.batch_id
        ),
    )
    return resolved.selectExpr(
        *LOAN_KEY,
        "id_fecha_originacion",
        "id_cliente",
        "id_producto",
        "id_riesgo",
        "categoria_mora",
        "en_default",
        "estado_prestamo",
        "exposicion_en_default",
        "perdida_esperada",
    )


def loan_fact_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the initial load into the loan fact table, followed by new, late-arriving and reprocessed rows."""
    output = OutputFolder(spark, output_dir)
    loans = read_table(spark, data_dir, "fact_prestamos")
    fact_table = loan_fact_table(output)
    cutoff = literal(settings.periods.first_increment)
    batch_filters = {
        "initial_load": f"fecha_proceso < {cutoff}",
        "increment": f"fecha_proceso >= {cutoff}",
    }
    merge_reports = {
        name: fact_table.merge(loans.filter(condition))._asdict()
        for name, condition in batch_filters.items()
    }
    output.report(f"loan_fact_merge_{settings.stamp}", merge_reports)
    amount_columns = ("saldo_pendiente", "perdida_esperada", "provision_constituida")
    return cast_decimals_to_double(
        fact_table.read(),
        *LOAN_KEY,
        "id_prestamo",
        "id_cliente",
        "estado_prestamo",
        *amount_columns,
        "fecha_proceso",
    )


def payment_running_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the payment fact table and return each applied payment with its loan's running totals."""
    payments = build_payment_fact(read_table(spark, data_dir, "payment_feed"))
    stored = OutputFolder(spark, output_dir).store("fact_pagos", payments, "periodo")
    return cast_decimals_to_double(
        with_payment_totals(stored),
        "id_pago",
        "numero_prestamo",
        "numero_cuota",
        *_RUNNING_TOTALS,
    )


def provision_rollforward(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the monthly provision fact table with each loan's previous, required, booked and adjustment amounts."""
    provisions = build_provision_fact(
        read_table(spark, data_dir, "fact_prestamos"), settings.calendar
    )
    stored = OutputFolder(spark, output_dir).store(
        "fact_provisiones", provisions, "id_fecha"
    )
    amount_columns = (
        "provision_anterior",
        "provision_calculada",
        "provision_constituida",
        "ajuste_provision",
    )
    return cast_decimals_to_double(stored, *LOAN_KEY, *amount_columns)


def _with_surrogate_keys(loans: DataFrame, existing_facts: DataFrame) -> DataFrame:
    """Add the surrogate key ``id_prestamo``, reusing ``stored_id`` for reloaded rows.

    New IDs are negative and descend from below the lowest stored ID, to avoid collisions with the ascending IDs
    supplied by later batches.
    """
    min_id = existing_facts.selectExpr("least(min(id_prestamo), 0)").first()[0]
    new_loans = number_rows(
        loans.filter("stored_id IS NULL"), [], LOAN_KEY, "id_prestamo"
    )
    reloaded_loans = with_columns(
        loans.filter("stored_id IS NOT NULL"), id_prestamo="stored_id"
    )
    return union_all(
        [
            with_columns(new_loans, id_prestamo=f"{literal(min_id)} - id_prestamo"),
            reloaded_loans,
        ]
    )
