"""Data quality checks for constraints, foreign keys and business rules, which file storage does not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.dates import Calendar
from creditloom.functions.measures import LATEST_SNAPSHOT_ORDER
from creditloom.functions.numeric import percent, percent_above, percent_below, total
from creditloom.functions.sql import (
    any_of,
    literal,
    named,
    concat_matching_names,
    named_struct,
    explode_structs,
    with_columns,
)
from creditloom.operators.dedupe import latest_per_key
from creditloom.operators.imputation import has_missing
from creditloom.operators.joins import lookup_join
from creditloom.operators.reshape import union_all
from creditloom.operators.rules import MaxLength, NotNull, Unique, check_rules
from creditloom.plans.warehouse.facts import IS_APPLIED
from creditloom.session import run_in_parallel
from creditloom.settings import DEFAULTS, LimitSettings, Settings
from creditloom.sources.output import OutputFolder
from creditloom.sources.tables import cast_decimals_to_double, read_tables

CONSTRAINTS = {
    "dim_cliente": (
        Unique(("id_cliente",)),
        Unique(("codigo_cliente", "version")),
        MaxLength("codigo_cliente", 50),
        MaxLength("region", 50),
        MaxLength("ciudad", 50),
    ),
    "dim_producto_credito": (Unique(("codigo_producto",)),),
    "dim_riesgo": (Unique(("codigo_riesgo",)),),
    "fact_prestamos": (
        Unique(("id_prestamo",)),
        Unique(("numero_prestamo", "id_fecha")),
        MaxLength("numero_prestamo", 50),
        MaxLength("usuario_proceso", 50),
    ),
    "payment_feed": (
        Unique(("id_pago",)),
        Unique(("numero_prestamo", "numero_cuota")),
        MaxLength("canal_pago", 30),
    ),
    "customer_updates": (
        NotNull("codigo_cliente"),
        NotNull("edad"),
        NotNull("ingreso_anual"),
        NotNull("segmento_cliente"),
        NotNull("tipo_vivienda"),
    ),
}

DIMENSION_TABLES = ("dim_cliente", "dim_producto_credito", "dim_riesgo")
DIMENSION_KEYS = ("id_cliente", "id_producto", "id_riesgo")
RISK_PARAMETERS = (
    "probabilidad_default",
    "perdida_dado_default",
    "exposicion_en_default",
    "perdida_esperada",
)
VIOLATIONS = {
    "bad_pd": "probabilidad_default NOT BETWEEN 0 AND 1",
    "bad_lgd": "perdida_dado_default NOT BETWEEN 0 AND 1",
    "bad_amount": "monto_original <= 0 OR saldo_pendiente < 0",
    "el_mismatch": "abs(perdida_esperada - probabilidad_default * perdida_dado_default * exposicion_en_default) > 0.01",
    "provision_over_el": "provision_constituida > perdida_esperada",
    "orphan_rows": has_missing([f"found_{key}" for key in DIMENSION_KEYS]),
    "bad_customer_dates": "customer_ends_early",
}


def with_foreign_key_checks(
    loans: DataFrame, customers: DataFrame, products: DataFrame, rating_scale: DataFrame
) -> DataFrame:
    """Add a ``found_<key>`` flag per dimension (null if the key is unmatched) and ``customer_ends_early``."""
    customer_lookup = customers.selectExpr(
        "id_cliente",
        "true AS found_id_cliente",
        "fecha_fin < fecha_inicio AS customer_ends_early",
    )
    joined = lookup_join(loans, customer_lookup, ["id_cliente"])
    joined = lookup_join(
        joined,
        products.selectExpr("id_producto", "true AS found_id_producto"),
        ["id_producto"],
    )
    return lookup_join(
        joined,
        rating_scale.selectExpr("id_riesgo", "true AS found_id_riesgo"),
        ["id_riesgo"],
    )


def evaluate_quality_gate(
    checked_loans: DataFrame, limits: LimitSettings = DEFAULTS.limits
) -> DataFrame:
    """Count rule violations per snapshot date and flag whether each snapshot ``passed``.

    Expects the output of ``with_foreign_key_checks``.
    """
    counts = checked_loans.groupBy("id_fecha").agg(
        *named(
            n_rows="count(*)",
            incomplete_rows=f"count_if({has_missing(RISK_PARAMETERS)})",
            **{
                name: f"count_if({violation})" for name, violation in VIOLATIONS.items()
            },
            invalid_rows=f"count_if({any_of(VIOLATIONS.values())})",
        )
    )
    fails_completeness = percent_below(
        "n_rows - incomplete_rows", "n_rows", limits.completeness
    )
    fails_validity = percent_above("invalid_rows", "n_rows", limits.invalid_rows)
    return with_columns(
        counts,
        completeness_pct=percent("n_rows - incomplete_rows", "n_rows"),
        invalid_pct=percent("invalid_rows", "n_rows"),
        passed=f"NOT ({fails_completeness} OR {fails_validity})",
    )


def reconcile_payments(
    loans: DataFrame, payments: DataFrame, calendar: Calendar = DEFAULTS.calendar
) -> DataFrame:
    """Compare the principal and interest paid in each loan's latest snapshot with applied payments up to that date.

    Payments are pre-aggregated by loan and day to limit join skew. The suspense account, which collects all
    unassigned payments, then contributes at most one row per day.
    """
    reported_totals = loans.filter(calendar.contains("id_fecha")).selectExpr(
        "numero_prestamo",
        *LATEST_SNAPSHOT_ORDER,
        "coalesce(total_capital_pagado, 0) AS reported_capital",
        "coalesce(total_intereses_pagados, 0) AS reported_interest",
    )
    applied_payments = payments.filter(IS_APPLIED).selectExpr(
        "id_pago", "numero_prestamo", "id_fecha_pago", "monto_capital", "monto_interes"
    )
    daily_totals = (
        applied_payments.distinct()
        .groupBy("numero_prestamo", "id_fecha_pago")
        .agg(
            *named(
                payments="count(*)",
                capital="sum(monto_capital)",
                interest="sum(monto_interes)",
            )
        )
    )

    def sum_to_date(column: str) -> str:
        return total(f"if(id_fecha_pago > id_fecha, NULL, {column})")

    joined = latest_per_key(
        reported_totals, ["numero_prestamo"], LATEST_SNAPSHOT_ORDER
    ).join(daily_totals, "numero_prestamo", "full")
    ledger = joined.groupBy(
        "numero_prestamo", "id_fecha", "reported_capital", "reported_interest"
    ).agg(
        *named(
            n_payments=sum_to_date("payments"),
            ledger_capital=sum_to_date("capital"),
            ledger_interest=sum_to_date("interest"),
        )
    )
    status = """CASE
        WHEN id_fecha IS NULL THEN 'no_loan'
        WHEN reported_capital = ledger_capital AND reported_interest = ledger_interest THEN 'matched'
        ELSE 'different'
    END"""
    return with_columns(ledger, status=status)


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of the warehouse's uniqueness, not-null and length constraints."""
    tables = read_tables(spark, data_dir, *CONSTRAINTS)
    return union_all(
        check_rules(table, rules).selectExpr(f"{literal(name)} AS table_name", "*")
        for table, (name, rules) in zip(tables, CONSTRAINTS.items())
    )


def foreign_key_orphans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per fact row and unmatched foreign key (date, customer, product or rating band)."""
    loans, payments, *dimensions = read_tables(
        spark, data_dir, "fact_prestamos", "payment_feed", *DIMENSION_TABLES
    )
    loan_keys = loans.selectExpr(
        "id_prestamo", "id_fecha", "id_fecha_originacion", *DIMENSION_KEYS
    )

    def build_date_orphan_conditions(*columns: str) -> dict[str, str]:
        return {name: f"NOT {settings.calendar.contains(name)}" for name in columns}

    orphan_conditions = {key: f"found_{key} IS NULL" for key in DIMENSION_KEYS}
    orphan_conditions |= build_date_orphan_conditions(
        "id_fecha", "id_fecha_originacion"
    )
    loan_orphans = _find_orphan_rows(
        with_foreign_key_checks(loan_keys, *dimensions),
        "fact_prestamos",
        "id_prestamo",
        orphan_conditions,
    )
    payment_orphans = _find_orphan_rows(
        payments,
        "payment_feed",
        "id_pago",
        build_date_orphan_conditions("id_fecha_pago"),
    )
    return loan_orphans.union(payment_orphans.distinct())


def warehouse_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check each loan snapshot for completeness and validity, and save invalid rows with the rules they failed.

    ``data_dir`` may contain an input batch or a built warehouse.
    """
    loans, *dimensions = read_tables(
        spark, data_dir, "fact_prestamos", *DIMENSION_TABLES
    )
    return run_quality_gate(
        OutputFolder(spark, output_dir), loans, dimensions, settings
    )


def run_quality_gate(
    output: OutputFolder,
    loans: DataFrame,
    dimensions: Sequence[DataFrame],
    settings: Settings,
) -> DataFrame:
    """Write the results of ``evaluate_quality_gate`` and quarantine invalid loan rows.

    ``dimensions`` must follow the order of ``DIMENSION_TABLES``.
    """
    checked_loans = with_foreign_key_checks(loans, *dimensions)
    invalid_loans = checked_loans.filter(any_of(VIOLATIONS.values())).selectExpr(
        *loans.columns,
        f"{concat_matching_names(VIOLATIONS)} AS failed_rules",
        "'invalid_row' AS reason",
    )
    results, _ = run_in_parallel(
        output.spark,
        lambda: output.store(
            "quality_gate", evaluate_quality_gate(checked_loans, settings.limits)
        ),
        lambda: output.quarantine("fact_prestamos", invalid_loans, settings.batch_id),
    )
    return results


def payment_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the principal and interest that the servicer reports for each loan with the payment ledger."""
    loans, payments = read_tables(spark, data_dir, "fact_prestamos", "payment_feed")
    return cast_decimals_to_double(
        reconcile_payments(loans, payments, settings.calendar)
    )


def _find_orphan_rows(
    facts: DataFrame, table_name: str, id_column: str, orphan_conditions: dict[str, str]
) -> DataFrame:
    key_checks = explode_structs(
        named_struct(
            column_name=literal(name),
            missing_key=f"bigint({name})",
            is_broken=condition,
        )
        for name, condition in orphan_conditions.items()
    )
    exploded = facts.filter(any_of(orphan_conditions.values())).selectExpr(
        f"'{table_name}' AS table_name", f"{id_column} AS fact_id", key_checks
    )
    return exploded.filter("is_broken").drop("is_broken")
