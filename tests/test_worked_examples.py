"""Test reports on small inputs against manually calculated expected results."""

import math
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditloom.cli import find_jobs
from tests.helpers import INPUT_TABLES, assert_same_rows, loan, write_table

PRODUCTS = [
    {"id_producto": n, "codigo_producto": f"P{n}", "linea_negocio": line}
    | dict.fromkeys(
        ("tipo_producto", "proposito_credito", "grado_credito", "categoria_riesgo"), "x"
    )
    for n, line in [(1, "retail"), (2, "retail"), (3, "homes")]
]
RISK_BANDS = [
    {
        "id_riesgo": n,
        "codigo_riesgo": f"R{n}",
        "grado_interno": grade,
        "categoria_regulatoria": grade,
    }
    | {
        "pd_minimo": Decimal(low),
        "pd_maximo": Decimal(high),
        "lgd_esperada": Decimal("0.4"),
    }
    for n, grade, low, high in [(1, "A", "0", "0.06"), (2, "B", "0.06", "1")]
]


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    """Run a job on the given rows with default dimensions. Other tables are empty and omitted columns are null."""

    def run_job(job_name, **tables):
        tables = {"dim_producto_credito": PRODUCTS, "dim_riesgo": RISK_BANDS} | tables
        for table_name in INPUT_TABLES:
            schema = pq.read_schema(f"{tiny_dir}/{table_name}.parquet")
            nullable_schema = pa.schema([field.with_nullable(True) for field in schema])
            write_table(
                tmp_path,
                table_name,
                pa.Table.from_pylist(tables.get(table_name, []), nullable_schema),
            )
        return find_jobs()[job_name](spark, str(tmp_path))

    return run_job


def table(columns, *values, **constants):
    """Build row dicts with the space-separated ``columns`` and a sequential ``row_id``."""
    return [
        {"row_id": n} | constants | dict(zip(columns.split(), row, strict=True))
        for n, row in enumerate(values)
    ]


def make_loan_rows(columns, *values, **constants):
    """Build rows for the loan fact table."""
    return [
        loan(row.pop("row_id"), **row) for row in table(columns, *values, **constants)
    ]


def make_payment_rows(*values):
    """Build payment rows from (id, loan number, date key, status, principal) tuples, with interest fixed at 1."""
    rows = ((*row[:4], Decimal(row[4]), Decimal(row[4] + 1)) for row in values)
    columns = "id_pago numero_prestamo id_fecha_pago estado_pago monto_capital monto_total_pago"
    return table(columns, *rows, monto_interes=Decimal(1))


def assert_column_values(result, columns, *expected):
    assert_same_rows(result.select(columns.split()).collect(), expected)


def test_executive_kpis(run):
    loans = make_loan_rows(
        "numero_prestamo estado_prestamo saldo_pendiente dias_mora en_default probabilidad_default perdida_esperada",
        ("a", "VIGENTE", 100, 30, False, "0.1", 10),
        ("a", "VENCIDO", 200, 31, None, "0.2", 20),
        ("b", "DEFAULT", 500, 91, True, None, None),
        ("c", "PAGADO", 999, 0, False, "0.5", 99),
        provision_constituida=4,
    )
    columns = "mes_nombre total_prestamos tasa_default_pct par_30_pct par_90_pct cobertura_provision_pct"
    result = run("executive_kpis", fact_prestamos=loans)
    assert_column_values(
        result,
        f"{columns} pd_promedio_ponderada roa_pct",
        ("January", 2, 33.33, 87.5, 62.5, 40.0, 0.0625, None),
    )


def test_product_performance(run):
    loans = make_loan_rows(
        "id_producto monto_original total_intereses_pagados dias_mora categoria_mora",
        *[
            (1, 300, 1, 0, "AL_DIA"),
            (2, 500, None, 45, "MORA_60"),
            (3, 0, 5, None, None),
            (9, 70, 7, 7, "MORA_30"),
        ],
    )
    columns = "linea_negocio total_prestamos dias_mora_promedio al_dia_count mora_60_count roa_producto"
    result = run("product_performance", fact_prestamos=loans)
    assert_column_values(
        result, columns, ("retail", 2, 22.5, 1, 1, 0.13), ("homes", 1, None, 0, 0, None)
    )


def test_vintage_age_counts_complete_months(run):
    loans = make_loan_rows(
        "id_fecha_originacion id_fecha estado_prestamo saldo_pendiente",
        (20230131, 20230228, "VIGENTE", 90),
        (20230131, 20230331, "PAGADO", 0),
        (20230331, 20230301, "VIGENTE", 100),
        (20230401, 20230301, "VIGENTE", 100),
        (20230401, 20230501, "VIGENTE", 25),
        (20230401, 20230601, "CASTIGADO", 25),
        monto_original=100,
    )
    assert_column_values(
        run("vintage_analysis", fact_prestamos=loans),
        "cohorte mes_observacion meses_vintage prestamos_cohorte factor_utilizacion_pct",
        *[
            ("2023-Q1", 2, 0, 1, 90.0),
            ("2023-Q1", 3, 2, 2, 50.0),
            ("2023-Q2", 5, 1, 1, 25.0),
        ],
    )


def test_risk_band_metrics(run):
    loans = make_loan_rows(
        "id_riesgo saldo_pendiente probabilidad_default perdida_esperada en_default",
        *[
            (1, 100, "0.02", 1, False),
            (2, 100, "0.7", 30, True),
            (2, 200, "0.8", 45, False),
            (9, 600, "1", 1, True),
        ],
    )
    columns = "id_riesgo participacion_exposure_pct pd_observada defaults_observados defaults_esperados el_rate_pct"
    result = run("risk_band_metrics", fact_prestamos=loans)
    assert_column_values(
        result, columns, (1, 25.0, 0.02, 0, 0, 1.0), (2, 75.0, 0.75, 1, 2, 25.0)
    )


def test_risk_trends_use_row_offsets_across_missing_months(run):
    later_dates = [
        20240531,
        20240630,
        20240731,
        20240831,
        20240930,
        20241031,
        20241130,
        20241231,
        20250131,
    ]
    loans = make_loan_rows(
        "id_fecha saldo_pendiente en_default",
        *[
            (20240131, 2_000_000, True),
            (20240229, 3_000_000, False),
            (20240329, 9, True),
            (20240430, 1_500_000, True),
        ],
        *((date_key, 1_000_000, False) for date_key in later_dates),
        (20250228, 5_000_000, False),
    )
    assert_column_values(
        run("risk_trends", fact_prestamos=loans).filter("mes <= 4"),
        "anio mes exposure_var_mom_millones tasa_default_ma3 tasa_default_var_yoy exposure_crecimiento_yoy_pct",
        *[
            (2024, 1, None, 100.0, None, None),
            (2024, 2, 1.0, 50.0, None, None),
            (2024, 4, -1.5, 66.67, None, None),
        ],
        *[(2025, 1, 0.0, 0.0, None, None), (2025, 2, 4.0, 0.0, -100.0, 150.0)],
    )


def test_period_balance_uses_latest_snapshot(run):
    loans = make_loan_rows(
        "numero_prestamo id_fecha saldo_pendiente",
        *[
            ("a", 20240115, 50),
            ("b", 20240131, 40),
            ("b", 20240229, 30),
            ("c", 20240430, 7),
        ],
    )
    assert_column_values(
        run("time_hierarchy_kpis", fact_prestamos=loans),
        "periodo prestamos_periodo id_fecha_cierre saldo_pendiente",
        *[
            ("2024-01", 2, 20240131, 40.0),
            ("2024-02", 1, 20240229, 30.0),
            ("2024-04", 1, 20240430, 7.0),
        ],
        *[
            ("2024-Q1", 2, 20240229, 30.0),
            ("2024-Q2", 1, 20240430, 7.0),
            ("2024", 3, 20240430, 7.0),
        ],
    )


def test_raroc_excludes_income_from_defaulted_loans(run):
    loans = make_loan_rows(
        "id_fecha saldo_pendiente en_default perdida_esperada capital_economico",
        *[
            (20240131, 1000, False, 10, 100),
            (20240229, 600, None, 5, 60),
            (20240229, 400, True, 25, 80),
        ],
        tasa_interes=10,
    )
    columns = (
        "linea_negocio n_months income expected_loss capital raroc unexpected_loss"
    )
    result = run("raroc_by_business_line", fact_prestamos=loans)
    assert_column_values(
        result, columns, ("retail", 2, 80.0, 20.0, 120.0, 0.5, math.sqrt(200))
    )


def test_default_curves_compound_observed_transition_probabilities(run):
    paths = {
        "a": ("VIGENTE", "VENCIDO", "DEFAULT"),
        "b": ("VIGENTE", "VIGENTE"),
        "c": ("VENCIDO", "PAGADO"),
    }
    rows = [
        (loan_id, *row)
        for loan_id, path in paths.items()
        for row in zip((20240131, 20240229, 20240331), path)
    ]
    loans = make_loan_rows(
        "numero_prestamo id_fecha estado_prestamo", *rows, id_fecha_originacion=20230101
    )
    assert_column_values(
        run("default_curve_projection", fact_prestamos=loans).filter(
            "start_state = 'VIGENTE' AND months_ahead <= 3"
        ),
        "months_ahead default_probability paid_probability",
        *[(1, 0.0, 0.0), (2, 0.25, 0.25), (3, 0.375, 0.375)],
    )


def test_roll_rates_sum_to_100_percent_per_opening_band(run):
    loans = make_loan_rows(
        "numero_prestamo id_fecha estado_prestamo dias_mora saldo_pendiente",
        *(
            (loan_id, 20240131, "VENCIDO", 10, balance)
            for loan_id, balance in zip("abcd", (10, 20, 30, 40))
        ),
        *[
            ("a", 20240229, "VIGENTE", 0, 5),
            ("b", 20240229, "VENCIDO", 40, 20),
            ("c", 20240229, "PAGADO", 0, 0),
        ],
        *[("b", 20240331, "CASTIGADO", 70, 20), ("d", 20240331, "VIGENTE", 0, 40)],
    )
    assert_column_values(
        run("arrears_roll_rates", fact_prestamos=loans),
        "cut_month from_band to_band loans_pct balance_pct",
        *[
            ("2024-01", "MORA_30", "AL_DIA", 25.0, 10.0),
            ("2024-01", "MORA_30", "MORA_60", 25.0, 20.0),
        ],
        *[
            ("2024-01", "MORA_30", "PAGADO", 25.0, 30.0),
            ("2024-01", "MORA_30", "NOT_REPORTED", 25.0, 40.0),
        ],
        *[
            ("2024-02", "AL_DIA", "NOT_REPORTED", 100.0, 100.0),
            ("2024-02", "MORA_60", "CASTIGADO", 100.0, 100.0),
        ],
    )


def test_rating_migrations_count_defaults_in_any_month(run):
    loans = make_loan_rows(
        "numero_prestamo id_fecha estado_prestamo id_riesgo",
        *(
            (loan_id, 20231231, "VIGENTE", 1)
            for loan_id in ("written off", "cured", "repaid", "no December", "gap")
        ),
        *[
            ("written off", 20240331, "DEFAULT", 2),
            ("written off", 20240630, "CASTIGADO", 2),
        ],
        *[
            ("cured", 20240331, "DEFAULT", 2),
            ("cured", 20241231, "VIGENTE", 1),
            ("repaid", 20240531, "PAGADO", 1),
        ],
        *[
            ("no December", 20241130, "VIGENTE", 1),
            ("no December", 20250131, "VIGENTE", 1),
        ],
        *[
            ("gap", 20241231, "VENCIDO", 2),
            ("old", 20231231, "DEFAULT", 2),
            ("old", 20240229, "CASTIGADO", 2),
        ],
    )
    assert_column_values(
        run("rating_migration_matrix", fact_prestamos=loans),
        "year from_grade to_grade loans loans_pct",
        *[
            (2024, "A", "DEFAULT", 2, 40.0),
            (2024, "A", "PAGADO", 1, 20.0),
            (2024, "A", "NOT_REPORTED", 1, 20.0),
        ],
        *[(2024, "A", "B", 1, 20.0), (2024, "DEFAULT", "CASTIGADO", 1, 100.0)],
    )


def test_largest_borrowers_aggregate_customer_versions_and_report_portfolio_share(run):
    customers = table("id_cliente codigo_cliente", (1, "ana"), (2, "ana"), (3, "bo"))
    loans = make_loan_rows(
        "id_cliente saldo_pendiente", (1, 20), (2, 25), (3, 30), (9, 25)
    )
    result = run("largest_borrowers", fact_prestamos=loans, dim_cliente=customers)
    columns = "ranking codigo_cliente share_pct cumulative_share_pct"
    assert_column_values(result, columns, (1, "ana", 45.0, 45.0), (2, "bo", 30.0, 75.0))


def test_loan_detail_keeps_rows_with_unmatched_product_and_risk_keys(run):
    loans = make_loan_rows(
        "id_fecha id_producto id_riesgo estado_prestamo",
        *[
            (20240131, 3, 2, "VIGENTE"),
            (20240115, 9, 9, "DEFAULT"),
            (20240231, 1, 1, "VIGENTE"),
        ],
        (20240131, 1, 1, "PAGADO"),
    )
    columns = "fecha es_fin_mes linea_negocio codigo_riesgo"
    result = run("loan_book_detail", fact_prestamos=loans)
    assert_column_values(
        result,
        columns,
        (date(2024, 1, 31), True, "homes", "R2"),
        (date(2024, 1, 15), False, None, None),
    )


def test_provision_backtest_uses_24_month_write_off_horizon(run):
    loans = make_loan_rows(
        "numero_prestamo id_fecha estado_prestamo id_riesgo saldo_pendiente provision_constituida",
        *[
            ("a", 20230131, "VIGENTE", 1, 90, 10),
            ("a", 20250131, "CASTIGADO", 1, 80, 0),
        ],
        *[
            ("b", 20230131, "VENCIDO", 1, 90, 30),
            ("b", 20250228, "CASTIGADO", 1, 70, 0),
        ],
        *[
            ("b", 20240131, "DEFAULT", 9, 90, None),
            ("b", 20250331, "CASTIGADO", 1, 5, 0),
        ],
    )
    assert_column_values(
        run("provision_backtest", fact_prestamos=loans),
        "*",
        ("2023-01", "A", 2, 1, 40.0, 80.0, 70.0, 0.5, True),
        ("2024-01", "UNRATED", 1, 1, 0.0, 70.0, 70.0, 0.0, False),
    )


def test_workout_recoveries_sum_payments_applied_after_default(run):
    loans = make_loan_rows(
        "numero_prestamo id_fecha estado_prestamo dias_mora saldo_pendiente",
        *[
            ("a", 20230215, "VENCIDO", 91, 200),
            ("a", 20250228, "CASTIGADO", 0, 1),
            ("a", 20250331, "PAGADO", 0, 0),
        ],
        *[
            ("b", 20250131, "DEFAULT", 0, 50),
            ("b", 20250228, "VIGENTE", 0, 40),
            ("c", 20250131, "VENCIDO", 90, 9),
        ],
    )
    payments = make_payment_rows(
        *[
            (1, "a", 20230215, "APLICADO", 99),
            (2, "a", 20230216, "APLICADO", 60),
            (2, "a", 20230216, "APLICADO", 60),
        ],
        *[
            (3, "a", 20250228, "APLICADO", -10),
            (4, "a", 20250301, "APLICADO", 99),
            (5, "a", 20240101, "REVERSADO", 99),
        ],
    )
    assert_column_values(
        run("workout_recoveries", fact_prestamos=loans, payment_feed=payments),
        "*",
        (
            "a",
            date(2023, 2, 15),
            date(2025, 2, 28),
            200.0,
            2,
            52.0,
            50.0,
            "CASTIGADO",
            0.75,
            True,
        ),
        (
            "b",
            date(2025, 1, 31),
            date(2027, 1, 31),
            50.0,
            0,
            0.0,
            0.0,
            "CURED",
            0.0,
            False,
        ),
    )


def test_band_recalibration_requires_at_least_30_defaults(run):
    defaults = [(f"a{n}", 0.06, 0.12345) for n in range(30)] + [
        (f"b{n % 29}", 0.0599, 0.9) for n in range(31)
    ]
    scored = table(
        "numero_prestamo pd_score loss_rate",
        *defaults,
        default_flag=1,
        fecha_corte=date(2024, 1, 31),
    )
    columns = "codigo_riesgo n_observations previous_lgd lgd_esperada merge_action"
    result = run("rating_scale_recalibration", scored_loans=scored)
    assert_column_values(
        result,
        columns,
        ("R1", 29, 0.4, 0.4, "kept"),
        ("R2", 30, 0.4, 0.1235, "updated"),
    )


def test_payments_are_reconciled_up_to_latest_snapshot(run):
    loans = make_loan_rows(
        "numero_prestamo id_fecha total_capital_pagado total_intereses_pagados",
        *[("a", 20240131, 10, 1), ("a", 20240229, 30, 2), ("b", 20240131, 5, None)],
    )
    payments = make_payment_rows(
        *[
            (1, "a", 20240110, "APLICADO", 10),
            (2, "a", 20240229, "APLICADO", 20),
            (2, "a", 20240229, "APLICADO", 20),
        ],
        *[
            (3, "a", 20240301, "APLICADO", 9),
            (4, "b", 20240101, "REVERSADO", 5),
            (5, "c", 20240101, "APLICADO", 7),
        ],
    )
    assert_column_values(
        run("payment_reconciliation", fact_prestamos=loans, payment_feed=payments),
        "numero_prestamo n_payments ledger_capital status",
        *[
            ("a", 2, 30.0, "matched"),
            ("b", 0, 0.0, "different"),
            ("c", 1, 7.0, "no_loan"),
        ],
    )


def test_orphaned_foreign_keys_are_reported_once(run):
    loans = make_loan_rows(
        "id_fecha id_fecha_originacion id_riesgo",
        (20240131, 20230101, 1),
        (20240231, 20221231, 7),
    )
    payments = make_payment_rows(
        *[(5, "a", 20280101, "REVERSADO", 1)] * 2, (6, "a", 20271231, "APLICADO", 1)
    )
    assert_column_values(
        run(
            "foreign_key_orphans",
            fact_prestamos=loans,
            payment_feed=payments,
            dim_cliente=[{"id_cliente": 1}],
        ),
        "fact_id column_name missing_key",
        *[
            (1, "id_fecha", 20240231),
            (1, "id_fecha_originacion", 20221231),
            (1, "id_riesgo", 7),
        ],
        (5, "id_fecha_pago", 20280101),
    )


def test_daily_trends_count_events_once_and_reset_month_to_date_totals(run):
    day1 = date(2025, 11, 29)
    day2 = date(2025, 11, 30)
    day3 = date(2025, 12, 1)
    feed = table(
        "loan_id snapshot_date default_flag status_final processing_timestamp",
        *[
            ("a", day1, 1, "Default", None),
            ("a", day1, 0, "Active", datetime(2025, 12, 5)),
        ],
        *[
            ("a", day2, 1, "Default", None),
            ("b", day2, 0, "Active", None),
            ("", day2, 1, "Default", None),
        ],
        *[("a", day3, 1, "Default", None), ("b", day3, 0, "Closed", None)],
    )
    assert_column_values(
        run("snapshot_daily_trends", snapshot_feed=feed),
        "snapshot_date default_rate new_loans new_defaults new_closures new_loans_mtd",
        *[(day1, 0.0, 1, 0, 0, 1), (day2, 0.5, 1, 1, 0, 2), (day3, 0.5, 0, 0, 1, 0)],
    )


def test_behavior_features_use_calendar_month_lookback(run):
    transactions = [
        {"posted_on": date(2024, 1, 21), "amount": amount}
        for amount in (-30.0, 10.0, None)
    ]
    credit_lines = table(
        "statement_date credit_limit current_balance utilization_rate transactions",
        *[
            (date(2024, 1, 31), 1000.0, 100.0, 0.1, transactions),
            (date(2024, 4, 30), 500.0, 300.0, 0.6, None),
        ],
        (date(2024, 5, 31), 500.0, 200.0, 0.4, []),
        account_id=1,
    )
    assert_column_values(
        run("ead_behavior_features", credit_lines=credit_lines * 2),
        "utilization_trend_3m balance_volatility limit_utilization_ratio credit_limit_changes"
        " transaction_frequency average_transaction_size days_since_last_transaction",
        *[
            (None, None, 0.1, 0, 2, 20.0, 10),
            (0.5, math.sqrt(20_000), 0.3, 1, 0, None, 100),
        ],
        (None, 100.0, 0.2, 1, 0, None, 131),
    )


def test_rolling_backtest_excludes_months_outside_window(run):
    scored = table(
        "fecha_corte pd_score default_flag",
        (date(2024, 1, 31), 0.2, 1),
        (date(2025, 1, 31), 0.3, 0),
    )
    scored += table(
        "fecha_corte pd_score default_flag",
        (date(2024, 2, 29), 0.4, 0),
        (date(2024, 2, 29), 0.9, 2),
    )
    assert_column_values(
        run("rolling_backtest", scored_loans=scored).filter(
            "window_end IN ('2024-01', '2024-12', '2025-01')"
        ),
        "model window_end n_rows mean_predicted mean_observed rmse",
        *[
            ("pd", "2024-01", 1, 0.2, 1.0, 0.8),
            ("pd", "2024-12", 2, 0.3, 0.5, math.sqrt(0.4)),
        ],
        ("pd", "2025-01", 2, 0.35, 0.0, math.sqrt(0.125)),
    )


def test_baselines_use_historical_data_and_fall_back_to_overall_mean(run):
    train_date = date(2024, 12, 31)
    test_date = date(2025, 1, 1)
    scored = table(
        "fecha_corte loan_grade fecha_originacion loss_rate",
        *[
            (train_date, "A", train_date, 0.2),
            (train_date, "B", train_date, 0.6),
            (test_date, "A", test_date, 0.1),
        ],
        lgd_score=0.15,
    )
    assert_column_values(
        run("benchmark_baselines", scored_loans=scored).filter("n_rows > 0"),
        "model predictor mae",
        *[("lgd", "model", 0.05), ("lgd", "grade_average", 0.1)],
        *[("lgd", "historical_average", 0.3), ("lgd", "vintage_average", 0.3)],
    )


def test_alerts_require_month_over_month_change_above_threshold(run):
    rates = {1: 0.4, 2: 0.42, 3: 0.5, 5: 0.9}
    scored = table(
        "fecha_corte loss_rate",
        *((date(2024, month, 1), rate) for month, rate in rates.items()),
    )
    assert_column_values(
        run("monitoring_alerts", scored_loans=scored).filter("alert"),
        "metric cut_month relative_change",
        *[
            ("average_lgd", "2024-03", 0.08 / 0.42),
            ("recovery_rate", "2024-03", -0.08 / 0.58),
        ],
    )


def test_pd_calibration_flags_band_with_excess_defaults_as_underestimated(run):
    loans = [
        ("a", 0.5, 0),
        ("a", 0.1, 1),
        ("b", 0.1, 1),
        ("c", 0.1, 0),
        ("d", 0.1, 0),
        ("e", 0.02, 0),
    ]
    scored = table(
        "numero_prestamo pd_score default_flag", *loans, fecha_corte=date(2024, 1, 31)
    )
    assert_column_values(
        run("pd_calibration_by_band", scored_loans=scored),
        "codigo_riesgo loans observed_defaults expected_defaults z_score underestimated",
        *[("R1", 1, 0, 0.02, -0.02 / 0.14, False), ("R2", 4, 2, 0.4, 1.6 / 0.6, True)],
    )


def test_score_drift_compares_distribution_with_baseline_year(run):
    baseline = date(2023, 6, 30)
    current = date(2024, 1, 1)
    scores = [
        (baseline, 0.1),
        (baseline, 0.9),
        (current, 0.1),
        *[(current, 0.9)] * 3,
        (date(2022, 12, 31), 0.1),
    ]
    result = run(
        "score_drift_psi",
        scored_loans=table("fecha_corte pd_score", *scores, lgd_score=0.5),
    )
    expected = [
        ("pd_score", math.log(3) / 4, True),
        ("lgd_score", 0.0, False),
        ("ead_score", 0.0, False),
    ]
    assert_column_values(result, "feature psi drift", *expected)


def test_downturn_lgd_uses_worst_year_meeting_minimum_default_count(run):
    repayments = (
        [(date(2021, 1, 1), 80.0)] * 10
        + [(date(2022, 1, 1), 40.0)] * 10
        + [(date(2023, 1, 1), 0.0)] * 5
    )
    common_fields = {
        "grade": "B",
        "loan_status": "Charged Off",
        "funded_amnt": 100.0,
        "recoveries": 0.0,
    }
    loan_tape = table(
        "last_pymnt_d total_rec_prncp",
        *repayments,
        (date(2024, 1, 1), 0.0),
        **common_fields,
    )
    assert_column_values(
        run("downturn_lgd", loan_tape=loan_tape), "*", ("B", 25, 0.52, 2022, 0.6, 0.65)
    )


def test_realized_ccf_is_drawdown_divided_by_undrawn_limit(run):
    common_fields = {
        "credit_line_type": "revolving",
        "credit_type": "credit_card",
        "statement_date": date(2024, 1, 31),
    }
    accounts = [
        (1, 1000.0, 200.0, 1.0),
        (2, 400.0, 200.0, 0.75),
        (3, 100.0, 100.0, 1.5),
        (4, 900.0, 0.0, None),
    ]
    credit_lines = table(
        "account_id credit_limit current_balance ead_ratio", *accounts, **common_fields
    )
    assert_column_values(
        run("ccf_backtest", credit_lines=credit_lines * 2),
        "*",
        (2024, "credit_card", 2, 1000.0, 0.9, 0.75, 0.85, True),
    )


def test_segments_overlap_and_exclude_nulls(run):
    applications = table(
        "loan_grade loan_int_rate cb_person_default_on_file person_income person_emp_length loan_status",
        *[
            ("A", 30.0, "Y", 200_000, 2, "Default"),
            ("C", None, "Y", 150_000, 3, "Non Default"),
        ],
        (None, 11.61, None, None, None, None),
    )
    assert_column_values(
        run("segment_profiles", applications=applications).filter(
            "dimension <> 'loan_grade'"
        ),
        "segment loans default_rate avg_income avg_risk_score",
        *[
            (name, 1, 1.0, 200_000.0, 140.0)
            for name in ("Riesgo Extremo", "Nuevo", "high_value", "high_risk")
        ],
        *[(name, 1, 0.0, 150_000.0, 80.0) for name in ("Alto Riesgo", "Junior")],
        ("Bajo Riesgo", 1, 0.0, None, 20.0),
    )
