"""Tests for impairment, stress testing and alert rules, using cases that can be verified by hand."""

import json
import math
from datetime import date
from decimal import Decimal

import pytest

from creditloom.plans.regulatory import impairment, stress, unusual_operations
from creditloom.plans.regulatory.reports import regulatory_report
from creditloom.sources.schemas import (
    DIM_RIESGO_SCHEMA,
    FACT_PAGOS_SCHEMA,
    FACT_PRESTAMOS_SCHEMA,
)
from creditloom.sources.tables import read_table
from tests.helpers import create_df, loan, rows

AS_OF = date(2025, 12, 31)
POSITION = {
    "id_fecha": 20251231,
    "id_riesgo": 1,
    "probabilidad_default": "0.05",
    "perdida_dado_default": "0.5",
    "exposicion_en_default": 1000,
    "saldo_pendiente": 900,
    "tasa_interes": 12,
    "plazo_restante": 24,
}


def compute_expected_loss_iteratively(pd, lgd, exposure, horizon, remaining_months=24):
    hazard = 1 - (1 - pd) ** (1 / 12)
    survival_prob = 1.0
    loss = 0.0
    for month in range(horizon):
        loss += (
            survival_prob
            * hazard
            * lgd
            * exposure
            * (1 - month / remaining_months)
            / 1.01 ** (month + 1)
        )
        survival_prob *= 1 - hazard
    return loss


@pytest.fixture(scope="module")
def statement_layout(spark, tiny_dir):
    return read_table(spark, tiny_dir, "credit_lines").schema


def test_writes_one_nested_report_per_cutoff_date(spark, tiny_dir, tmp_path):
    metrics = regulatory_report(spark, tiny_dir, str(tmp_path)).collect()
    reports = [
        json.loads(file.read_text())
        for file in (tmp_path / "reports" / "regulatory").glob("*/*.json")
    ]
    metrics_by_date = {
        report["fecha_reporte"]: report["metricas"] for report in reports
    }
    assert len(reports) == len({row.fecha_corte for row in metrics})
    assert all(
        metrics_by_date[str(row.fecha_corte)][row.metrica][row.grupo] == row.valor
        for row in metrics
    )


def test_ifrs9_stages_and_expected_credit_losses(spark):
    histories = {
        "steady": [{}],
        "riskless": [{"probabilidad_default": 0, "tasa_interes": 0}],
        "doubled": [{"id_fecha": 20240131, "probabilidad_default": "0.025"}, {}],
        "doubled_but_safe": [
            {"id_fecha": 20240131, "probabilidad_default": "0.001"},
            {"probabilidad_default": "0.01"},
        ],
        "late": [{"dias_mora": 31}],
        "very_late": [{"dias_mora": 91}],
        "corrected": [
            {"fecha_proceso": date(2026, 1, 9), "en_default": True},
            {"fecha_proceso": date(2026, 1, 2)},
        ],
        "unscored": [
            {
                "probabilidad_default": "1.5",
                "perdida_dado_default": None,
                "exposicion_en_default": None,
            }
        ],
        "paid": [{"id_fecha": 20251130}, {"estado_prestamo": "PAGADO"}],
        "misdated": [{"id_fecha": 20250230}, {"id_fecha": 20260131}],
    }
    loan_rows = [
        row | {"numero_prestamo": name}
        for name, history in histories.items()
        for row in history
    ]
    loans_df = create_df(
        spark,
        FACT_PRESTAMOS_SCHEMA,
        [loan(i, **POSITION | row) for i, row in enumerate(loan_rows)],
    )
    band = {
        "id_riesgo": 1,
        "pd_minimo": Decimal("0.1"),
        "pd_maximo": Decimal("0.3"),
        "lgd_esperada": Decimal("0.4"),
    }
    staged_df = impairment.stage_loans(
        loans_df, create_df(spark, DIM_RIESGO_SCHEMA, [band]), AS_OF
    )
    actual = rows(
        staged_df, "numero_prestamo", "stage", "stage_reason", "expected_credit_loss"
    )
    assert {name: rest for name, *rest in actual} == {
        "steady": [
            1,
            "performing",
            pytest.approx(compute_expected_loss_iteratively(0.05, 0.5, 1000, 12)),
        ],
        "riskless": [1, "performing", 0],
        "doubled": [
            2,
            "pd_increase",
            pytest.approx(compute_expected_loss_iteratively(0.05, 0.5, 1000, 24)),
        ],
        "doubled_but_safe": [
            1,
            "performing",
            pytest.approx(compute_expected_loss_iteratively(0.01, 0.5, 1000, 12)),
        ],
        "late": [
            2,
            "overdue",
            pytest.approx(compute_expected_loss_iteratively(0.05, 0.5, 1000, 24)),
        ],
        "very_late": [3, "long_overdue", 500],
        "corrected": [3, "defaulted", 500],
        "unscored": [
            1,
            "performing",
            pytest.approx(compute_expected_loss_iteratively(0.2, 0.4, 900, 12)),
        ],
    }


def test_stress_projection_amortizes_exposure_and_accumulates_losses_quarterly(spark):
    loans_df = create_df(
        spark,
        FACT_PRESTAMOS_SCHEMA,
        [loan(1, **POSITION), loan(2, **POSITION, en_default=True)],
    )
    scenario = stress.Scenario("bad", (2.0, 3.0, 1.0), lgd_add_on=0.1, drawdown=1.0)
    actual = (
        stress.project_losses(stress.loan_pools(loans_df, AS_OF), AS_OF, [scenario])
        .orderBy("quarter_no")
        .collect()
    )
    surviving_exposure, total_loss = 1000.0, 0.0
    for quarter_idx, row in enumerate(actual):
        odds = scenario.odds_by_year[quarter_idx // 4] * 0.05 / 0.95
        hazard = 1 - (1 / (1 + odds)) ** 0.25
        performing_exposure = surviving_exposure * max(1 - quarter_idx / 8, 0)
        total_loss += performing_exposure * hazard * 0.6
        surviving_exposure *= 1 - hazard
        assert (row.performing_exposure, row.cumulative_loss) == pytest.approx(
            (performing_exposure, total_loss)
        )
    assert len(actual) == 12 and actual[-1].quarter_end == date(2028, 12, 31)


def test_credit_line_pools_use_observed_default_rate(spark, statement_layout):
    card = {"credit_line_type": "revolving", "credit_type": "credit_card", "grade": "B"}
    card |= {"credit_limit": 1000.0, "current_balance": 200.0}
    history = [
        card | {"account_id": account, "statement_date": date(2024, 6, 30)}
        for account in range(10)
    ]
    history[0]["ead_ratio"] = 0.9
    recent = [
        card | {"account_id": 1, "statement_date": day}
        for day in (date(2025, 11, 30), AS_OF, AS_OF)
    ]
    pools_df = stress.credit_line_pools(
        create_df(spark, statement_layout, history + history[:1] + recent), AS_OF
    )
    assert rows(pools_df, "pd", "lgd", "exposure", "extra_drawing") == [
        pytest.approx((0.1, 0.2, 800, 80))
    ]


def test_unknown_grades_are_pooled_separately(spark, statement_layout):
    statements = [
        {"account_id": i, "statement_date": AS_OF, "grade": grade}
        for i, grade in enumerate(["D", "X", None])
    ]
    assert rows(
        stress.credit_line_pools(create_df(spark, statement_layout, statements), AS_OF),
        "lgd",
    ) == [(0.4,), (0.4,)]


def test_positions_not_reported_for_a_quarter_are_marked_stale(spark):
    loans = [
        loan(i, **POSITION | {"id_fecha": date_key})
        for i, date_key in enumerate([20250930, 20251001])
    ]
    loans = create_df(spark, FACT_PRESTAMOS_SCHEMA, loans)
    staged_df = impairment.stage_loans(
        loans, create_df(spark, DIM_RIESGO_SCHEMA, []), AS_OF
    )
    assert rows(staged_df, "id_fecha", "is_stale") == [
        (20250930, True),
        (20251001, False),
    ]
    assert set(
        rows(
            stress.project_losses(stress.loan_pools(loans, AS_OF), AS_OF), "stale_share"
        )
    ) == {(0.5,)}


def test_builds_scenarios_from_macroeconomic_paths(spark):
    schema = "scenario string, quarter_no int, unemployment_change double, gdp_change double, house_price_change double"
    macro_df = create_df(
        spark,
        schema,
        [
            ("bad", 1, 0.0, 0.0, 5.0),
            ("bad", 4, 2.0, -4.0, -10.0),
            ("bad", 5, 1.0, 3.0, 0.0),
        ],
    )
    ((name, odds, *severities),) = (
        vars(scenario).values() for scenario in stress.build_scenarios(macro_df)
    )
    assert name == "bad" and (*odds, *severities) == pytest.approx(
        ((1 + math.exp(0.5)) / 2, 1, 0.06, 0.4)
    )


def test_stress_and_staging_invariants_hold_on_distorted_data(spark, distorted_dir):
    projected_pdf = stress.macro_stress_test(spark, distorted_dir).toPandas()
    losses = projected_pdf.pivot(
        index=["portfolio", "quarter_no"], columns="scenario", values="cumulative_loss"
    )
    assert len(losses) == 24 and (losses.baseline > 0).all()
    assert (losses.baseline < losses.adverse).all() and (
        losses.adverse < losses.severely_adverse
    ).all()

    staged_pdf = (
        impairment.ifrs9_staging(spark, distorted_dir)
        .toPandas()
        .dropna(subset="expected_credit_loss")
    )
    assert (
        staged_pdf.numero_prestamo.is_unique
        and staged_pdf.expected_credit_loss.between(0, staged_pdf.ead).all()
    )


def test_alert_rules_flag_only_matching_operations(
    spark, statement_layout, either_size
):
    # The payments and card transactions are synthetic test data.
    baseline_rows = [("steady", 20250101 + day, 100 + day, "BANCO") for day in range(8)]
    payment_rows = [
        *baseline_rows,
        ("steady", 20250120, 2000, "BANCO"),
        ("new", 20250101, 4000, "BANCO"),
        ("cash", 20250231, 5000, "EFECTIVO"),
        ("split", 20250105, 2600, "EFECTIVO"),
        ("split", 20250105, 2400, "EFECTIVO"),
        ("split", 20250106, 4999, "EFECTIVO"),
        ("SIN-ASIGNAR", 20250101, 9000, None),
        *[("SIN-ASIGNAR", 20250102, 1000, "EFECTIVO")] * 12,
    ]
    columns = ("numero_prestamo", "id_fecha_pago", "monto_total_pago", "canal_pago")
    payments = [
        dict(zip(columns, row), id_pago=i, estado_pago="APLICADO")
        for i, row in enumerate(payment_rows)
    ]
    payments += [
        payments[13],
        payments[10] | {"id_pago": 99, "estado_pago": "REVERSADO"},
    ]
    amounts_by_account = {1: [-700.0, 20.0, None], 2: [480.0] * 11}
    statements = [
        {
            "account_id": account,
            "statement_date": AS_OF,
            "transactions": [(AS_OF, amount) for amount in amounts],
        }
        for account, amounts in amounts_by_account.items()
    ]
    ledger_df = unusual_operations.build_operations_ledger(
        create_df(spark, FACT_PAGOS_SCHEMA, payments),
        create_df(spark, statement_layout, statements * 2),
    )
    assert rows(
        unusual_operations.flag_unusual_operations(ledger_df),
        "account",
        "reasons",
        "amount",
    ) == [
        ("1", "large_refund", -700),
        *[("2", "burst_of_operations", 480)] * 11,
        ("SIN-ASIGNAR", "large_unassigned", 9000),
        ("cash", "large_cash", 5000),
        ("split", "structured_cash", 2400),
        ("split", "structured_cash", 2600),
        ("steady", "out_of_profile", 2000),
    ]
