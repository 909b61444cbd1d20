"""IFRS 9-style impairment staging and expected credit losses (ECL)."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.dates import date_key, is_valid_date_key
from creditloom.functions.measures import (
    IS_ACTIVE,
    LATEST_CORRECTION_ORDER,
    LATEST_SNAPSHOT_ORDER,
)
from creditloom.functions.sql import literal, map_lookup, named, with_columns
from creditloom.operators.dedupe import prefer_smallest, max_by_precedence
from creditloom.operators.joins import lookup_join
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.tables import read_tables

# A position that has not been reported for this many months may no longer be open.
STALE_MONTHS = 3

_HAS_PD = "probabilidad_default BETWEEN 0 AND 1"
_POSITION_COLUMNS = (
    "id_fecha",
    "id_riesgo",
    "estado_prestamo",
    "en_default",
    "dias_mora",
    "plazo_restante",
    "tasa_interes",
    "saldo_pendiente",
    "probabilidad_default",
    "perdida_dado_default",
    "exposicion_en_default",
    "provision_constituida",
)


@dataclass(frozen=True)
class StagingPolicy:
    """Thresholds for credit impairment and for a significant increase in credit risk (SICR).

    SICR applies if the loan is more than ``watch_days`` past due, or if its PD is at least ``pd_multiple`` times
    the first recorded PD and above ``low_risk_pd``.
    """

    impaired_days: int = 90
    watch_days: int = 30
    pd_multiple: float = 2.0
    low_risk_pd: float = 0.01


STANDARD_POLICY = StagingPolicy()


def open_positions(loans: DataFrame, as_of: date) -> DataFrame:
    """Return the latest record up to ``as_of`` for each open loan, with its first valid PD as ``initial_pd``.

    Records at least ``STALE_MONTHS`` old are flagged ``is_stale`` but kept, as there is no evidence the loan closed.
    """
    history = loans.filter(
        f"{is_valid_date_key('id_fecha')} AND id_fecha <= {date_key(literal(as_of))}"
    )
    first_pd = max_by_precedence(
        ["probabilidad_default"],
        [prefer_smallest("id_fecha"), *LATEST_CORRECTION_ORDER],
    )
    positions = history.groupBy("numero_prestamo").agg(
        *named(
            last=max_by_precedence(_POSITION_COLUMNS, LATEST_SNAPSHOT_ORDER),
            first=f"{first_pd} FILTER (WHERE {_HAS_PD})",
        )
    )
    is_stale = (
        f"last.id_fecha <= {date_key(f'add_months({literal(as_of)}, -{STALE_MONTHS})')}"
    )
    return positions.selectExpr(
        "numero_prestamo",
        "last.*",
        "first.probabilidad_default AS initial_pd",
        f"{is_stale} AS is_stale",
    ).filter(IS_ACTIVE)


def discounted_default_share(
    annual_pd: str, annual_rate_pct: str, remaining_months: str, horizon: str
) -> str:
    """Build SQL for the present value of exposure defaulting within ``horizon`` months, per unit of current exposure.

    Assumes a constant monthly hazard rate and straight-line amortisation over ``remaining_months``, and discounts
    at the loan's interest rate.
    """
    survival = f"pow(1 - {annual_pd}, 1 / 12)"
    discount_factor = f"(1 / (1 + greatest(double({annual_rate_pct}), 0D) / 1200))"
    decay = f"({survival} * {discount_factor})"
    # Closed-form sums of decay^m and m * decay^m over months m. They can be undefined only when the PD is zero.
    geometric_sum = f"try_divide(1 - pow({decay}, {horizon}), 1 - {decay})"
    weighted_sum = f"try_divide({decay} * {geometric_sum} - {horizon} * pow({decay}, {horizon}), 1 - {decay})"
    return f"((1 - {survival}) * {discount_factor} * coalesce({geometric_sum} - {weighted_sum} / {remaining_months}, 0D))"


def stage_loans(
    loans: DataFrame,
    rating_scale: DataFrame,
    as_of: date,
    policy: StagingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return one row per open loan with its impairment stage, staging reason and expected credit loss.

    Stage 1 uses 12-month ECL, stage 2 uses lifetime ECL, and stage 3 treats the loan as already in default.
    A missing or out-of-range PD or LGD falls back to the loan's rating band; without that fallback no loss
    can be estimated.
    """
    bands = rating_scale.selectExpr(
        "id_riesgo",
        "codigo_riesgo",
        "(pd_minimo + pd_maximo) / 2 AS band_pd",
        "lgd_esperada",
    )
    rated = with_columns(
        lookup_join(open_positions(loans, as_of), bands, ["id_riesgo"]),
        current_pd=f"if({_HAS_PD}, probabilidad_default, band_pd)",
        lgd="double(if(perdida_dado_default BETWEEN 0 AND 1, perdida_dado_default, lgd_esperada))",
        ead="double(greatest(coalesce(exposicion_en_default, saldo_pendiente), 0))",
        months_left="greatest(plazo_restante, 1)",
    )
    reason = f"""CASE
        WHEN en_default OR estado_prestamo = 'DEFAULT' THEN 'defaulted'
        WHEN dias_mora > {policy.impaired_days} THEN 'long_overdue'
        WHEN dias_mora > {policy.watch_days} THEN 'overdue'
        WHEN current_pd >= {policy.pd_multiple} * initial_pd AND current_pd > {policy.low_risk_pd} THEN 'pd_increase'
        ELSE 'performing'
    END"""
    staged = with_columns(
        with_columns(rated, stage_reason=reason),
        stage=map_lookup(
            "stage_reason",
            {"defaulted": 3, "long_overdue": 3, "overdue": 2, "pd_increase": 2},
            1,
        ),
    )
    staged = with_columns(
        staged, horizon_months="if(stage = 1, least(months_left, 12), months_left)"
    )
    default_share = discounted_default_share(
        "double(current_pd)", "tasa_interes", "months_left", "horizon_months"
    )
    return with_columns(
        staged, expected_credit_loss=f"lgd * ead * if(stage = 3, 1D, {default_share})"
    ).selectExpr(
        "numero_prestamo",
        "id_fecha",
        "is_stale",
        "codigo_riesgo",
        "stage",
        "stage_reason",
        "if(stage = 1, '12_month', 'lifetime') AS ecl_basis",
        "horizon_months",
        "double(initial_pd) AS initial_pd",
        "double(current_pd) AS current_pd",
        "lgd",
        "ead",
        "expected_credit_loss",
        "expected_credit_loss - coalesce(provision_constituida, 0) AS provision_shortfall",
    )


def ifrs9_staging(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each open loan an impairment stage and a 12-month or lifetime expected credit loss."""
    return stage_loans(
        *read_tables(spark, data_dir, "fact_prestamos", "dim_riesgo"),
        settings.business_date,
    )
