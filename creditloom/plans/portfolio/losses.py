"""Realised credit losses: workout recoveries and backtesting of provisions against subsequent write-offs."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions import dates
from creditloom.functions import measures as m
from creditloom.functions.dates import Calendar
from creditloom.functions.numeric import clip, ratio, total
from creditloom.functions.sql import holds, literal, named, one_of, with_columns
from creditloom.operators.joins import lookup_join
from creditloom.plans.warehouse.facts import IS_APPLIED, build_monthly_panel
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.tables import cast_decimals_to_double, read_tables

WORKOUT_MONTHS = 24
UNRATED = "UNRATED"

_IS_DEFAULTED = holds(
    "en_default OR dias_mora > 90 OR estado_prestamo IN ('DEFAULT', 'CASTIGADO')"
)


def compare_provisions_to_losses(
    loans: DataFrame,
    rating_scale: DataFrame,
    as_of: date,
    calendar: Calendar = DEFAULTS.calendar,
) -> DataFrame:
    """Compare provisions on active loans with their subsequent write-offs, per month and regulatory category.

    A loan's loss is its balance at its first write-off within ``WORKOUT_MONTHS``. The shortfall is computed per
    loan before summing, so one loan's surplus does not offset another's loss.
    """
    columns = (
        "estado_prestamo",
        "id_riesgo",
        "saldo_pendiente",
        "coalesce(provision_constituida, 0) AS provision",
    )
    panel = build_monthly_panel(loans, replace(calendar, last_day=as_of), *columns)
    write_off = "if(estado_prestamo = 'CASTIGADO', struct(month, greatest(saldo_pendiente, 0) AS loss), NULL)"
    forward_window = f"PARTITION BY numero_prestamo ORDER BY month RANGE BETWEEN 1 FOLLOWING AND {WORKOUT_MONTHS} FOLLOWING"
    active_loans = with_columns(
        panel, loss=f"(min({write_off}) OVER ({forward_window})).loss"
    ).filter(m.IS_ACTIVE)

    rated = lookup_join(
        active_loans,
        rating_scale.select("id_riesgo", "categoria_regulatoria"),
        ["id_riesgo"],
    )
    measures = {
        "n_loans": "count(*)",
        "n_written_off": "count(loss)",
        "provisions": "sum(provision)",
        "realised_loss": total("loss"),
        "shortfall": "sum(greatest(coalesce(loss, 0) - provision, 0))",
    }
    groups = rated.fillna({"categoria_regulatoria": UNRATED}).groupBy(
        "month", "categoria_regulatoria"
    )
    return groups.agg(*named(**measures)).selectExpr(
        f"{dates.month_label('month')} AS cut_month",
        "categoria_regulatoria",
        *measures,
        f"{ratio('provisions', 'realised_loss')} AS coverage",
        f"month + {WORKOUT_MONTHS} <= {dates.month_index(literal(as_of))} AS window_complete",
    )


def compute_workout_recoveries(
    loans: DataFrame,
    payments: DataFrame,
    as_of: date,
    calendar: Calendar = DEFAULTS.calendar,
) -> DataFrame:
    """Compute each loan's recoveries, outcome and loss rate over the ``WORKOUT_MONTHS`` after its first default.

    Payments are pre-aggregated before the join to one row per loan and day, which limits skew on the join key.
    """
    columns = ("estado_prestamo", "saldo_pendiente", f"{_IS_DEFAULTED} AS is_defaulted")
    panel = build_monthly_panel(loans.filter(m.HAS_KNOWN_STATE), calendar, *columns)
    months_since_default = (
        "month - min(if(is_defaulted, month, NULL)) OVER (PARTITION BY numero_prestamo)"
    )
    workout_panel = with_columns(panel, months_in=months_since_default).filter(
        f"months_in BETWEEN 0 AND {WORKOUT_MONTHS}"
    )
    state_expr = f"CASE WHEN NOT {m.IS_ACTIVE} THEN estado_prestamo WHEN is_defaulted THEN 'DEFAULT' ELSE 'CURED' END"
    defaults = workout_panel.groupBy("numero_prestamo").agg(
        *named(
            default_date=dates.key_date("min(id_fecha)"),
            ead="min_by(saldo_pendiente, month)",
            outcome=f"max_by({state_expr}, month)",
        )
    )
    defaults = with_columns(
        defaults, workout_end=f"last_day(add_months(default_date, {WORKOUT_MONTHS}))"
    )

    applied_payments = payments.filter(
        f"{IS_APPLIED} AND {dates.is_valid_date_key('id_fecha_pago')}"
    )
    payment_amounts = applied_payments.select(
        "id_pago",
        "numero_prestamo",
        "id_fecha_pago",
        "monto_total_pago",
        "monto_capital",
    )
    daily_payments = payment_amounts.distinct().groupBy(
        "numero_prestamo", *named(paid_on=dates.key_date("id_fecha_pago"))
    )
    measures = {
        "n_payments": "count(*)",
        "collected": "sum(monto_total_pago)",
        "principal_recovered": "sum(monto_capital)",
    }
    in_workout_window = (
        f"paid_on > default_date AND paid_on <= least(workout_end, {literal(as_of)})"
    )
    payments_by_loan = defaults.join(
        daily_payments.agg(*named(**measures)), "numero_prestamo", "left"
    ).groupBy(defaults.columns)
    unrecovered_share = clip(f"1 - {ratio('principal_recovered', 'ead')}", 0.0, 1.0)
    return payments_by_loan.agg(
        *named(
            **{
                name: total(f"if({in_workout_window}, {name}, NULL)")
                for name in measures
            }
        )
    ).selectExpr(
        *(
            "numero_prestamo",
            "default_date",
            "workout_end",
            "ead",
            *measures,
            "outcome",
        ),
        f"CASE WHEN ead > 0 THEN if(outcome = 'CURED', 0D, {unrecovered_share}) END AS loss_rate",
        f"{one_of('outcome', m.CLOSED_STATES)} OR workout_end <= {literal(as_of)} AS is_final",
    )


def provision_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each month's provisions with write-offs on the same loans over the next two years."""
    loans, rating_scale = read_tables(spark, data_dir, "fact_prestamos", "dim_riesgo")
    return cast_decimals_to_double(
        compare_provisions_to_losses(
            loans, rating_scale, settings.business_date, settings.calendar
        )
    )


def workout_recoveries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each defaulted loan's cash collected, outcome and realised loss rate over a two-year workout."""
    loans, payments = read_tables(spark, data_dir, "fact_prestamos", "payment_feed")
    return cast_decimals_to_double(
        compute_workout_recoveries(
            loans, payments, settings.business_date, settings.calendar
        )
    )
