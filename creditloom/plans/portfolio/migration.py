"""Loan and customer migration: default curves, roll rates, rating migrations and point-in-time segments."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions import dates
from creditloom.functions import measures as m
from creditloom.functions.bands import ARREARS, UNKNOWN
from creditloom.functions.dates import Calendar
from creditloom.functions.numeric import percent, ratio, total
from creditloom.functions.sql import literal, named, one_of, named_struct, with_columns
from creditloom.functions.windows import share_of_total
from creditloom.operators.dimensions import with_version_as_of
from creditloom.operators.joins import lookup_join
from creditloom.plans.warehouse.facts import build_monthly_panel
from creditloom.plans.warehouse.views import month_end_book
from creditloom.session import materialize
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.tables import cast_decimals_to_double, read_table, read_tables

OPEN_STATES = ("VIGENTE", "VENCIDO")
FINAL_STATES = ("DEFAULT", "PAGADO")
PROJECTED_MONTHS = 60
NOT_REPORTED = "NOT_REPORTED"

_SEGMENT_COLUMNS = ("segmento_cliente", "bracket_ingreso")


def monthly_transitions(panel: DataFrame, state_column: str) -> DataFrame:
    """Add ``next_state`` to a monthly panel, keeping only rows whose loan also appears in the next calendar month."""
    loan_window = "OVER (PARTITION BY numero_prestamo ORDER BY month)"
    transitions = with_columns(
        panel,
        next_state=f"lead({state_column}) {loan_window}",
        _next_month=f"lead(month) {loan_window}",
    )
    return transitions.filter("_next_month = month + 1").drop("_next_month")


def default_curves(
    loans: DataFrame,
    calendar: Calendar = DEFAULTS.calendar,
    months: int = PROJECTED_MONTHS,
) -> DataFrame:
    """Project monthly cumulative default and payoff probabilities per origination quarter with a Markov chain.

    The panel is aggregated to one row of transition probabilities per cohort, so the chain is evaluated within a row.
    """
    origination_column = "id_fecha_originacion"
    states = OPEN_STATES + FINAL_STATES
    eligible_loans = loans.filter(
        f"{m.IS_ACTIVE_OR_PAID} AND {calendar.contains(origination_column)}"
    )
    transitions = monthly_transitions(
        build_monthly_panel(
            eligible_loans, calendar, "estado_prestamo", origination_column
        ),
        "estado_prestamo",
    )

    def build_transition_expr(from_state: str, to_state: str) -> str:
        is_from_state = f"estado_prestamo = '{from_state}'"
        observed_rate = ratio(
            f"count_if({is_from_state} AND next_state = '{to_state}')",
            f"count_if({is_from_state})",
        )
        return f"coalesce({observed_rate}, {float(from_state == to_state)}D)"

    cohort = dates.quarter_label(
        dates.key_year(origination_column), dates.key_quarter(origination_column)
    )
    probabilities = transitions.groupBy(*named(cohorte=cohort)).agg(
        *named(
            **{
                f"{start}_{end}": build_transition_expr(start, end)
                for start in OPEN_STATES
                for end in states
            }
        )
    )
    horizons = with_columns(
        probabilities, start_state=f"explode({literal(OPEN_STATES)})"
    )
    horizons = with_columns(horizons, months_ahead=f"explode(sequence(1, {months}))")

    def build_next_probability_expr(to_state: str) -> str:
        inflows = [
            f"now.{from_state} * {from_state}_{to_state}" for from_state in OPEN_STATES
        ]
        return " + ".join(
            [f"now.{to_state}", *inflows] if to_state in FINAL_STATES else inflows
        )

    initial_distribution = named_struct(
        **{state: f"if(start_state = '{state}', 1D, 0D)" for state in states}
    )
    next_distribution = named_struct(
        **{state: build_next_probability_expr(state) for state in states}
    )
    chain = f"aggregate(sequence(1, months_ahead), {initial_distribution}, (now, _) -> {next_distribution})"
    return with_columns(horizons, chain=chain).selectExpr(
        "cohorte",
        "start_state",
        "months_ahead",
        "least(chain.DEFAULT, 1D) AS default_probability",
        "least(chain.PAGADO, 1D) AS paid_probability",
    )


def roll_rates(loans: DataFrame, calendar: Calendar = DEFAULTS.calendar) -> DataFrame:
    """Compute monthly roll rates, by loan count and balance, from each arrears band to a band or closed state.

    A loan without a row in the next month is ``NOT_REPORTED``, so the flows out of a band sum to its total.
    The latest month is excluded because it has no following month yet.
    """
    band = f"if({m.IS_ACTIVE}, {ARREARS.of('dias_mora')}, estado_prestamo)"
    columns = ("saldo_pendiente", f"{m.IS_ACTIVE} AS is_active", f"{band} AS from_band")
    panel = build_monthly_panel(loans.filter(m.HAS_KNOWN_STATE), calendar, *columns)
    transitions = with_columns(
        panel,
        next_state=f"coalesce({_next_period_value('from_band', 'month')}, '{NOT_REPORTED}')",
    )
    flows = transitions.filter("is_active").groupBy("month", "from_band", "next_state")
    flows = with_columns(
        flows.agg(*named(loans="count(*)", balance=m.BALANCE)),
        last_month="max(month) OVER ()",
    )
    return flows.filter("month < last_month").select(
        *named(
            cut_month=dates.month_label("month"),
            from_band="from_band",
            to_band="next_state",
            loans="loans",
            balance="double(balance)",
            loans_pct=share_of_total("loans", ["month", "from_band"]),
            balance_pct=share_of_total("balance", ["month", "from_band"]),
        )
    )


def grade_migrations(
    loans: DataFrame, rating_scale: DataFrame, calendar: Calendar = DEFAULTS.calendar
) -> DataFrame:
    """Compute annual migrations between internal grades for loans that were open the previous December.

    A performing loan that defaults or is written off in any month migrates to ``DEFAULT``, even if it later cures.
    Any other loan, including one that starts in default, migrates to its December grade, to ``PAGADO`` or
    ``CASTIGADO`` if closed, or otherwise to ``NOT_REPORTED``. Years without a December snapshot are incomplete
    and excluded.
    """
    panel = build_monthly_panel(
        loans.filter(m.HAS_KNOWN_STATE), calendar, "id_riesgo", "estado_prestamo"
    )
    graded = lookup_join(
        panel, rating_scale.select("id_riesgo", "grado_interno"), ["id_riesgo"]
    )
    grade = f"if({one_of('estado_prestamo', OPEN_STATES)}, coalesce(grado_interno, '{UNKNOWN}'), estado_prestamo)"
    yearly_grades = graded.groupBy(
        "numero_prestamo", *named(year=f"{dates.key_year('id_fecha')} + 1")
    ).agg(
        *named(
            from_grade=f"max_by(if(month % 12 = 11 OR NOT {m.IS_ACTIVE}, {grade}, '{NOT_REPORTED}'), month)",
            has_defaulted="bool_or(estado_prestamo IN ('DEFAULT', 'CASTIGADO'))",
        )
    )
    to_grade = f"""CASE
        WHEN from_grade <> 'DEFAULT' AND {_next_period_value("has_defaulted", "year")} THEN 'DEFAULT'
        ELSE coalesce({_next_period_value("from_grade", "year")}, '{NOT_REPORTED}')
    END"""
    is_closed_or_unreported = one_of("from_grade", (*m.CLOSED_STATES, NOT_REPORTED))
    migrations = with_columns(yearly_grades, to_grade=to_grade).filter(
        f"NOT {is_closed_or_unreported}"
    )
    counts = with_columns(
        migrations.groupBy("year", "from_grade", "to_grade").agg(
            *named(loans="count(*)")
        ),
        loans_pct=share_of_total("loans", ["year", "from_grade"]),
        has_ended="count(*) OVER (ORDER BY year RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING) > 0",
    )
    return counts.filter("has_ended").drop("has_ended")


def point_in_time_segments(portfolio: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate the portfolio by cutoff date and each customer's segment as of that date, rather than at booking.

    Facts are pre-aggregated by customer and date, so even the largest customer has one row per cutoff date.
    """
    customer_totals = portfolio.groupBy("id_fecha", "id_cliente").agg(
        *named(
            n_rows="count(*)",
            defaults=m.DEFAULT_COUNT,
            balance=m.BALANCE,
            loss=m.EXPECTED_LOSS,
        )
    )
    booked_segments = customers.selectExpr(
        "id_cliente",
        "codigo_cliente",
        *(f"{name} AS booked_{name}" for name in _SEGMENT_COLUMNS),
    )
    dated_totals = materialize(
        with_columns(
            customer_totals.join(booked_segments, "id_cliente", "left"),
            fecha=dates.key_date("id_fecha"),
        )
    )
    segmented_totals = with_version_as_of(
        dated_totals,
        customers,
        "codigo_cliente",
        "fecha",
        ["id_cliente", *_SEGMENT_COLUMNS],
        "valid",
    )
    has_migrated = " OR ".join(
        f"valid.{name} <> booked_{name}" for name in _SEGMENT_COLUMNS
    )
    segment_keys = named(
        **{name: f"coalesce(valid.{name}, '{UNKNOWN}')" for name in _SEGMENT_COLUMNS}
    )
    return segmented_totals.groupBy("id_fecha", *segment_keys).agg(
        *named(
            n_rows="sum(n_rows)",
            total_clientes="count(DISTINCT codigo_cliente)",
            saldo_pendiente="sum(balance)",
            perdida_esperada=total("loss"),
            tasa_default_pct=percent("sum(defaults)", "sum(n_rows)"),
            migrated_rows=f"sum(if({has_migrated}, n_rows, 0))",
        )
    )


def default_curve_projection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project each origination quarter's cumulative default and payoff probabilities over 60 months."""
    return default_curves(
        read_table(spark, data_dir, "fact_prestamos"), settings.calendar
    )


def arrears_roll_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the monthly share of each arrears band that cures, stays, rolls forward or closes."""
    return roll_rates(read_table(spark, data_dir, "fact_prestamos"), settings.calendar)


def rating_migration_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the annual migration matrix of internal grades, including defaults and closures."""
    return grade_migrations(
        *read_tables(spark, data_dir, "fact_prestamos", "dim_riesgo"), settings.calendar
    )


def point_in_time_segment_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute month-end risk KPIs and migrated row counts by point-in-time customer segment."""
    loans, customers = read_tables(spark, data_dir, "fact_prestamos", "dim_cliente")
    return cast_decimals_to_double(
        point_in_time_segments(month_end_book(loans, settings.calendar), customers)
    )


def _next_period_value(value_column: str, period_column: str) -> str:
    """Build a window expression for the loan's value in the next consecutive period, or null if that row is missing."""
    frame = "RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING"
    return f"max({value_column}) OVER (PARTITION BY numero_prestamo ORDER BY {period_column} {frame})"
