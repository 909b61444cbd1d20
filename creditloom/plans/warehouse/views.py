"""The seven analytical views over the loan fact table.

Each view has a function that builds it from the tables and a job that publishes it under its warehouse name.
Monetary amounts are summed as exact decimals and rounded once, at the end.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions import dates
from creditloom.functions import measures as m
from creditloom.functions.bands import ARREARS
from creditloom.functions.dates import Calendar
from creditloom.functions.numeric import (
    round_float_noise,
    percent,
    percent_above,
    percent_below,
    rounded_mean,
    rounded_percent,
)
from creditloom.functions.sql import literal, named, with_columns
from creditloom.functions.windows import (
    lag_difference,
    earlier,
    grand_total,
    moving_average,
)
from creditloom.operators.aggregation import summarize
from creditloom.operators.dedupe import latest_per_key
from creditloom.operators.joins import lookup_join
from creditloom.settings import DEFAULTS, LimitSettings, Settings
from creditloom.sources.tables import cast_decimals_to_double, read_table, read_tables

EXECUTIVE_VIEW = "vw_kpis_ejecutivos"
CUSTOMER_VIEW = "vw_analisis_segmento_cliente"
PRODUCT_VIEW = "vw_performance_producto"
VINTAGE_VIEW = "vw_vintage_analysis"
RISK_BAND_VIEW = "vw_metricas_riesgo"
DASHBOARD_VIEW = "vw_dashboard_resumen"
TRENDS_VIEW = "vw_tendencias_riesgo"
VIEWS = (
    EXECUTIVE_VIEW,
    CUSTOMER_VIEW,
    PRODUCT_VIEW,
    VINTAGE_VIEW,
    RISK_BAND_VIEW,
    DASHBOARD_VIEW,
    TRENDS_VIEW,
)

_YEAR = dates.key_year("id_fecha")
_MONTH = dates.key_month("id_fecha")
_CUSTOMER_SEGMENT_COLUMNS = (
    "bracket_ingreso",
    "grupo_edad",
    "segmento_cliente",
    "region",
)
_PRODUCT_GROUP_COLUMNS = (
    "linea_negocio",
    "tipo_producto",
    "proposito_credito",
    "grado_credito",
    "categoria_riesgo",
)


def active_book(loans: DataFrame, as_of: date | None = None) -> DataFrame:
    """Filter to active loans, optionally for a single snapshot date.

    Without ``as_of``, all snapshots are included, so aggregates sum balances across months.
    """
    active_loans = loans.filter(m.IS_ACTIVE)
    return (
        active_loans.filter(f"id_fecha = {dates.date_key(literal(as_of))}")
        if as_of
        else active_loans
    )


def month_end_book(loans: DataFrame, calendar: Calendar) -> DataFrame:
    """Filter ``active_book`` to the calendar's month-end snapshots."""
    return active_book(loans).filter(calendar.is_month_end("id_fecha"))


def alert_exprs(limits: LimitSettings, totals: m.Totals = m.Totals()) -> dict[str, str]:
    """Return aggregate expressions that check a snapshot's unrounded ratios against the risk appetite limits.

    An undefined ratio does not trigger an alert.
    """
    is_coverage_low = percent_below(
        totals.provisions, totals.expected_loss, limits.provision_coverage
    )
    is_par_high = percent_above(
        totals.at_risk, totals.balance, limits.portfolio_at_risk
    )
    return {
        "alerta_default": f"if({percent_above(totals.defaults, totals.rows, limits.default_rate)}, 'ALTO', 'NORMAL')",
        "alerta_par": f"if({is_par_high}, 'ALTO', 'NORMAL')",
        "alerta_cobertura": f"if({is_coverage_low}, 'BAJO', 'ADECUADO')",
    }


def executive_view(
    loans: DataFrame, calendar: Calendar = DEFAULTS.calendar
) -> DataFrame:
    """Aggregate portfolio size, arrears, expected loss, coverage and return by month."""
    active_loans = active_book(loans).filter(calendar.contains("id_fecha"))
    monthly_metrics = summarize(
        with_columns(
            active_loans,
            anio=_YEAR,
            mes=_MONTH,
            trimestre=dates.key_quarter("id_fecha"),
        ),
        ["anio", "mes", "trimestre"],
        total_prestamos=m.LOAN_COUNT,
        monto_originado_total=m.ORIGINATED,
        saldo_pendiente_total=m.BALANCE,
        exposicion_total="sum(exposicion_en_default)",
        prestamos_default=m.DEFAULT_COUNT,
        tasa_default_pct=m.DEFAULT_PCT,
        par_30_monto=m.balance_at_risk(30),
        par_30_pct=rounded_percent(m.balance_at_risk(30), m.BALANCE),
        par_90_monto=m.balance_at_risk(90),
        par_90_pct=rounded_percent(m.balance_at_risk(90), m.BALANCE),
        perdida_esperada_total=m.EXPECTED_LOSS,
        provision_constituida_total=m.PROVISIONS,
        cobertura_provision_pct=m.COVERAGE_PCT,
        pd_promedio_ponderada=m.balance_weighted_mean("probabilidad_default"),
        lgd_promedio_ponderada=m.balance_weighted_mean("perdida_dado_default"),
        intereses_cobrados=m.INTEREST,
        roa_pct=m.RETURN_PCT,
    )
    labelled = monthly_metrics.selectExpr(
        "anio",
        "mes",
        "trimestre",
        f"{dates.month_name('mes')} AS mes_nombre",
        "'Q' || trimestre AS trimestre_nombre",
        "* EXCEPT (anio, mes, trimestre)",
    )
    return cast_decimals_to_double(labelled).orderBy("anio", "mes")


def customer_view(
    loans: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    as_of: date | None = None,
    follow_versions: bool = False,
) -> DataFrame:
    """Aggregate risk and return by customer segment, using each customer's current version.

    Loans that reference a superseded customer version are excluded, unless ``follow_versions`` is set to map
    them to the current version with the same customer code.
    """
    customer_lookup = customers.filter("es_actual").selectExpr(
        "id_cliente", "codigo_cliente", *_CUSTOMER_SEGMENT_COLUMNS
    )
    if follow_versions:
        latest_versions = latest_per_key(
            customer_lookup, ["codigo_cliente"], ["id_cliente"]
        ).drop("id_cliente")
        customer_lookup = lookup_join(
            customers.select("id_cliente", "codigo_cliente"),
            latest_versions,
            ["codigo_cliente"],
            "inner",
        )
    active_loans = lookup_join(
        active_book(loans, as_of),
        products.select("id_producto", "grado_credito"),
        ["id_producto"],
        "inner",
    )
    active_loans = lookup_join(
        active_loans, customer_lookup.drop("codigo_cliente"), ["id_cliente"], "inner"
    )
    segment_metrics = active_loans.groupBy(*_CUSTOMER_SEGMENT_COLUMNS).agg(
        *named(
            total_prestamos=m.LOAN_COUNT,
            exposure_total=m.BALANCE,
            prestamos_default=m.DEFAULT_COUNT,
            tasa_default_pct=m.DEFAULT_PCT,
            perdida_esperada=m.EXPECTED_LOSS,
            el_rate_pct=m.LOSS_RATE_PCT,
            grado_a_count="count_if(grado_credito = 'A')",
            grado_b_count="count_if(grado_credito = 'B')",
            grado_c_count="count_if(grado_credito = 'C')",
            grado_alto_riesgo_count="count_if(grado_credito IN ('D', 'E', 'F', 'G'))",
            ticket_promedio=rounded_mean("monto_original", 2),
            dti_promedio=rounded_mean("ratio_deuda_ingreso", 4),
            roa_segmento=m.RETURN_PCT,
        )
    )
    return cast_decimals_to_double(segment_metrics).orderBy(
        F.desc("exposure_total"), *_CUSTOMER_SEGMENT_COLUMNS
    )


def product_view(
    loans: DataFrame, products: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Aggregate credit quality, arrears distribution, expected loss and return by product group."""
    product_lookup = products.selectExpr("id_producto", *_PRODUCT_GROUP_COLUMNS)
    active_loans = lookup_join(
        active_book(loans, as_of), product_lookup, ["id_producto"], "inner"
    )
    product_metrics = summarize(
        active_loans,
        _PRODUCT_GROUP_COLUMNS,
        total_prestamos=m.LOAN_COUNT,
        monto_originado=m.ORIGINATED,
        saldo_pendiente=m.BALANCE,
        prestamos_default=m.DEFAULT_COUNT,
        tasa_default_pct=m.DEFAULT_PCT,
        dias_mora_promedio=rounded_mean("dias_mora", 1),
        **{
            f"{band.lower()}_count": f"count_if(categoria_mora = '{band}')"
            for band in ARREARS.labels
        },
        pd_promedio=rounded_mean("probabilidad_default", 4),
        lgd_promedio=rounded_mean("perdida_dado_default", 4),
        perdida_esperada_total=m.EXPECTED_LOSS,
        intereses_cobrados_total=m.INTEREST,
        roa_producto=m.RETURN_PCT,
    )
    return cast_decimals_to_double(product_metrics).orderBy(
        F.desc("saldo_pendiente"), *_PRODUCT_GROUP_COLUMNS
    )


def vintage_view(loans: DataFrame, calendar: Calendar = DEFAULTS.calendar) -> DataFrame:
    """Aggregate loans by origination quarter and observation month, including paid-off loans.

    Defaults and amounts paid are already cumulative in the fact table, so nothing is summed across months.
    """
    origination_key = "id_fecha_originacion"
    months_on_book = dates.complete_months(origination_key, "id_fecha")
    has_valid_dates = f"{calendar.contains('id_fecha')} AND {calendar.contains(origination_key)} AND {months_on_book} >= 0"
    group_keys = {
        "anio_originacion": dates.key_year(origination_key),
        "trimestre_originacion": dates.key_quarter(origination_key),
        "anio_observacion": _YEAR,
        "mes_observacion": _MONTH,
    }
    cohorts = summarize(
        with_columns(
            loans.filter(f"{m.IS_ACTIVE_OR_PAID} AND {has_valid_dates}"), **group_keys
        ),
        list(group_keys),
        meses_vintage=f"max({months_on_book})",
        prestamos_cohorte=m.LOAN_COUNT,
        monto_originado_cohorte=m.ORIGINATED,
        saldo_actual_cohorte=m.BALANCE,
        defaults_acumulados=m.DEFAULT_COUNT,
        tasa_default_acumulada_pct=m.DEFAULT_PCT,
        intereses_cobrados_acumulados=m.INTEREST,
        perdida_esperada_acumulada=m.EXPECTED_LOSS,
        factor_utilizacion_pct=rounded_percent(m.BALANCE, m.ORIGINATED),
        amortizacion_pct=rounded_percent("sum(total_capital_pagado)", m.ORIGINATED),
    )
    labelled = cohorts.selectExpr(
        "anio_originacion",
        "trimestre_originacion",
        f"{dates.quarter_label('anio_originacion', 'trimestre_originacion')} AS cohorte",
        "* EXCEPT (anio_originacion, trimestre_originacion)",
    )
    return cast_decimals_to_double(labelled).orderBy(
        "cohorte", "meses_vintage", "anio_observacion", "mes_observacion"
    )


def risk_band_view(
    loans: DataFrame, rating_scale: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compare observed and expected risk metrics per rating band. The rating scale is joined after aggregation."""
    totals = summarize(
        active_book(loans, as_of),
        ["id_riesgo"],
        prestamos_banda=m.LOAN_COUNT,
        exposure_banda=m.BALANCE,
        pd_observada=rounded_mean("probabilidad_default", 4),
        lgd_observada=rounded_mean("perdida_dado_default", 4),
        defaults_observados=m.DEFAULT_COUNT,
        defaults_esperados="bigint(round(sum(probabilidad_default)))",
        perdida_esperada_total=m.EXPECTED_LOSS,
        el_rate_pct=m.LOSS_RATE_PCT,
        provision_constituida=m.PROVISIONS,
        cobertura_pct=m.COVERAGE_PCT,
    )
    band_metrics = lookup_join(totals, rating_scale, ["id_riesgo"], "inner").selectExpr(
        "id_riesgo",
        "rating_maestro",
        "grado_interno",
        "banda_pd",
        "banda_lgd",
        "categoria_regulatoria",
        "prestamos_banda",
        "exposure_banda",
        f"{rounded_percent('exposure_banda', grand_total('exposure_banda'))} AS participacion_exposure_pct",
        "pd_observada",
        "pd_minimo AS pd_minima_banda",
        "pd_maximo AS pd_maxima_banda",
        "lgd_observada",
        "lgd_esperada AS lgd_esperada_banda",
        "defaults_observados",
        "defaults_esperados",
        "perdida_esperada_total",
        "el_rate_pct",
        "provision_constituida",
        "cobertura_pct",
    )
    return cast_decimals_to_double(band_metrics).orderBy(
        "grado_interno", "rating_maestro", "id_riesgo"
    )


def dashboard_view(
    loans: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the key ratios, top segments and alerts for each month-end.

    The top income bracket and business line are ranked by balance across all loan statuses. These and all sums come
    from one scan, pre-aggregated to a few rows per date. A second scan reads three columns to count the loans.
    """
    snapshots = loans.filter(settings.calendar.is_month_end("id_fecha"))
    facts = snapshots.select(
        "id_fecha", "id_cliente", "id_producto", *m.TOTALLED_COLUMNS
    )
    facts = lookup_join(
        facts,
        customers.filter("es_actual").select("id_cliente", "bracket_ingreso"),
        ["id_cliente"],
    )
    facts = lookup_join(
        facts, products.select("id_producto", "linea_negocio"), ["id_producto"]
    )
    segment_columns = {
        "top_segmento_ingreso": "bracket_ingreso",
        "top_linea_negocio": "linea_negocio",
    }
    active_measures = {
        name: f"{measure} FILTER (WHERE {m.IS_ACTIVE})"
        for name, measure in m.Totals()._asdict().items()
    }
    segment_totals = with_columns(
        facts.groupBy("id_fecha", *segment_columns.values())
        .agg(*named(any_state=m.BALANCE, **active_measures))
        .repartition("id_fecha"),
        **{
            f"of_{column}": f"sum(any_state) OVER (PARTITION BY id_fecha, {column})"
            for column in segment_columns.values()
        },
    )

    totals = m.Totals(*(f"sum({name})" for name in active_measures))
    metric_exprs = {
        "saldo_pendiente_millones": m.in_millions(totals.balance),
        "perdida_esperada_millones": m.in_millions(totals.expected_loss),
        "tasa_default": rounded_percent(totals.defaults, totals.rows),
        "par_30": rounded_percent(totals.at_risk, totals.balance),
        "el_rate": rounded_percent(totals.expected_loss, totals.balance),
        "cobertura_provision": rounded_percent(totals.provisions, totals.expected_loss),
        **{
            name: f"min_by({column}, struct(-of_{column}, {column})) FILTER (WHERE {column} IS NOT NULL)"
            for name, column in segment_columns.items()
        },
        **alert_exprs(settings.limits, totals),
    }
    loan_counts = (
        active_book(snapshots)
        .groupBy("id_fecha")
        .agg(*named(total_prestamos=m.LOAN_COUNT))
    )
    summary = loan_counts.join(
        segment_totals.groupBy("id_fecha").agg(*named(**metric_exprs)), "id_fecha"
    ).selectExpr(
        *_month_end_columns(),
        f"{dates.month_name(_MONTH)} AS mes_nombre",
        "total_prestamos",
        *metric_exprs,
    )
    return summary.orderBy(F.desc("fecha"))


def trends_view(loans: DataFrame, calendar: Calendar = DEFAULTS.calendar) -> DataFrame:
    """Return month-end risk metrics with period-over-period changes and moving averages.

    The windows are row-based, so a missing month shifts the comparison periods.
    """
    monthly_metrics = (
        month_end_book(loans, calendar)
        .groupBy("id_fecha")
        .agg(
            *named(
                default_pct=m.DEFAULT_PCT_UNROUNDED,
                balance=m.BALANCE,
                loss_pct=percent(m.EXPECTED_LOSS, m.BALANCE),
            )
        )
    )
    trend_exprs = {
        "tasa_default_actual": "default_pct",
        "exposure_actual_millones": "double(balance) / 1e6",
        "el_rate_actual": "loss_pct",
        "tasa_default_var_mom": lag_difference("default_pct", 1, "id_fecha"),
        "exposure_var_mom_millones": f"double{lag_difference('balance', 1, 'id_fecha')} / 1e6",
        "tasa_default_var_yoy": lag_difference("default_pct", 12, "id_fecha"),
        "exposure_crecimiento_yoy_pct": percent(
            lag_difference("balance", 12, "id_fecha"),
            earlier("balance", 12, "id_fecha"),
        ),
        "tasa_default_ma3": moving_average("default_pct", 3, "id_fecha"),
        "el_rate_ma3": moving_average("loss_pct", 3, "id_fecha"),
    }
    rounded_exprs = (
        f"round({round_float_noise(expr)}, 2) AS {name}"
        for name, expr in trend_exprs.items()
    )
    return monthly_metrics.selectExpr(*_month_end_columns(), *rounded_exprs).orderBy(
        "fecha"
    )


def detail_view(
    loans: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rating_scale: DataFrame,
    calendar: Calendar = DEFAULTS.calendar,
) -> DataFrame:
    """Return active loan rows with attributes from all four dimensions. Attributes are null for unmatched keys."""
    active_loans = active_book(loans).filter(calendar.contains("id_fecha"))
    dimension_lookups = {
        "id_cliente": (customers, ("codigo_cliente", *_CUSTOMER_SEGMENT_COLUMNS)),
        "id_producto": (
            products,
            ("codigo_producto", "linea_negocio", "grado_credito"),
        ),
        "id_riesgo": (rating_scale, ("codigo_riesgo", "categoria_regulatoria")),
    }
    for join_key, (dimension, columns) in dimension_lookups.items():
        active_loans = lookup_join(
            active_loans, dimension.selectExpr(join_key, *columns), [join_key]
        )
    return cast_decimals_to_double(
        with_columns(
            active_loans,
            fecha=dates.key_date("id_fecha"),
            es_fin_mes=calendar.is_month_end("id_fecha"),
        ),
        *("id_prestamo", "numero_prestamo", "fecha", "es_fin_mes"),
        *(column for _, columns in dimension_lookups.values() for column in columns),
        *(
            "estado_prestamo",
            "dias_mora",
            "saldo_pendiente",
            "perdida_esperada",
            "provision_constituida",
        ),
    )


def analytical_views(
    loans: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rating_scale: DataFrame,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Return all seven views, keyed by their warehouse names."""
    return {
        EXECUTIVE_VIEW: executive_view(loans, settings.calendar),
        CUSTOMER_VIEW: customer_view(loans, customers, products),
        PRODUCT_VIEW: product_view(loans, products),
        VINTAGE_VIEW: vintage_view(loans, settings.calendar),
        RISK_BAND_VIEW: risk_band_view(loans, rating_scale),
        DASHBOARD_VIEW: dashboard_view(loans, customers, products, settings),
        TRENDS_VIEW: trends_view(loans, settings.calendar),
    }


def executive_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the monthly executive view: balances, default rate, portfolio at risk, loss, coverage and return."""
    return _publish(
        EXECUTIVE_VIEW,
        executive_view(
            read_table(spark, data_dir, "fact_prestamos"), settings.calendar
        ),
    )


def customer_segment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish risk and return by income bracket, age group, segment and region, largest exposure first."""
    tables = read_tables(
        spark, data_dir, "fact_prestamos", "dim_cliente", "dim_producto_credito"
    )
    return _publish(CUSTOMER_VIEW, customer_view(*tables))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish credit quality and return by business line, product type, purpose and grade."""
    return _publish(
        PRODUCT_VIEW,
        product_view(
            *read_tables(spark, data_dir, "fact_prestamos", "dim_producto_credito")
        ),
    )


def vintage_analysis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish monthly defaults, balance, interest and amortisation for each origination quarter."""
    return _publish(
        VINTAGE_VIEW,
        vintage_view(read_table(spark, data_dir, "fact_prestamos"), settings.calendar),
    )


def risk_band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish observed versus expected defaults and losses for each rating band."""
    return _publish(
        RISK_BAND_VIEW,
        risk_band_view(*read_tables(spark, data_dir, "fact_prestamos", "dim_riesgo")),
    )


def dashboard_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the month-end dashboard: key ratios, the top income bracket and business line, and three alerts."""
    tables = read_tables(
        spark, data_dir, "fact_prestamos", "dim_cliente", "dim_producto_credito"
    )
    return _publish(DASHBOARD_VIEW, dashboard_view(*tables, settings))


def risk_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the month-end trends of default rate, exposure and expected-loss rate."""
    return _publish(
        TRENDS_VIEW,
        trends_view(read_table(spark, data_dir, "fact_prestamos"), settings.calendar),
    )


def loan_book_detail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the views' underlying loan rows with customer, product and rating attributes, for drill-through."""
    tables = read_tables(
        spark,
        data_dir,
        "fact_prestamos",
        "dim_cliente",
        "dim_producto_credito",
        "dim_riesgo",
    )
    return detail_view(*tables, settings.calendar)


def _month_end_columns() -> list[str]:
    return [
        f"{dates.key_date('id_fecha')} AS fecha",
        f"{_YEAR} AS anio",
        f"{_MONTH} AS mes",
    ]


def _publish(name: str, view: DataFrame) -> DataFrame:
    view.createOrReplaceTempView(name)
    return view
