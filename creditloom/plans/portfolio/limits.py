"""Concentration limit checks and risk-adjusted return on capital (RAROC)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.dates import key_year
from creditloom.functions.measures import BALANCE
from creditloom.functions.numeric import percent, percent_above, ratio, total
from creditloom.functions.sql import named, with_columns
from creditloom.functions.windows import grand_total, ranking, running_sum
from creditloom.operators.joins import lookup_join
from creditloom.operators.reshape import value_at_position, melt
from creditloom.plans.warehouse.views import month_end_book
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.tables import read_tables

TOP_N_BORROWERS = 20


def exposure_shares(book: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Compare each group's share of exposure with its limit, per snapshot date and dimension column in ``limits``.

    Rows with a null dimension value count towards the total but are not reported as a group.
    """
    exposures = book.groupBy("id_fecha", *limits).agg(
        *named(exposure=total("exposicion_en_default"))
    )
    unpivoted = melt(
        exposures, list(limits), ["id_fecha", "exposure"], "string"
    ).repartition("id_fecha")
    groups = unpivoted.groupBy("id_fecha", "position", "value").agg(
        *named(exposure="sum(exposure)")
    )
    with_totals = with_columns(
        groups, whole=grand_total("exposure", ["id_fecha", "position"])
    ).filter("value IS NOT NULL")
    breach_exprs = ", ".join(
        percent_above("exposure", "whole", limit) for limit in limits.values()
    )
    return with_totals.select(
        *named(
            id_fecha="id_fecha",
            dimension=value_at_position(limits),
            grupo="value",
            exposure="double(exposure)",
            share_pct=percent("exposure", "whole"),
            limit_pct=f"double({value_at_position(limits.values())})",
            breach=f"array({breach_exprs})[position]",
        )
    )


def largest_exposures(
    book: DataFrame, customers: DataFrame, top_n: int = TOP_N_BORROWERS
) -> DataFrame:
    """Return the ``top_n`` borrowers by balance per snapshot date, with their shares of the book.

    Balances are summed across all dimension versions of a customer. Rows with no matching customer count towards
    the book total but are not ranked.
    """
    customer_loans = lookup_join(
        book, customers.select("id_cliente", "codigo_cliente"), ["id_cliente"], "inner"
    )
    borrowers = customer_loans.groupBy("id_fecha", "codigo_cliente").agg(
        *named(balance=BALANCE)
    )
    # Spark also applies the row_number filter before the shuffle, so each task shuffles only its local top N rows.
    ranked = with_columns(
        borrowers, ranking=ranking("balance DESC, codigo_cliente", ["id_fecha"])
    )
    top_borrowers = ranked.filter(f"ranking <= {top_n}")
    return top_borrowers.join(
        book.groupBy("id_fecha").agg(*named(whole=BALANCE)), "id_fecha"
    ).selectExpr(
        "id_fecha",
        "ranking",
        "codigo_cliente",
        "double(balance) AS saldo_pendiente",
        f"{percent('balance', 'whole')} AS share_pct",
        f"{percent(running_sum('balance', 'ranking', ['id_fecha']), 'whole')} AS cumulative_share_pct",
    )


def risk_adjusted_returns(book: DataFrame, group_col: str) -> DataFrame:
    """Compute the annual return on economic capital net of expected loss, from average month-end totals.

    Defaulted loans earn no interest. Unexpected loss is the volatility of the expected loss within the year.
    """
    monthly_totals = book.groupBy("id_fecha", group_col).agg(
        *named(
            income=f"double({total('if(en_default, NULL, saldo_pendiente * tasa_interes)')}) / 100",
            loss=f"double({total('perdida_esperada')})",
            capital=total("capital_economico"),
        )
    )
    return monthly_totals.groupBy(*named(anio=key_year("id_fecha")), group_col).agg(
        *named(
            n_months="count(*)",
            income="avg(income)",
            expected_loss="avg(loss)",
            capital=ratio("sum(capital)", "count(*)"),
            raroc=ratio("sum(income - loss)", "sum(capital)"),
            unexpected_loss="stddev_samp(loss)",
        )
    )


def concentration_limits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check month-end exposure against the concentration limits per region and per product."""
    loans, customers, products = read_tables(
        spark, data_dir, "fact_prestamos", "dim_cliente", "dim_producto_credito"
    )
    book = lookup_join(
        month_end_book(loans, settings.calendar),
        customers.select("id_cliente", "region"),
        ["id_cliente"],
    )
    book = lookup_join(
        book,
        products.selectExpr("id_producto", "codigo_producto AS producto"),
        ["id_producto"],
    )
    return exposure_shares(
        book,
        {
            "region": settings.limits.region_share,
            "producto": settings.limits.product_share,
        },
    )


def largest_borrowers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the twenty largest borrowers at each month-end and their shares of the book."""
    loans, customers = read_tables(spark, data_dir, "fact_prestamos", "dim_cliente")
    return largest_exposures(month_end_book(loans, settings.calendar), customers)


def raroc_by_business_line(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute annual RAROC and unexpected loss for each business line."""
    loans, products = read_tables(
        spark, data_dir, "fact_prestamos", "dim_producto_credito"
    )
    business_lines = products.select("id_producto", "linea_negocio")
    book = lookup_join(
        month_end_book(loans, settings.calendar),
        business_lines,
        ["id_producto"],
        "inner",
    )
    return risk_adjusted_returns(book, "linea_negocio")
