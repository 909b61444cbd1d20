"""Rollups at every level of the time, geography and product hierarchies, for drill-down."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions import dates
from creditloom.functions import measures as m
from creditloom.functions.dates import Calendar
from creditloom.functions.numeric import percent, total
from creditloom.functions.sql import named, named_struct, explode_structs, with_columns
from creditloom.operators.aggregation import roll_up, summarize
from creditloom.operators.dedupe import latest_per_key
from creditloom.operators.joins import lookup_join
from creditloom.operators.reshape import ALL
from creditloom.plans.warehouse.views import active_book, month_end_book
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.tables import cast_decimals_to_double, read_table, read_tables

GEOGRAPHY = ("region", "estado", "ciudad")
PRODUCT = ("linea_negocio", "tipo_producto", "codigo_producto")

# HyperLogLog sketches with 2^14 buckets have a standard error below 1%.
SKETCH_BITS = 14

_PERIODS = explode_structs(
    [
        named_struct(nivel="'anio'", periodo="string(month div 12)"),
        named_struct(
            nivel="'trimestre'",
            periodo=dates.quarter_label("month div 12", "month % 12 div 3 + 1"),
        ),
        named_struct(nivel="'mes'", periodo=dates.month_label("month")),
    ]
)


def period_totals(
    loans: DataFrame, calendar: Calendar = DEFAULTS.calendar
) -> DataFrame:
    """Aggregate the book by month, quarter and year. Balances are semi-additive, so use each period's last snapshot."""
    book = active_book(loans).filter(calendar.contains("id_fecha"))
    snapshots = summarize(
        with_columns(book, id_fecha_cierre="id_fecha"),
        ["id_fecha_cierre"],
        prestamos_cierre=m.LOAN_COUNT,
        saldo_pendiente=m.BALANCE,
        perdida_esperada=m.EXPECTED_LOSS,
        provision_constituida=m.PROVISIONS,
        tasa_default_pct=m.DEFAULT_PCT_UNROUNDED,
        par_30_pct=percent(m.balance_at_risk(30), m.BALANCE),
    )
    snapshots = with_columns(
        snapshots, month=dates.key_month_index("id_fecha_cierre")
    ).selectExpr(_PERIODS, "* EXCEPT (month)")
    period_end_totals = latest_per_key(
        snapshots, ["nivel", "periodo"], ["id_fecha_cierre"]
    )
    return _loans_per_period(book).join(period_end_totals, ["nivel", "periodo"])


def _loans_per_period(book: DataFrame) -> DataFrame:
    """Count distinct loans per month, quarter and year with a single shuffle of the loan rows.

    Each loan-year is reduced to a bitmask of the months in which it has rows. Counting loans per bitmask leaves
    at most 4,095 rows per year to explode into periods.
    """
    loan_years = book.groupBy(
        "numero_prestamo", *named(year=dates.key_year("id_fecha"))
    ).agg(*named(months=f"bit_or(shiftleft(1, {dates.key_month('id_fecha')} - 1))"))
    bitmask_counts = loan_years.groupBy("year", "months").count()
    exploded = with_columns(
        bitmask_counts, month="explode(sequence(year * 12, year * 12 + 11))"
    )
    periods = (
        exploded.filter("getbit(months, month % 12) = 1")
        .selectExpr(_PERIODS, "months", "count")
        .distinct()
    )
    return periods.groupBy("nivel", "periodo").agg(
        *named(prestamos_periodo="sum(count)")
    )


def hierarchy_totals(
    book: DataFrame, hierarchies: dict[str, tuple[str, ...]]
) -> DataFrame:
    """Compute totals per snapshot date for every node of each hierarchy, with the root at ``profundidad`` 0."""
    measures = {
        "n_rows": m.ROWS,
        "defaults": m.DEFAULT_COUNT,
        "balance": m.BALANCE,
        "loss": total("perdida_esperada"),
    }
    levels = range(max(map(len, hierarchies.values())))
    return roll_up(
        book, ["id_fecha"], hierarchies, "numero_prestamo", measures
    ).selectExpr(
        "id_fecha",
        "hierarchy AS jerarquia",
        "size(node) AS profundidad",
        *(f"get(node, {level}) AS nivel_{level + 1}" for level in levels),
        "n_distinct AS total_prestamos",
        "balance AS saldo_pendiente",
        "loss AS perdida_esperada",
        f"{percent('defaults', 'n_rows')} AS tasa_default_pct",
    )


def time_hierarchy_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute portfolio KPIs by month, quarter and year, using period-end balances."""
    return cast_decimals_to_double(
        period_totals(read_table(spark, data_dir, "fact_prestamos"), settings.calendar)
    )


def geography_product_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up each month-end book to every level of the geography and product hierarchies."""
    loans, customers, products = read_tables(
        spark, data_dir, "fact_prestamos", "dim_cliente", "dim_producto_credito"
    )
    book = month_end_book(loans, settings.calendar)
    book = lookup_join(
        book, customers.selectExpr("id_cliente", *GEOGRAPHY), ["id_cliente"]
    )
    book = lookup_join(
        book, products.selectExpr("id_producto", *PRODUCT), ["id_producto"]
    )
    return cast_decimals_to_double(
        hierarchy_totals(book, {"geografia": GEOGRAPHY, "producto": PRODUCT})
    )


def approx_distinct_borrowers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct loans and borrowers by year and business line, with all subtotals.

    HyperLogLog sketches are built once at the finest grain. Subtotals merge them instead of reaggregating the rows.
    """
    loans, customers, products = read_tables(
        spark, data_dir, "fact_prestamos", "dim_cliente", "dim_producto_credito"
    )
    book = active_book(loans).filter(settings.calendar.contains("id_fecha"))
    book = lookup_join(
        book, products.select("id_producto", "linea_negocio"), ["id_producto"], "inner"
    )
    book = lookup_join(
        book, customers.select("id_cliente", "codigo_cliente"), ["id_cliente"]
    )
    sketches = book.groupBy(
        *named(year=dates.key_year("id_fecha"), line="linea_negocio")
    ).agg(
        *named(
            n_rows="count(*)",
            loans=f"hll_sketch_agg(numero_prestamo, {SKETCH_BITS})",
            borrowers=f"hll_sketch_agg(codigo_cliente, {SKETCH_BITS})",
        )
    )
    totals = sketches.cube("year", "line").agg(
        *named(
            n_rows="sum(n_rows)",
            approx_loans="hll_sketch_estimate(hll_union_agg(loans))",
            approx_borrowers="hll_sketch_estimate(hll_union_agg(borrowers))",
        )
    )
    return totals.selectExpr(
        f"coalesce(string(year), '{ALL}') AS periodo",
        f"coalesce(line, '{ALL}') AS linea_negocio",
        "* EXCEPT (year, line)",
    )
