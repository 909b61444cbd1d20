"""Daily collection totals from a payment stream with at-least-once, out-of-order delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.bands import UNKNOWN
from creditloom.functions.numeric import total
from creditloom.functions.sql import named
from creditloom.operators.joins import lookup_join
from creditloom.plans.warehouse.facts import PAYMENT_PERIOD, build_payment_fact
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import FACT_PAGOS_SCHEMA
from creditloom.sources.tables import create_empty_df, cast_decimals_to_double
from creditloom.sources.upsert import UpsertTable
from creditloom.streaming.arrivals import Arrivals, follow

TOTALS_TABLE = "daily_collections"
TOTALS_KEY = ("periodo", "id_fecha_pago", "canal_pago", "estado_pago")
AMOUNT_COLUMNS = ("monto_total_pago", "monto_capital", "monto_interes", "monto_mora")


def aggregate_daily_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payment counts and amounts by day, channel and status, keeping the quarter column ``periodo``."""
    filled_df = payments.fillna({"canal_pago": UNKNOWN})
    return filled_df.groupBy(*TOTALS_KEY).agg(
        *named(
            n_payments="count(*)",
            n_late="count_if(dias_retraso > 0)",
            **{column: total(column) for column in AMOUNT_COLUMNS},
        )
    )


def get_totals_table(output: OutputFolder) -> UpsertTable:
    """Return the daily totals table. Payments are append-only, so a higher payment count identifies the newer row."""
    schema = aggregate_daily_totals(
        build_payment_fact(create_empty_df(output.spark, FACT_PAGOS_SCHEMA))
    ).schema
    return UpsertTable(
        output, TOTALS_TABLE, schema, TOTALS_KEY, "periodo", ("n_payments",)
    )


def start_daily_collections(arrivals: Arrivals, output: OutputFolder) -> StreamingQuery:
    """Append each micro-batch's new payments to the fact table and recompute the totals for the affected dates.

    Duplicates share a payment date, so deduplication only checks those dates. Totals are recomputed rather than
    incremented, which makes replays idempotent. All invalid date keys map to one period, so the number of
    partitions and the size of the query plan do not grow with them.
    """
    totals_table = get_totals_table(output)

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        by_period = batch_df.groupBy(*named(periodo=PAYMENT_PERIOD))
        if not (
            date_ranges := by_period.agg(
                *named(first="min(id_fecha_pago)", last="max(id_fecha_pago)")
            ).collect()
        ):
            return
        periods, min_dates, max_dates = zip(*date_ranges)
        payments_df = build_payment_fact(batch_df)
        dates_df = batch_df.select("id_fecha_pago").distinct()

        def read_payments_for_batch_dates() -> DataFrame:
            stored_df = output.read_partitions(
                "fact_pagos", payments_df.schema, "periodo", periods
            )
            in_range_df = stored_df.filter(
                stored_df.id_fecha_pago.between(min(min_dates), max(max_dates))
            )
            return lookup_join(in_range_df, dates_df, ["id_fecha_pago"], "inner")

        output.append(
            "fact_pagos",
            payments_df.join(read_payments_for_batch_dates(), "id_pago", "left_anti"),
            "periodo",
        )
        totals_table.merge(aggregate_daily_totals(read_payments_for_batch_dates()))

    return follow(arrivals, FACT_PAGOS_SCHEMA, output, TOTALS_TABLE, ingest_batch)


def stream_daily_collections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the payments that have arrived since the last run and return the daily totals."""
    output = OutputFolder(spark, output_dir)
    start_daily_collections(
        Arrivals.of(data_dir, "payment_feed", settings.streams), output
    ).awaitTermination()
    return cast_decimals_to_double(get_totals_table(output).read().drop("periodo"))
