"""Incremental updates of month-end ratios and alerts from a stream of loan rows and corrections.

The ratios are derived from exact sums. A correction subtracts the loan's previous row from those sums and adds the
new one, so the other loans for that month-end are neither rewritten nor re-aggregated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from creditloom.functions import measures as m
from creditloom.functions.dates import key_year
from creditloom.functions.numeric import percent, total
from creditloom.functions.sql import named, struct_of, with_columns
from creditloom.operators.dedupe import max_by_precedence
from creditloom.operators.joins import lookup_join
from creditloom.plans.warehouse.facts import LOAN_KEY
from creditloom.plans.warehouse.views import active_book, alert_exprs
from creditloom.settings import DEFAULTS, LimitSettings, Settings
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import FACT_PRESTAMOS_SCHEMA
from creditloom.sources.tables import create_empty_df, cast_decimals_to_double
from creditloom.sources.upsert import UpsertTable
from creditloom.streaming.arrivals import Arrivals, follow

DASHBOARD_TABLE = "live_dashboard"
POSITIONS_LOG = "month_end_log"

_POSITIONS_SCHEMA = StructType(
    [
        FACT_PRESTAMOS_SCHEMA[name]
        for name in (*LOAN_KEY, *m.LATEST_CORRECTION_ORDER, *m.TOTALLED_COLUMNS)
    ]
)
_SUM_COLUMNS = m.Totals(
    "total_prestamos",
    "defaults",
    "saldo_pendiente",
    "at_risk",
    "expected_loss",
    "provisions",
)
_SUM_TYPES = dict.fromkeys(_SUM_COLUMNS, "decimal(24, 2)") | {
    _SUM_COLUMNS.rows: "bigint",
    _SUM_COLUMNS.defaults: "bigint",
}


def compute_signed_sums(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Sum the incoming loans' active positions per snapshot date, before (``sign`` -1) and after (1) the update.

    Either input may have several rows per loan and date. The latest correction is used; ties keep the existing row.
    """
    key_expr = struct_of(LOAN_KEY)
    latest_expr = max_by_precedence(
        m.TOTALLED_COLUMNS, (*m.LATEST_CORRECTION_ORDER, "is_earlier")
    )
    new_df = with_columns(
        incoming_df.select(*_POSITIONS_SCHEMA.names), loan=key_expr, is_earlier="false"
    )
    old_df = with_columns(
        existing_df.select(*_POSITIONS_SCHEMA.names), loan=key_expr, is_earlier="true"
    )
    versions_df = new_df.unionByName(
        lookup_join(old_df, new_df.select("loan").distinct(), ["loan"], "inner")
    )
    loans_df = versions_df.groupBy(*LOAN_KEY).agg(
        *named(before=f"{latest_expr} FILTER (WHERE is_earlier)", after=latest_expr)
    )
    signed_df = loans_df.selectExpr(
        "id_fecha", "stack(2, -1, before, 1, after) AS (sign, position)"
    )
    active_df = active_book(signed_df.select("id_fecha", "sign", "position.*"))
    return active_df.groupBy("id_fecha", "sign").agg(
        *named(**dict(zip(_SUM_COLUMNS, m.Totals())))
    )


def get_dashboard_table(output: OutputFolder) -> UpsertTable:
    """Return the dashboard table: each date's sums, ratios and alerts as of the last micro-batch that updated it."""
    empty_df = output.spark.range(0).selectExpr(
        "0 AS id_fecha", "1 AS sign", *(f"0 AS {name}" for name in _SUM_COLUMNS)
    )
    schema = _build_dashboard_rows(empty_df, 0, DEFAULTS.limits).schema
    return UpsertTable(
        output, DASHBOARD_TABLE, schema, ("anio", "id_fecha"), "anio", ("batch",)
    )


def read_dashboard(output: OutputFolder) -> DataFrame:
    """Return the current ratios and alerts for month-ends with active loans."""
    internal_columns = (
        "anio",
        "batch",
        _SUM_COLUMNS.defaults,
        _SUM_COLUMNS.at_risk,
        _SUM_COLUMNS.expected_loss,
        _SUM_COLUMNS.provisions,
    )
    return (
        get_dashboard_table(output)
        .read()
        .filter("total_prestamos > 0")
        .drop(*internal_columns)
    )


def start_dashboard_alerts(
    arrivals: Arrivals, output: OutputFolder, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Append each micro-batch's month-end rows to a log and apply the deltas to the dashboard rows for those dates.

    Rows are logged regardless of status, because a correction can deactivate or reactivate a loan. Replays are
    idempotent: a micro-batch ignores its own log entries and cannot overwrite a dashboard row with the same batch ID.
    """
    dashboard_table = get_dashboard_table(output)

    def update_dashboard(batch_df: DataFrame, batch_id: int) -> None:
        month_end_df = with_columns(
            batch_df.filter(settings.calendar.is_month_end("id_fecha")),
            batch=f"{batch_id}L",
        )
        if not (
            dates := [
                row.id_fecha
                for row in month_end_df.select("id_fecha").distinct().collect()
            ]
        ):
            return
        log_df = output.read_partitions(
            POSITIONS_LOG, month_end_df.schema, "id_fecha", dates
        )
        # Materialize the deltas: there are at most two rows per calendar month, and the merge reads them several times.
        deltas_df = output.spark.createDataFrame(
            compute_signed_sums(
                log_df.filter(f"batch < {batch_id}"), month_end_df
            ).toArrow()
        )
        output.append(POSITIONS_LOG, month_end_df, "id_fecha")
        dashboard_table.recover()
        current_sums_df = (
            dashboard_table.read()
            .join(deltas_df, "id_fecha", "left_semi")
            .selectExpr("id_fecha", "1 AS sign", *_SUM_COLUMNS)
        )
        dashboard_table.merge(
            _build_dashboard_rows(
                deltas_df.unionByName(current_sums_df), batch_id, settings.limits
            )
        )

    return follow(
        arrivals, _POSITIONS_SCHEMA, output, DASHBOARD_TABLE, update_dashboard
    )


def stream_dashboard_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the loan rows that have arrived since the last run and return the month-end dashboard."""
    output = OutputFolder(spark, output_dir)
    arrivals = Arrivals.of(data_dir, "fact_prestamos", settings.streams)
    start_dashboard_alerts(arrivals, output, settings).awaitTermination()
    return cast_decimals_to_double(read_dashboard(output))


def _build_dashboard_rows(
    signed_sums_df: DataFrame, batch: int, limits: LimitSettings
) -> DataFrame:
    """Compute the net sums, unrounded ratios and alerts for each snapshot date."""
    net_sum_exprs = {
        name: f"CAST({total(f'sign * {name}')} AS {dtype})"
        for name, dtype in _SUM_TYPES.items()
    }
    return with_columns(
        signed_sums_df.groupBy("id_fecha").agg(*named(**net_sum_exprs)),
        tasa_default=percent(_SUM_COLUMNS.defaults, _SUM_COLUMNS.rows),
        par_30=percent(_SUM_COLUMNS.at_risk, _SUM_COLUMNS.balance),
        cobertura_provision=percent(
            _SUM_COLUMNS.provisions, _SUM_COLUMNS.expected_loss
        ),
        **alert_exprs(limits, _SUM_COLUMNS),
        anio=key_year("id_fecha"),
        batch=f"{batch}L",
    )
