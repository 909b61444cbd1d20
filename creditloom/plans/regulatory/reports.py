"""Monthly regulatory report, regulatory loan classification and BI extract."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.numeric import round_float_noise, percent, total
from creditloom.functions.sql import (
    literal,
    named,
    named_struct,
    explode_structs,
    with_columns,
)
from creditloom.functions.windows import share_of_total
from creditloom.operators.dimensions import with_rating_band
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.extract import read_extract, write_extract
from creditloom.sources.output import OutputFolder
from creditloom.sources.tables import cast_decimals_to_double, read_table, read_tables

BI_EXTRACT_NAME = "bi_extract"
LATE_AFTER_DAYS = 30
MARGIN_OF_CONSERVATISM = 0.05

DELINQUENCY = "indice_morosidad"
CONCENTRATION = "concentracion_regional"
COVERAGE = "cobertura_provisiones"
_BAND_COLUMNS = (
    "codigo_riesgo",
    "rating_maestro",
    "categoria_regulatoria",
    "requiere_provision_especial",
    "lgd_esperada",
)


def regulatory_metrics(scored_loans: DataFrame) -> DataFrame:
    """Compute delinquency by risk category, concentration by region and provision coverage per cutoff date.

    Values are percentages. Coverage is total provisions divided by the balance of delinquent loans only.
    """
    is_delinquent = f"dias_mora > {LATE_AFTER_DAYS}"
    metric_groups = explode_structs(
        named_struct(metrica=literal(metric), grupo=group)
        for metric, group in (
            (DELINQUENCY, "categoria_riesgo"),
            (CONCENTRATION, "region"),
            (COVERAGE, "'TOTAL'"),
        )
    )
    exploded = scored_loans.filter("fecha_corte IS NOT NULL").selectExpr(
        "*", metric_groups
    )
    aggregated = exploded.groupBy("fecha_corte", "metrica", "grupo").agg(
        *named(
            late_pct=percent(f"count_if({is_delinquent})", "count(*)"),
            approved=total("monto_aprobado"),
            coverage_pct=percent(
                total("provision_constituida"),
                f"sum(if({is_delinquent}, saldo_capital, NULL))",
            ),
        )
    )
    metric_value = f"""CASE metrica
        WHEN '{DELINQUENCY}' THEN late_pct
        WHEN '{CONCENTRATION}' THEN {share_of_total("approved", ["fecha_corte", "metrica"])}
        ELSE coverage_pct
    END"""
    metrics = aggregated.selectExpr(
        "fecha_corte",
        "metrica",
        "grupo",
        f"bround({round_float_noise(metric_value)}, 2) AS valor",
    )
    return metrics.filter("grupo IS NOT NULL")


def classify_loans(
    scored_loans: DataFrame,
    rating_scale: DataFrame,
    margin: float = MARGIN_OF_CONSERVATISM,
) -> DataFrame:
    """Add each loan's rating band, plus its LGD and expected loss with a ``margin`` of conservatism.

    A missing LGD score falls back to the band's LGD. Expected loss is null for loans without a band.
    """
    adjusted_lgd = f"coalesce(lgd_score, double(lgd_esperada)) + {literal(margin)}"
    rated = with_columns(
        with_rating_band(scored_loans, rating_scale, "pd_score", _BAND_COLUMNS),
        lgd_conservative=f"if({adjusted_lgd} > 1, 1D, {adjusted_lgd})",
    )
    expected_loss = "pd_score * lgd_conservative * ead_score * monto_aprobado"
    return with_columns(
        rated, conservative_loss=f"if(codigo_riesgo IS NULL, NULL, {expected_loss})"
    )


def regulatory_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the monthly regulatory metrics and write one nested JSON report per cutoff date."""
    output = OutputFolder(spark, output_dir)
    metrics = output.store(
        "regulatory_metrics",
        regulatory_metrics(read_table(spark, data_dir, "scored_loans")),
    )
    sections = {
        metric: f"map_from_entries(sort_array(collect_list(struct(grupo, valor)) FILTER (WHERE metrica = '{metric}')))"
        for metric in (DELINQUENCY, CONCENTRATION, COVERAGE)
    }
    reports = metrics.groupBy("fecha_corte").agg(
        *named(
            fecha_reporte="fecha_corte",
            fecha_generacion=literal(settings.business_date),
            metricas=named_struct(**sections),
        )
    )
    output.replace_partitions(
        "reports/regulatory", reports, "fecha_corte", file_format="json"
    )
    return metrics


def regulatory_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored loan a rating band, a regulatory category and a conservative expected loss."""
    classified = classify_loans(
        *read_tables(spark, data_dir, "scored_loans", "dim_riesgo")
    )
    return cast_decimals_to_double(
        classified, "row_id", *_BAND_COLUMNS, "lgd_conservative", "conservative_loss"
    )


def bi_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the scored portfolio as CSV for the BI tool, and return the data read back from the export."""
    output = OutputFolder(spark, output_dir)
    scored_loans = read_table(spark, data_dir, "scored_loans")
    write_extract(output, BI_EXTRACT_NAME, scored_loans)
    exported = read_extract(output, BI_EXTRACT_NAME, scored_loans.schema)
    output.report(
        f"bi_extract_{settings.stamp}",
        {"location": output.path(BI_EXTRACT_NAME), "rows": exported.count()},
    )
    return exported
