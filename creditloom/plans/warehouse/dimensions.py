"""Load the calendar, customer, product and rating dimensions.

Each load publishes the whole dimension as a new version, so a failed load leaves the previous version readable.
A load starts from the warehouse's current version, or from the source table if none has been published yet.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.applications import GRADES
from creditloom.functions import bands
from creditloom.functions.dates import Calendar, date_key, month_name
from creditloom.functions.sql import literal, named, one_of, struct_of, with_columns
from creditloom.operators.dedupe import latest_per_key, max_by_precedence
from creditloom.operators.dimensions import (
    OPEN_END_DATE,
    upsert,
    with_surrogate_keys,
    with_rating_band,
)
from creditloom.operators.joins import lookup_join
from creditloom.operators.reshape import union_all
from creditloom.session import run_in_parallel, materialize
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.output import OutputFolder
from creditloom.sources.schemas import (
    DIM_PRODUCTO_CREDITO_SCHEMA,
    DIM_RIESGO_SCHEMA,
    DIM_TIEMPO_SCHEMA,
    MONEY,
)
from creditloom.sources.tables import (
    TableValidationError,
    conform_to_schema,
    cast_decimals_to_double,
    read_table,
)

# A change to any of these columns creates a new SCD Type 2 version of the customer.
SCD2_TRACKED_COLUMNS = ("bracket_ingreso", "segmento_cliente", "score_crediticio")
ADDRESS_COLUMNS = ("region", "estado", "ciudad")
PURPOSE_EXPR = "upper(trim(loan_intent))"
# Minimum number of observed defaults required to recalibrate a band's expected LGD.
MIN_OBSERVATIONS = 30

_CARRY_FORWARD_COLUMNS = (
    "edad",
    "anos_empleo",
    "longitud_historial_crediticio",
    "tipo_vivienda",
)
_PRODUCT_KEY = ("proposito_credito", "grado_credito")


class VersionMergeResult(NamedTuple):
    """The merged dimension with an ``is_new`` flag, and the ignored updates with a ``reason`` column."""

    dimension: DataFrame
    ignored: DataFrame


def build_calendar(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build one calendar row per day. Weeks start on Sunday, and days before a year's first Sunday are week 0."""
    days = spark.sql(
        f"SELECT explode(sequence({literal(calendar.first_day)}, {literal(calendar.last_day)})) AS fecha"
    )
    return days.select(
        *named(
            id_fecha=date_key("fecha"),
            fecha="fecha",
            anio="year(fecha)",
            mes="month(fecha)",
            trimestre="quarter(fecha)",
            semana="int((dayofyear(fecha) + 7 - dayofweek(fecha)) div 7)",
            dia_semana="dayofweek(fecha)",
            mes_nombre=month_name("month(fecha)"),
            trimestre_nombre="'Q' || quarter(fecha)",
            es_fin_mes="fecha = last_day(fecha)",
            es_dia_habil="weekday(fecha) < 5",
            periodo_regulatorio="if(fecha = last_day(fecha) AND month(fecha) % 3 = 0, 'TRIMESTRE', 'MENSUAL')",
        )
    )


def load_calendar(output: OutputFolder, calendar: Calendar) -> DataFrame:
    """Insert missing dates into the calendar dimension, preserving edits to existing rows, such as marked holidays."""
    days = build_calendar(output.spark, calendar)
    stored = output.published("dim_tiempo")
    merged = (
        days
        if stored is None
        else upsert(stored, days, ["id_fecha"], ["fecha"]).drop("merge_action")
    )
    return output.publish("dim_tiempo", conform_to_schema(merged, DIM_TIEMPO_SCHEMA))


def merge_customer_versions(
    customers: DataFrame, updates: DataFrame
) -> VersionMergeResult:
    """Apply an SCD Type 2 merge: insert a version for each change to ``SCD2_TRACKED_COLUMNS`` and expire the previous one.

    Updates are first deduplicated per customer and day, which bounds each window partition by the number of days.
    Updates dated on or before the start of the customer's latest version are ignored, making the merge idempotent.
    """
    has_key = "codigo_cliente IS NOT NULL AND fecha_cambio IS NOT NULL"
    version_columns = [
        "id_cliente",
        "fecha_inicio",
        "version",
        "tiene_default_previo",
        *SCD2_TRACKED_COLUMNS,
        *_CARRY_FORWARD_COLUMNS,
    ]
    latest_versions = customers.groupBy("codigo_cliente").agg(
        *named(head=max_by_precedence(version_columns, ["fecha_inicio", "id_cliente"]))
    )
    daily_updates = latest_per_key(
        updates.filter(has_key), ["codigo_cliente", "fecha_cambio"], ["update_id"]
    )
    daily_updates = materialize(
        with_columns(
            daily_updates.join(latest_versions, "codigo_cliente", "left"),
            bracket_ingreso=bands.INCOME_BRACKET.of("ingreso_anual"),
            is_timely="head IS NULL OR fecha_cambio > head.fecha_inicio",
        )
    )
    new_versions = materialize(_build_new_versions(daily_updates.filter("is_timely")))

    versions_to_expire = new_versions.filter("closes_id IS NOT NULL").selectExpr(
        "closes_id AS id_cliente", "fecha_inicio AS succeeded_on"
    )
    existing = with_columns(
        customers.join(versions_to_expire, "id_cliente", "left"),
        fecha_fin="coalesce(date_sub(succeeded_on, 1), fecha_fin)",
        es_actual="if(succeeded_on IS NULL, es_actual, false)",
        is_new="false",
    )
    inserted = with_surrogate_keys(
        new_versions, customers, "id_cliente", ["codigo_cliente", "fecha_inicio"]
    )
    ignored = [
        with_columns(
            updates.filter(f"NOT ({has_key})").distinct(),
            reason="'missing_customer_or_date'",
        ),
        with_columns(
            updates.filter(has_key)
            .distinct()
            .join(daily_updates, "update_id", "left_anti"),
            reason="'superseded_same_day'",
        ),
        daily_updates.filter("NOT is_timely").selectExpr(
            *updates.columns, "'not_after_newest_version' AS reason"
        ),
    ]
    merged = union_all([existing, with_columns(inserted, is_new="true")])
    return VersionMergeResult(
        merged.selectExpr(*customers.columns, "is_new"), union_all(ignored)
    )


def _build_new_versions(updates: DataFrame) -> DataFrame:
    customer_window = "OVER (PARTITION BY codigo_cliente ORDER BY fecha_cambio)"
    current_values = f"if(head IS NULL, NULL, struct({', '.join(f'head.{name} AS {name}' for name in SCD2_TRACKED_COLUMNS)}))"
    with_previous = with_columns(
        updates,
        before=f"coalesce(lag({struct_of(SCD2_TRACKED_COLUMNS)}) {customer_window}, {current_values})",
    )
    changes = with_previous.filter(f"NOT before <=> {struct_of(SCD2_TRACKED_COLUMNS)}")
    filled_changes = with_columns(
        changes,
        **{name: f"coalesce({name}, head.{name})" for name in _CARRY_FORWARD_COLUMNS},
    )
    return with_columns(
        filled_changes,
        grupo_edad=bands.AGE_GROUP.of("edad"),
        categoria_empleo=bands.EMPLOYMENT_CATEGORY.of("anos_empleo"),
        tiene_default_previo="coalesce(head.tiene_default_previo, false)",
        fecha_inicio="fecha_cambio",
        fecha_fin=f"coalesce(date_sub(lead(fecha_cambio) {customer_window}, 1), {OPEN_END_DATE})",
        es_actual=f"lead(fecha_cambio) {customer_window} IS NULL",
        version=f"if(head IS NULL, 0, coalesce(head.version, 1)) + row_number() {customer_window}",
        closes_id=f"if(row_number() {customer_window} = 1, head.id_cliente, NULL)",
    ).drop("head", "before")


def overwrite_contact_details(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply a customer's latest non-null housing type and complete address to all versions, and add a ``changed`` flag."""
    order_columns = ["fecha_cambio", "update_id"]
    has_address = " AND ".join(f"{name} IS NOT NULL" for name in ADDRESS_COLUMNS)
    latest = updates.groupBy("codigo_cliente").agg(
        *named(
            housing=f"{max_by_precedence(['tipo_vivienda'], order_columns)} FILTER (WHERE tipo_vivienda IS NOT NULL)",
            address=f"{max_by_precedence(ADDRESS_COLUMNS, order_columns)} FILTER (WHERE {has_address})",
        )
    )
    update_exprs = {
        name: f"coalesce(address.{name}, {name})" for name in ADDRESS_COLUMNS
    }
    update_exprs["tipo_vivienda"] = "coalesce(housing.tipo_vivienda, tipo_vivienda)"
    has_changed = " OR ".join(
        f"NOT {expr} <=> {name}" for name, expr in update_exprs.items()
    )
    merged = with_columns(
        lookup_join(customers, latest, ["codigo_cliente"]),
        **update_exprs,
        changed=has_changed,
    )
    return merged.selectExpr(*customers.columns, "changed")


def merge_products(products: DataFrame, applications: DataFrame) -> DataFrame:
    """Upsert products with the minimum and maximum requested loan amounts, and add a ``merge_action`` column."""
    valid_applications = applications.filter(
        f"loan_amnt > 0 AND {one_of('loan_grade', GRADES)} AND trim(loan_intent) <> ''"
    )
    amount_ranges = valid_applications.groupBy(
        *named(proposito_credito=PURPOSE_EXPR, grado_credito="loan_grade")
    ).agg(*named(monto_minimo="min(loan_amnt)", monto_maximo="max(loan_amnt)"))
    staged_products = with_columns(
        amount_ranges,
        codigo_producto="proposito_credito || '_' || grado_credito",
        **dict.fromkeys(
            ("linea_negocio", "tipo_producto", "categoria_riesgo"),
            literal(bands.UNKNOWN),
        ),
        requiere_colateral="false",
        activo="true",
    )
    merged = materialize(
        upsert(
            products, staged_products, _PRODUCT_KEY, ["monto_minimo", "monto_maximo"]
        )
    )
    inserted = with_surrogate_keys(
        merged.filter("merge_action = 'inserted'"),
        products,
        "id_producto",
        _PRODUCT_KEY,
    )
    return merged.filter("merge_action <> 'inserted'").unionByName(inserted)


def revise_rating_scale(
    output: OutputFolder, rating_scale: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Apply ``revisions`` to ``rating_scale``, publish the result, and return the stored dimension.

    ``revisions`` has ``codigo_riesgo`` and any band attributes, such as the PD bounds. IDs, types and all other
    attributes are preserved. Raises ``TableValidationError`` if a code is unknown or duplicated.
    """
    code_counts = (
        revisions.groupBy("codigo_riesgo")
        .count()
        .join(rating_scale, "codigo_riesgo", "left")
    )
    if invalid_row := code_counts.filter("count > 1 OR id_riesgo IS NULL").first():
        raise TableValidationError(
            f"rating band {invalid_row.codigo_riesgo} is unknown or revised more than once"
        )
    update_columns = [name for name in revisions.columns if name != "id_riesgo"]
    return output.publish(
        "dim_riesgo",
        conform_to_schema(
            upsert(rating_scale, revisions, ["codigo_riesgo"], update_columns),
            DIM_RIESGO_SCHEMA,
        ),
    )


def calendar_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the calendar dimension, and return it with the loan fact row count for each date."""
    days = load_calendar(OutputFolder(spark, output_dir), settings.calendar)
    fact_counts = (
        read_table(spark, data_dir, "fact_prestamos")
        .groupBy("id_fecha")
        .agg(*named(fact_rows="count(*)"))
    )
    return with_columns(
        days.join(fact_counts, "id_fecha", "left"), fact_rows="coalesce(fact_rows, 0)"
    )


def customer_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge customer updates into the SCD Type 2 dimension and quarantine the ignored updates."""
    output = OutputFolder(spark, output_dir)
    updates = read_table(spark, data_dir, "customer_updates")
    merge_result = merge_customer_versions(
        read_current_dimension(output, data_dir, "dim_cliente"), updates
    )
    run_in_parallel(
        spark,
        lambda: output.publish("dim_cliente", merge_result.dimension.drop("is_new")),
        lambda: output.quarantine(
            "customer_updates", merge_result.ignored, settings.batch_id
        ),
    )
    validity_columns = ("fecha_inicio", "fecha_fin", "es_actual")
    return cast_decimals_to_double(
        merge_result.dimension,
        "id_cliente",
        "codigo_cliente",
        "version",
        *SCD2_TRACKED_COLUMNS,
        *validity_columns,
        "is_new",
    )


def customer_corrections_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the latest customer housing and address corrections without creating new versions (SCD Type 1)."""
    output = OutputFolder(spark, output_dir)
    updates = read_table(spark, data_dir, "customer_updates")
    corrected = overwrite_contact_details(
        read_current_dimension(output, data_dir, "dim_cliente"), updates
    )
    output.publish("dim_cliente", corrected.drop("changed"))
    return corrected.selectExpr(
        "id_cliente", "codigo_cliente", "tipo_vivienda", *ADDRESS_COLUMNS, "changed"
    )


def product_catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the product dimension from the applications' purposes, grades and amounts.

    An amount that overflows the column type is stored as null, and a copy of the product row is quarantined.
    """
    output = OutputFolder(spark, output_dir)
    amount_columns = ("monto_minimo", "monto_maximo")
    products = read_current_dimension(output, data_dir, "dim_producto_credito")
    merged = merge_products(products, read_table(spark, data_dir, "applications"))
    cast_exprs = {
        name: f"try_cast({name} AS {MONEY.simpleString()})" for name in amount_columns
    }
    overflow_rows = merged.filter(
        " OR ".join(f"NOT {expr} <=> {name}" for name, expr in cast_exprs.items())
    )
    output.publish(
        "dim_producto_credito",
        conform_to_schema(
            with_columns(merged, **cast_exprs), DIM_PRODUCTO_CREDITO_SCHEMA
        ),
    )
    output.quarantine(
        "products",
        with_columns(overflow_rows, reason="'amount_out_of_range'"),
        settings.batch_id,
    )
    return cast_decimals_to_double(
        merged,
        "id_producto",
        "codigo_producto",
        "merge_action",
        *_PRODUCT_KEY,
        *amount_columns,
    )


def rating_scale_recalibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set expected LGD to the mean observed loss rate for each band with at least ``MIN_OBSERVATIONS`` defaults."""
    output = OutputFolder(spark, output_dir)
    rating_scale = read_current_dimension(output, data_dir, "dim_riesgo")
    dedup_keys = ["numero_prestamo", "fecha_corte"]
    scored = read_table(spark, data_dir, "scored_loans").select(
        *dedup_keys, "row_id", "default_flag", "loss_rate", "pd_score"
    )
    defaulted_loans = latest_per_key(
        scored.dropna(subset=dedup_keys), dedup_keys, ["row_id"]
    ).filter("default_flag = 1")
    banded = with_rating_band(
        defaulted_loans.filter("loss_rate BETWEEN 0 AND 1"),
        rating_scale,
        "pd_score",
        ["codigo_riesgo"],
    )
    lgd_stats = materialize(
        banded.groupBy("codigo_riesgo").agg(
            *named(n="count(*)", observed_lgd="avg(loss_rate)")
        )
    )

    # Round to nine decimal places first so floating-point summation error cannot change how ties are rounded.
    revised_lgd_expr = "round(CAST(observed_lgd AS decimal(10, 9)), 4) AS lgd_esperada"
    revisions = (
        lgd_stats.dropna()
        .filter(f"n >= {MIN_OBSERVATIONS}")
        .selectExpr("codigo_riesgo", revised_lgd_expr)
    )
    previous_lgd = rating_scale.selectExpr("id_riesgo", "lgd_esperada AS previous_lgd")
    stored = revise_rating_scale(output, rating_scale, revisions).join(
        previous_lgd, "id_riesgo"
    )
    return cast_decimals_to_double(
        stored.join(lgd_stats, "codigo_riesgo", "left").selectExpr(
            *(
                "id_riesgo",
                "codigo_riesgo",
                "pd_minimo",
                "pd_maximo",
                "coalesce(n, 0) AS n_observations",
            ),
            *("observed_lgd", "previous_lgd", "lgd_esperada"),
            f"if(n >= {MIN_OBSERVATIONS}, 'updated', 'kept') AS merge_action",
        )
    )


def read_current_dimension(output: OutputFolder, data_dir: str, name: str) -> DataFrame:
    """Read the published dimension, falling back to the source table if it has not been loaded yet."""
    stored = output.published(name)
    return read_table(output.spark, data_dir, name) if stored is None else stored
