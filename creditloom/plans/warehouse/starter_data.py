"""Seed data for the rating scale and product catalogue, used when a lender does not supply its own."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sql import literal

# The standard rating scale, ordered from best to worst. The bands cover the full PD range with no gaps.
RATING_COLUMNS = """codigo_riesgo, rating_maestro, grado_interno, sub_grado, banda_pd, pd_minimo, pd_maximo,
    banda_lgd, lgd_esperada, categoria_regulatoria, requiere_provision_especial"""
RATING_BANDS = (
    ("RISK_A1", "AAA", "A", "A1", "0-1%", 0.00, 0.01, "0-20%", 0.10, "A", False),
    ("RISK_A2", "AA", "A", "A2", "1-2%", 0.01, 0.02, "0-20%", 0.15, "A", False),
    ("RISK_B1", "A", "B", "B1", "2-3%", 0.02, 0.03, "10-30%", 0.20, "A", False),
    ("RISK_B2", "BBB", "B", "B2", "3-5%", 0.03, 0.05, "15-35%", 0.25, "B", False),
    ("RISK_C1", "BB", "C", "C1", "5-8%", 0.05, 0.08, "20-40%", 0.30, "B", False),
    ("RISK_C2", "B", "C", "C2", "8-12%", 0.08, 0.12, "25-45%", 0.35, "C", False),
    ("RISK_D1", "CCC", "D", "D1", "12-18%", 0.12, 0.18, "30-50%", 0.40, "C", True),
    ("RISK_D2", "CC", "D", "D2", "18-25%", 0.18, 0.25, "35-55%", 0.45, "D", True),
    ("RISK_E1", "C", "E", "E1", "25-35%", 0.25, 0.35, "40-60%", 0.50, "D", True),
    ("RISK_E2", "D", "E", "E2", "35-50%", 0.35, 0.50, "45-65%", 0.55, "E", True),
    ("RISK_F1", "D", "F", "F1", "50-70%", 0.50, 0.70, "50-70%", 0.60, "E", True),
    ("RISK_F2", "D", "F", "F2", "70-85%", 0.70, 0.85, "55-75%", 0.65, "E", True),
    ("RISK_G1", "D", "G", "G1", "85-95%", 0.85, 0.95, "60-80%", 0.70, "E", True),
    ("RISK_G2", "D", "G", "G2", "95-100%", 0.95, 1.00, "65-85%", 0.75, "E", True),
)

# The standard product catalogue.
PRODUCT_COLUMNS = """codigo_producto, linea_negocio, tipo_producto, proposito_credito, grado_credito,
    categoria_riesgo, tasa_interes_base, plazo_maximo_meses, monto_minimo, monto_maximo, requiere_colateral"""
PRODUCTS = (
    (
        "PERS_A",
        "Consumo",
        "Personal",
        "PERSONAL",
        "A",
        "Bajo Riesgo",
        8.5,
        60,
        1000,
        50000,
        False,
    ),
    (
        "PERS_B",
        "Consumo",
        "Personal",
        "PERSONAL",
        "B",
        "Riesgo Medio",
        12.5,
        60,
        1000,
        40000,
        False,
    ),
    (
        "PERS_C",
        "Consumo",
        "Personal",
        "PERSONAL",
        "C",
        "Riesgo Medio",
        15.5,
        48,
        1000,
        30000,
        False,
    ),
    (
        "EDUC_A",
        "Educación",
        "Educativo",
        "EDUCATION",
        "A",
        "Bajo Riesgo",
        7.5,
        84,
        2000,
        100000,
        False,
    ),
    (
        "EDUC_B",
        "Educación",
        "Educativo",
        "EDUCATION",
        "B",
        "Riesgo Medio",
        10.5,
        84,
        2000,
        80000,
        False,
    ),
    (
        "MED_A",
        "Salud",
        "Médico",
        "MEDICAL",
        "A",
        "Bajo Riesgo",
        9.0,
        36,
        500,
        25000,
        False,
    ),
    (
        "MED_B",
        "Salud",
        "Médico",
        "MEDICAL",
        "B",
        "Riesgo Medio",
        13.0,
        36,
        500,
        20000,
        False,
    ),
    (
        "VEH_A",
        "Vehículos",
        "Automotriz",
        "VENTURE",
        "A",
        "Bajo Riesgo",
        6.5,
        72,
        5000,
        200000,
        True,
    ),
    (
        "VEH_B",
        "Vehículos",
        "Automotriz",
        "VENTURE",
        "B",
        "Riesgo Medio",
        9.5,
        72,
        5000,
        150000,
        True,
    ),
    (
        "HOME_A",
        "Vivienda",
        "Mejoras Hogar",
        "HOMEIMPROVEMENT",
        "A",
        "Bajo Riesgo",
        8.0,
        120,
        3000,
        300000,
        True,
    ),
    (
        "HOME_B",
        "Vivienda",
        "Mejoras Hogar",
        "HOMEIMPROVEMENT",
        "B",
        "Riesgo Medio",
        11.0,
        120,
        3000,
        200000,
        True,
    ),
    (
        "DEBT_A",
        "Consolidación",
        "Deuda",
        "DEBTCONSOLIDATION",
        "A",
        "Bajo Riesgo",
        9.5,
        60,
        2000,
        80000,
        False,
    ),
    (
        "DEBT_B",
        "Consolidación",
        "Deuda",
        "DEBTCONSOLIDATION",
        "B",
        "Riesgo Medio",
        14.0,
        60,
        2000,
        60000,
        False,
    ),
)


def standard_rating_scale(spark: SparkSession) -> DataFrame:
    """Return the standard rating scale with surrogate keys."""
    return _create_df_with_ids(spark, RATING_BANDS, f"id_riesgo, {RATING_COLUMNS}")


def standard_products(spark: SparkSession) -> DataFrame:
    """Return the standard product catalogue with surrogate keys."""
    return _create_df_with_ids(spark, PRODUCTS, f"id_producto, {PRODUCT_COLUMNS}")


SEED_TABLES = {
    "dim_riesgo": standard_rating_scale,
    "dim_producto_credito": standard_products,
}


def _create_df_with_ids(
    spark: SparkSession, rows: Iterable[tuple], columns: str
) -> DataFrame:
    values = ", ".join(
        f"({row_id}, {', '.join(map(literal, row))})"
        for row_id, row in enumerate(rows, start=1)
    )
    return spark.sql(f"SELECT * FROM VALUES {values} AS rows ({columns})")
