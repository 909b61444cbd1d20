"""Schemas for landed files, streaming feeds and warehouse tables."""

from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)
PAYMENT = DecimalType(10, 2)
RATE = DecimalType(5, 2)
PROBABILITY = DecimalType(6, 4)
FRACTION = DecimalType(5, 4)


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns. Files enforce no constraints; the warehouse audits count violations."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


APPLICATION_FILE_SCHEMA = layout(
    person_age=BIGINT,
    person_income=BIGINT,
    person_home_ownership=TEXT,
    person_emp_length=BIGINT,
    loan_intent=TEXT,
    loan_grade=TEXT,
    loan_amnt=BIGINT,
    loan_int_rate=DOUBLE,
    loan_status=TEXT,
    loan_percent_income=DOUBLE,
    cb_person_default_on_file=TEXT,
    cb_person_cred_hist_length=BIGINT,
)

TAPE_FILE_SCHEMA = layout(
    loan_amnt=DOUBLE,
    funded_amnt=DOUBLE,
    int_rate=DOUBLE,
    grade=TEXT,
    loan_status=TEXT,
    emp_title=TEXT,
    annual_inc=DOUBLE,
    issue_d=DATE,
    earliest_cr_line=DATE,
    last_pymnt_d=DATE,
    next_pymnt_d=DATE,
)

TAPE_REQUIRED_COLUMNS = ("loan_amnt", "funded_amnt", "int_rate", "grade", "loan_status")

# Loan tape columns known at origination. To avoid target leakage, models may use only these as features.
TAPE_CATEGORICAL_COLUMNS = tuple("""
    grade sub_grade emp_title emp_length home_ownership verification_status purpose addr_state
    initial_list_status application_type collateral_type
    """.split())
TAPE_DATE_COLUMNS = ("issue_d", "earliest_cr_line")
TAPE_NUMERIC_COLUMNS = tuple("""
    loan_amnt funded_amnt funded_amnt_inv term int_rate installment annual_inc dti delinq_2yrs fico_range_low
    fico_range_high inq_last_6mths mths_since_last_delinq mths_since_last_record open_acc pub_rec revol_bal
    revol_util total_acc collections_12_mths_ex_med mths_since_last_major_derog policy_code acc_now_delinq
    tot_coll_amt tot_cur_bal open_acc_6m open_act_il open_il_12m open_il_24m mths_since_rcnt_il total_bal_il
    il_util open_rv_12m open_rv_24m max_bal_bc all_util total_rev_hi_lim inq_fi total_cu_tl inq_last_12m
    """.split())

# Loan tape amounts known only after origination.
TAPE_OUTCOME_COLUMNS = tuple("""
    out_prncp out_prncp_inv total_pymnt total_pymnt_inv total_rec_prncp total_rec_int total_rec_late_fee recoveries
    collection_recovery_fee last_pymnt_amnt
    """.split())

_ORIGINATION_COLUMN_TYPES = {
    **dict.fromkeys(TAPE_CATEGORICAL_COLUMNS, TEXT),
    **dict.fromkeys(TAPE_DATE_COLUMNS, DATE),
    **dict.fromkeys(TAPE_NUMERIC_COLUMNS, DOUBLE),
}
NEW_LOANS_SCHEMA = layout(row_id=BIGINT, **_ORIGINATION_COLUMN_TYPES)
FULL_TAPE_SCHEMA = layout(
    **_ORIGINATION_COLUMN_TYPES,
    **dict.fromkeys(TAPE_OUTCOME_COLUMNS, DOUBLE),
    loan_status=TEXT,
    pymnt_plan=TEXT,
    last_pymnt_d=DATE,
    next_pymnt_d=DATE,
    loan_desc=TEXT,
)

SNAPSHOT_SCHEMA = layout(
    loan_id=TEXT,
    default_flag=INT,
    loan_amnt=DOUBLE,
    loan_int_rate=DOUBLE,
    debt_to_income_ratio=DOUBLE,
    loan_to_income_ratio=DOUBLE,
    person_age=DOUBLE,
    person_income=DOUBLE,
    person_home_ownership=TEXT,
    person_emp_length=DOUBLE,
    loan_intent=TEXT,
    loan_grade=TEXT,
    risk_score=DOUBLE,
    snapshot_date=DATE,
    processing_timestamp=TIMESTAMP,
    origination_date=DATE,
    closure_date=DATE,
    default_date=DATE,
    outstanding_at_default=DOUBLE,
    loss_amount=DOUBLE,
    recovered_amount=DOUBLE,
    loan_term=INT,
    loan_term_est=INT,
    status_final=TEXT,
    geo_region=TEXT,
    employment_type=TEXT,
    industry=TEXT,
    pep_flag=INT,
    high_risk_flag=INT,
    cb_person_cred_hist_length=DOUBLE,
    batch_id=TEXT,
    source_file=TEXT,
    data_version=TEXT,
    monthly_payment_estimate=DOUBLE,
    qc_error=INT,
)

SNAPSHOT_REQUIRED_COLUMNS = tuple(
    name
    for name in SNAPSHOT_SCHEMA.names
    if name not in ("loan_term_est", "monthly_payment_estimate")
)

# Snapshot columns in the feed from the offices, which also supply a row ID.
_SNAPSHOT_FEED_COLUMNS = """
    loan_id snapshot_date processing_timestamp default_flag status_final loan_amnt loan_int_rate
    debt_to_income_ratio loan_to_income_ratio person_age person_income person_emp_length risk_score loan_term_est
    person_home_ownership loan_intent loan_grade geo_region origination_date closure_date default_date batch_id
    source_file data_version
    """.split()
SNAPSHOT_FEED_SCHEMA = layout(
    row_id=BIGINT,
    **{name: SNAPSHOT_SCHEMA[name].dataType for name in _SNAPSHOT_FEED_COLUMNS},
)

DIM_TIEMPO_SCHEMA = layout(
    id_fecha=INT,
    fecha=DATE,
    anio=INT,
    mes=INT,
    trimestre=INT,
    semana=INT,
    dia_semana=INT,
    mes_nombre=TEXT,
    trimestre_nombre=TEXT,
    es_fin_mes=BOOLEAN,
    es_dia_habil=BOOLEAN,
    periodo_regulatorio=TEXT,
)

DIM_CLIENTE_SCHEMA = layout(
    id_cliente=BIGINT,
    codigo_cliente=TEXT,
    edad=INT,
    grupo_edad=TEXT,
    ingreso_anual=MONEY,
    bracket_ingreso=TEXT,
    tipo_vivienda=TEXT,
    anos_empleo=INT,
    categoria_empleo=TEXT,
    longitud_historial_crediticio=INT,
    tiene_default_previo=BOOLEAN,
    segmento_cliente=TEXT,
    score_crediticio=RATE,
    region=TEXT,
    estado=TEXT,
    ciudad=TEXT,
    fecha_inicio=DATE,
    fecha_fin=DATE,
    es_actual=BOOLEAN,
    version=INT,
)

DIM_PRODUCTO_CREDITO_SCHEMA = layout(
    id_producto=BIGINT,
    codigo_producto=TEXT,
    linea_negocio=TEXT,
    tipo_producto=TEXT,
    proposito_credito=TEXT,
    grado_credito=TEXT,
    categoria_riesgo=TEXT,
    tasa_interes_base=RATE,
    plazo_maximo_meses=INT,
    monto_minimo=MONEY,
    monto_maximo=MONEY,
    requiere_colateral=BOOLEAN,
    tipo_colateral=TEXT,
    descripcion=TEXT,
    activo=BOOLEAN,
)

DIM_RIESGO_SCHEMA = layout(
    id_riesgo=BIGINT,
    codigo_riesgo=TEXT,
    rating_maestro=TEXT,
    grado_interno=TEXT,
    sub_grado=TEXT,
    banda_pd=TEXT,
    pd_minimo=PROBABILITY,
    pd_maximo=PROBABILITY,
    banda_lgd=TEXT,
    lgd_esperada=FRACTION,
    categoria_regulatoria=TEXT,
    requiere_provision_especial=BOOLEAN,
    activo=BOOLEAN,
)

FACT_PRESTAMOS_SCHEMA = layout(
    id_prestamo=BIGINT,
    numero_prestamo=TEXT,
    id_fecha=INT,
    id_cliente=BIGINT,
    id_producto=BIGINT,
    id_riesgo=BIGINT,
    id_fecha_originacion=INT,
    monto_original=MONEY,
    monto_actual=MONEY,
    saldo_pendiente=MONEY,
    tasa_interes=RATE,
    plazo_meses=INT,
    plazo_restante=INT,
    estado_prestamo=TEXT,
    dias_mora=INT,
    categoria_mora=TEXT,
    probabilidad_default=PROBABILITY,
    perdida_dado_default=FRACTION,
    exposicion_en_default=MONEY,
    perdida_esperada=MONEY,
    score_riesgo=DecimalType(6, 2),
    ingreso_cliente=MONEY,
    ratio_deuda_ingreso=FRACTION,
    ratio_prestamo_ingreso=FRACTION,
    pago_mensual_estimado=PAYMENT,
    en_default=BOOLEAN,
    provision_requerida=MONEY,
    provision_constituida=MONEY,
    capital_economico=MONEY,
    total_pagos_realizados=MONEY,
    total_intereses_pagados=MONEY,
    total_capital_pagado=MONEY,
    fecha_proceso=DATE,
    usuario_proceso=TEXT,
)

FACT_PAGOS_SCHEMA = layout(
    id_pago=BIGINT,
    numero_prestamo=TEXT,
    id_fecha_pago=INT,
    numero_cuota=INT,
    monto_total_pago=PAYMENT,
    monto_capital=PAYMENT,
    monto_interes=PAYMENT,
    monto_mora=PAYMENT,
    monto_otros_cargos=PAYMENT,
    estado_pago=TEXT,
    dias_retraso=INT,
    canal_pago=TEXT,
    fecha_creacion=TIMESTAMP,
)

FACT_PROVISIONES_SCHEMA = layout(
    id_provision=BIGINT,
    numero_prestamo=TEXT,
    id_fecha=INT,
    provision_anterior=MONEY,
    provision_calculada=MONEY,
    provision_constituida=MONEY,
    ajuste_provision=DecimalType(13, 2),
    motivo_ajuste=TEXT,
    tipo_provision=TEXT,
    metodologia=TEXT,
)

# Default values for warehouse columns that are missing or null in a load.
COLUMN_DEFAULTS = {
    "es_actual": True,
    "activo": True,
    "tiene_default_previo": False,
    "requiere_colateral": False,
    "requiere_provision_especial": False,
    "en_default": False,
    "fecha_fin": date(9999, 12, 31),
    "version": 1,
    "dias_mora": 0,
    "provision_requerida": 0,
    "provision_constituida": 0,
    "total_pagos_realizados": 0,
    "total_intereses_pagados": 0,
    "total_capital_pagado": 0,
    "monto_mora": 0,
    "monto_otros_cargos": 0,
    "dias_retraso": 0,
}
