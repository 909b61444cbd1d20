"""Fuzzed copies of the sample tables, with nulls, ties, skewed keys, constant columns and edge-case strings.

All injected values are synthetic. Only the invariants that jobs may rely on are preserved: IDs are unique,
non-nullable columns stay non-null, and redelivered rows with the same ID are exact duplicates.
"""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import INPUT_TABLES, write_table

NON_NULLABLE_COLUMNS = {
    "fact_prestamos": """numero_prestamo id_fecha id_cliente id_producto id_riesgo id_fecha_originacion monto_original
        saldo_pendiente tasa_interes plazo_meses plazo_restante estado_prestamo fecha_proceso""",
    "payment_feed": """numero_prestamo id_fecha_pago numero_cuota monto_total_pago monto_capital monto_interes
        estado_pago""",
    "dim_cliente": """codigo_cliente edad grupo_edad ingreso_anual bracket_ingreso tipo_vivienda anos_empleo
        longitud_historial_crediticio segmento_cliente fecha_inicio""",
    "dim_producto_credito": """codigo_producto linea_negocio tipo_producto proposito_credito grado_credito
        categoria_riesgo""",
    "dim_riesgo": """codigo_riesgo rating_maestro grado_interno banda_pd pd_minimo pd_maximo banda_lgd lgd_esperada
        categoria_regulatoria""",
    "credit_lines": "statement_date",
}
TABLES_WITH_DUPLICATES = ("credit_lines", "payment_feed", "customer_updates")

# To simulate skew, about a third of the rows get the first row's value in these columns.
SKEWED_COLUMNS = {
    "applications": ["loan_id"],
    "snapshot_feed": ["loan_id", "batch_id"],
    "loan_tape": ["emp_title"],
    "scored_loans": ["codigo_cliente", "pd_score", "numero_prestamo"],
    "fact_prestamos": ["id_cliente", "numero_prestamo"],
    "payment_feed": ["numero_prestamo"],
    "dim_cliente": ["codigo_cliente"],
    "customer_updates": ["codigo_cliente"],
    "dim_producto_credito": ["grado_credito"],
}
CONSTANT_COLUMNS = {
    "applications": {
        "cb_person_cred_hist_length": None,
        "person_home_ownership": None,
        "employment_type": None,
    },
    "loan_tape": {"il_util": None, "addr_state": None, "policy_code": 0.1},
}
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "nan",
    "a,b",
    'say "hi"',
    "it's",
    "back\\slash",
    "${env:HOME}",
    "é",
    "e\u0301",
    "\uffee",
]
EDGE_CASE_STRINGS += ["\U0001f600", "two\nlines", "cr\r\nlf", "A ", "a", "#"]
EDGE_CASE_VALUES = {
    "id_fecha": [
        0,
        -5,
        20240229,
        20230229,
        20241301,
        20240431,
        20271231,
        20280131,
        20240315,
        2147483647,
    ],
    "id_fecha_originacion": [0, 20240131, 20250228, 20251231, 20240230],
    "id_fecha_pago": [0, -1, 20240231, 99999999],
    "pd_score": [0.0, 0.06, 0.5, 1.0, 1.00001, -0.1, 0.0599999999, 1e12],
    "loan_int_rate": [0.0, -3.0, -1200.0, -1500.0, 23.22, 60.0],
    "batch_id": ["ETL_20251231_180000\n", "ETL_2025123_180000", ""],
    "pd_maximo": [Decimal("0.5000"), Decimal("0.0010")],
}
EDGE_CASE_LINES = {
    ("applications", "quoted.csv"): [
        '\ufeff"person_age",loan_intent,loan_int_rate,loan_intent,"loan,amnt"',
        '30,"A, ""B""",1.5,second,1',
        '"31","N/A","-0.25",,',
        '32,un"quoted,1,x,1',
        '33,"open,1,x,1',
        '34,"a"b,1,x,1',
        "",
        " ",
        "+35, spaced ,1.,x,1",
        "9223372036854775808,null,.5,x,1",
        "-9223372036854775808,Null,1e3,x,1",
        f"\u0663,{'long ' * 5000},{'9' * 400},x,1",
        f'007,"{chr(34) * 4000}",007.50,x,1',
        "1,2,3,4",
        "1,2,3,4,5,6",
    ],
    ("applications", "no_header.csv"): [None, "1,2"],
    ("applications", "blank_header.csv"): ["", "1"],
    ("tape", "dates.csv"): [
        "loan_amnt,funded_amnt,int_rate,grade,loan_status,issue_d",
        *(
            f"1,1,1,A,Current,{day}"
            for day in ("2024-02-29", "2023-02-29", "Mar-2024", "mar-2024", "Foo-2024")
        ),
        *(
            f"1,1,1,A,Current,{day}"
            for day in ("2024-3-1", "2024-03-01 ", "2024-03-01T00:00", '"Dec-1969"')
        ),
    ],
    ("other", "dates.csv"): ["anything", "goes"],
}


def write_fuzzed_tables(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    """Write a fuzzed copy of every input table to ``target_dir``."""
    rng = random.Random(seed)
    for name in INPUT_TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        records = (
            _add_edge_case_files(table)
            if name == "landing_lines"
            else _fuzz_table(name, table, rng)
        )
        rng.shuffle(records)
        write_table(target_dir, name, pa.Table.from_pylist(records, table.schema))


def _fuzz_table(name: str, table: pa.Table, rng: random.Random) -> list[dict]:
    records, non_nullable = (
        table.to_pylist(),
        NON_NULLABLE_COLUMNS.get(name, "").split(),
    )
    first_record = dict(records[0])
    for record in records:
        for field in list(table.schema)[1:]:
            random_value = rng.random()
            if field.name in ("statement_date", "codigo_producto", "codigo_riesgo"):
                continue
            if random_value < 0.07 and field.name not in non_nullable:
                record[field.name] = None
            elif random_value > 0.93:
                record[field.name] = _pick_edge_case_value(
                    field, rng.choice(records)[field.name], rng
                )
        record |= {
            column: first_record[column]
            for column in SKEWED_COLUMNS.get(name, [])
            if rng.random() < 1 / 3
        }
        record |= CONSTANT_COLUMNS.get(name, {})
    if name == "credit_lines":
        prior_values = {"utilization_rate": 0.8, "current_balance": 10.0}
        records += [
            row
            | prior_values
            | {"statement_date": row["statement_date"] - timedelta(9)}
            for row in records[::5]
        ]
        records = list(
            {
                (row["account_id"], row["statement_date"]): row for row in records
            }.values()
        )
    elif name in TABLES_WITH_DUPLICATES:
        records = list({row[table.column_names[0]]: row for row in records}.values())
    return records + records[::7] if name in TABLES_WITH_DUPLICATES else records


def _pick_edge_case_value(
    field: pa.Field, sampled_value: object, rng: random.Random
) -> object:
    """Return a boundary value for the column, or a value sampled from another row to create a tie."""
    if field.name in EDGE_CASE_VALUES:
        return rng.choice(EDGE_CASE_VALUES[field.name])
    if pa.types.is_string(field.type):
        return rng.choice(EDGE_CASE_STRINGS)
    if sampled_value is None or isinstance(sampled_value, (bool, list, date)):
        return sampled_value
    return rng.choice([sampled_value, sampled_value - sampled_value, 0 - sampled_value])


def _add_edge_case_files(lines: pa.Table) -> list[dict]:
    extra_lines = [
        {"feed": feed, "file_name": file_name, "line_no": line_no, "line_text": text}
        for (feed, file_name), texts in EDGE_CASE_LINES.items()
        for line_no, text in enumerate(texts, start=1)
        if text is not None
    ]
    return lines.to_pylist() + [
        line | {"line_id": -index} for index, line in enumerate(extra_lines, start=1)
    ]
