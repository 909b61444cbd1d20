"""Boundary and edge-case tests for SQL expression helpers and derived features."""

import calendar
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from creditloom.features import applications, tape
from creditloom.features.derivation import derive_features
from creditloom.functions import amortization, bands, dates, numeric
from creditloom.functions.sql import literal, map_lookup, one_of, quote
from tests.helpers import create_df

money_amounts = st.integers(-(10**19), 10**19).map(
    lambda amount: Decimal(amount).scaleb(-2)
)


def evaluate_expressions(spark, *expressions):
    return list(spark.sql(f"SELECT {', '.join(expressions)}").first())


@given(
    st.lists(
        st.text(st.characters(codec="utf-8")) | st.floats(allow_nan=False),
        min_size=10,
        max_size=30,
    )
)
@example(
    [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "\\u0041",
        "100%_",
        "line\nbreak",
        5e-324,
        float("-inf"),
    ]
)
@example(
    [
        None,
        True,
        -(2**63),
        Decimal("-1.50"),
        date(2024, 2, 29),
        datetime(2024, 1, 1, 2, 3, 4, 5),
        ["a", None],
    ]
)
def test_sql_literals_round_trip(spark, values):
    assert evaluate_expressions(spark, *map(literal, values)) == values


def test_quote_escapes_special_characters_in_column_names(spark):
    name = "odd `name`.with a dot"
    assert spark.range(1).toDF(name).selectExpr(quote(name)).columns == [name]


def test_empty_lists_and_mappings_produce_valid_sql(spark):
    assert evaluate_expressions(
        spark,
        one_of("1", []),
        map_lookup("1", {}, "none"),
        map_lookup("NULL", {1: "a"}, "b"),
    ) == [False, "none", "b"]


@given(st.lists(st.tuples(money_amounts, money_amounts), min_size=20, max_size=60))
@example(
    [
        (Decimal(part), Decimal(whole))
        for part, whole in [(1, 800), (-1, 800), (1, -800), (1, 0), (-1, 10**9)]
    ]
)
@example(
    [
        (Decimal("1249999999999999.99"), Decimal(10**18)),
        (Decimal("4611686018427390.01"), Decimal("0.01")),
    ]
)
def test_rounded_percent_is_exact_and_rounds_half_away_from_zero(spark, pairs):
    df = create_df(spark, "part decimal(22,2), whole decimal(22,2)", pairs)
    actual = [
        value
        for (value,) in df.selectExpr(
            numeric.rounded_percent("part", "whole")
        ).collect()
    ]
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        assert actual == [
            float(round(100 * part / whole, 2)) if whole else None
            for part, whole in pairs
        ]


def test_percent_equal_to_threshold_is_neither_above_nor_below(spark):
    cases = [
        ("50.05", "1001.00"),
        ("50.06", "1001.00"),
        ("-50.06", "-1001.00"),
        ("50.04", "1001.00"),
        ("1.0", "0.0"),
    ]
    assert evaluate_expressions(
        spark, *(numeric.percent_above(*case, 5.0) for case in cases)
    ) == [False, True, True, False, False]
    assert evaluate_expressions(
        spark, *(numeric.percent_below(*case, 5.0) for case in cases)
    ) == [False, False, False, True, False]


def test_clip_preserves_nulls(spark):
    clipped = (
        numeric.clip(value, 0.0, 1.0) for value in ("-1D", "0.5D", "2D", "double(NULL)")
    )
    assert evaluate_expressions(spark, *clipped) == [0.0, 0.5, 1.0, None]


def test_date_keys_match_python_calendar(spark):
    days = [
        (year, month, day)
        for year in (1900, 2000, 2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    keys_df = create_df(
        spark,
        "key int",
        [(year * 10000 + month * 100 + day,) for year, month, day in days],
    )
    date_expr = f"if({dates.is_valid_date_key('key')}, {dates.key_date('key')}, NULL)"
    actual = keys_df.selectExpr(
        date_expr, dates.Calendar().is_month_end("key")
    ).collect()
    for (year, month, day), (value, is_month_end) in zip(days, actual):
        days_in_month = calendar.monthrange(year, month)[1] if 1 <= month <= 12 else -1
        assert value == (date(year, month, day) if 1 <= day <= days_in_month else None)
        assert is_month_end == (year >= 2023 and day == days_in_month)


def test_complete_months_excludes_partial_months(spark):
    cases = {
        (20230131, 20230228): 0,
        (20230131, 20230301): 1,
        (20230115, 20240115): 12,
        (20230228, 20230131): 0,
    }
    cases |= {(20230315, 20230215): -1}
    assert evaluate_expressions(
        spark, *(dates.complete_months(str(a), str(b)) for a, b in cases)
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("scale", "labels"),
    [
        (
            bands.AGE_GROUP,
            {25: "18-25", 26: "26-35", 65: "51-65", 66: "65+", None: None},
        ),
        (
            bands.INCOME_BRACKET,
            {50_000: "Low", 50_001: "Medium", 100_000: "Medium", 100_001: "High"},
        ),
        (
            bands.RISK_BUCKET,
            {39.99: "Low", 40.0: "Medium", 70.0: "High", None: "Desconocido"},
        ),
        (
            bands.RISK_SEGMENT,
            {50.0: "Bajo Riesgo", 100.0: "Alto Riesgo", 100.01: "Riesgo Extremo"},
        ),
        (
            bands.DEBT_BUCKET,
            {0.2: "<=0.2", 0.6: "0.4-0.6", 0.61: ">0.6", None: "Desconocido"},
        ),
        (
            bands.ARREARS,
            {
                None: "AL_DIA",
                -3: "AL_DIA",
                30: "MORA_30",
                31: "MORA_60",
                90: "MORA_90",
                91: "DEFAULT",
            },
        ),
    ],
)
def test_band_boundaries(spark, scale, labels):
    assert evaluate_expressions(
        spark, *(scale.of(literal(value)) for value in labels)
    ) == list(labels.values())


def test_invalid_bands_and_calendars_are_rejected():
    with pytest.raises(ValueError):
        bands.Bands((2, 1), ("a", "b", "c"))
    with pytest.raises(ValueError):
        dates.Calendar(date(2024, 1, 2), date(2024, 1, 1))


def test_installments_and_implied_terms(spark):
    payments = evaluate_expressions(
        spark,
        *(
            amortization.installment("10000", rate, 36)
            for rate in ("0.01D", "0D", "(-1D)")
        ),
    )
    assert payments == [
        pytest.approx(332.1431, abs=1e-4),
        pytest.approx(277.7778, abs=1e-4),
        None,
    ]
    terms = (
        amortization.implied_term("10000", "0.01D", payment)
        for payment in ("0D", "100D", "101D", "500D", "5000D")
    )
    assert evaluate_expressions(spark, *terms) == [None, None, 120, 23, 6]


def test_risk_score_treats_missing_components_as_zero(spark):
    schema = "cb_person_default_on_file string, loan_grade string, loan_int_rate double"
    loans_df = create_df(
        spark,
        schema,
        [("Y", "A", 30.0), ("N", "G", 11.61), (None, None, None), ("y", "a", 0.0)],
    )
    assert [
        row.risk_score
        for row in derive_features(loans_df, applications.RISK_TARGETS).collect()
    ] == [140.0, 30.0, 0.0, 0.0]


def test_features_are_skipped_without_inputs_and_never_overwritten(spark):
    loans_df = create_df(
        spark,
        "loan_amnt bigint, person_income bigint, loan_to_income_ratio double",
        [(10, 100, 9.0)],
    )
    derived_df = derive_features(loans_df, *applications.ALL_STAGES)
    assert set(derived_df.columns) - set(loans_df.columns) == {
        "ead_amount",
        "income_bracket",
    }
    assert derived_df.first().loan_to_income_ratio == 9.0


def test_only_defaulted_loans_have_a_loss_rate(spark):
    schema = "loan_status string, funded_amnt double, total_rec_prncp double, recoveries double"
    loans = [
        ("Default", 1e3, 300.0, 100.0),
        ("Current", 1e3, 300.0, 100.0),
        ("Default", 0.0, 0.0, 0.0),
    ]
    actual = (
        derive_features(create_df(spark, schema, loans), tape.RISK_TARGETS)
        .select("loss_amount", "loss_rate")
        .collect()
    )
    assert list(map(tuple, actual)) == [(600.0, 0.6), (600.0, None), (0.0, None)]
