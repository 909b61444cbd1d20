"""Rolling backtests of model scores, and benchmarks against simple average baselines."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.dates import month_index, month_label
from creditloom.functions.numeric import ratio
from creditloom.functions.sql import (
    literal,
    map_lookup,
    named,
    named_struct,
    explode_structs,
    with_columns,
)
from creditloom.models.targets import EAD, LGD, TARGETS
from creditloom.operators.joins import lookup_join
from creditloom.operators.reshape import with_null_row
from creditloom.plans.monitoring.validation import build_prediction_pairs
from creditloom.session import materialize
from creditloom.settings import DEFAULTS, Settings
from creditloom.sources.tables import read_table


class BacktestWindow(NamedTuple):
    """A window's length and calendar-aligned step in months, and the minimum row count for a conclusive result."""

    months: int
    ends_every: int = 1
    min_rows: int = 0


WINDOWS = {
    "pd": BacktestWindow(12),
    "lgd": BacktestWindow(24),
    "ead": BacktestWindow(12, ends_every=3, min_rows=1000),
}

# Each baseline predicts the historical mean outcome, grouped by these columns.
BASELINES = {
    "historical_average": (),
    "grade_average": ("loan_grade",),
    "vintage_average": ("vintage",),
}


def backtest(pairs: DataFrame, windows: dict[str, BacktestWindow]) -> DataFrame:
    """Compute the mean prediction, mean outcome and RMSE over each model's rolling windows.

    ``pairs`` holds dated rows from ``build_prediction_pairs``. Rows are pre-aggregated by month, so only the
    monthly totals are exploded across overlapping windows.
    """

    def lookup_setting(name: str) -> str:
        return map_lookup(
            "model", {model: getattr(window, name) for model, window in windows.items()}
        )

    monthly_totals = pairs.groupBy(
        "model", *named(month=month_index("fecha_corte"))
    ).agg(
        *named(
            n_rows="count(*)",
            predicted="sum(predicted)",
            observed="sum(observed)",
            squared_error="sum(pow(predicted - observed, 2))",
        )
    )
    last_end = f"least(month + {lookup_setting('months')} - 1, max(month) OVER (PARTITION BY model))"
    exploded = with_columns(
        with_columns(monthly_totals, last_end=last_end),
        end_month="explode(sequence(month, last_end))",
    )
    window_months = exploded.filter(
        f"(end_month + 1) % {lookup_setting('ends_every')} = 0"
    )
    return window_months.groupBy(
        "model", *named(window_end=month_label("end_month"))
    ).agg(
        *named(
            n_rows="sum(n_rows)",
            mean_predicted=ratio("sum(predicted)", "sum(n_rows)"),
            mean_observed=ratio("sum(observed)", "sum(n_rows)"),
            rmse=f"sqrt({ratio('sum(squared_error)', 'sum(n_rows)')})",
            enough_rows=f"sum(n_rows) >= {lookup_setting('min_rows')}",
        )
    )


def compare_with_baselines(
    pairs: DataFrame, models: list[str], test_start: date
) -> DataFrame:
    """Compute RMSE and MAE from ``test_start`` onward for each model and the ``BASELINES`` fitted on earlier rows."""
    pairs = pairs.selectExpr(
        "model",
        "predicted",
        "observed",
        "fecha_corte",
        "loan_grade",
        "year(fecha_originacion) AS vintage",
    )
    history = pairs.filter(f"fecha_corte < {literal(test_start)}").groupBy(
        "model", "loan_grade", "vintage"
    )
    history_totals = materialize(
        history.agg(*named(n="count(*)", outcome="sum(observed)"))
    )
    test_pairs = pairs.filter(f"fecha_corte >= {literal(test_start)}")
    for name, group_cols in BASELINES.items():
        means = history_totals.groupBy("model", *group_cols).agg(
            *named(**{name: ratio("sum(outcome)", "sum(n)")})
        )
        test_pairs = lookup_join(test_pairs, means, ["model", *group_cols])
    for model in models:
        test_pairs = with_null_row(test_pairs, model=model)

    predictors = {
        "model": "predicted",
        **{name: f"coalesce({name}, historical_average)" for name in BASELINES},
    }
    errors = explode_structs(
        named_struct(predictor=literal(name), error=f"{expr} - observed")
        for name, expr in predictors.items()
    )
    return (
        test_pairs.selectExpr("model", errors)
        .groupBy("model", "predictor")
        .agg(
            *named(
                n_rows="count(error)",
                rmse="sqrt(avg(error * error))",
                mae="avg(abs(error))",
            )
        )
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the PD, LGD and EAD scores against outcomes over rolling multi-month windows."""
    scored = read_table(spark, data_dir, "scored_loans").filter(
        "fecha_corte IS NOT NULL"
    )
    return backtest(build_prediction_pairs(scored, *TARGETS), WINDOWS)


def benchmark_baselines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Benchmark the LGD and EAD scores against historical, grade and vintage averages on out-of-time data."""
    pairs = build_prediction_pairs(
        read_table(spark, data_dir, "scored_loans"), LGD, EAD
    )
    return compare_with_baselines(
        pairs, [LGD.name, EAD.name], settings.periods.benchmark_start
    )
