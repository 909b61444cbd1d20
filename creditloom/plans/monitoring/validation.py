"""Score validation and model performance metrics for the scored portfolio, by month and overall."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features.applications import GRADES
from creditloom.functions.dates import month_index
from creditloom.functions.numeric import ratio, total
from creditloom.functions.sql import (
    holds,
    literal,
    named,
    one_of,
    named_struct,
    explode_structs,
    with_columns,
)
from creditloom.models.targets import EAD, LGD, PD, TARGETS, Target
from creditloom.operators import evaluation
from creditloom.operators.dedupe import latest_per_key
from creditloom.operators.dimensions import with_rating_band
from creditloom.operators.reshape import (
    ALL,
    with_month_and_overall_groups,
    label_months,
)
from creditloom.sources.tables import read_table, read_tables

IS_LABELLED = "default_flag IN (0, 1)"
IS_EVALUABLE = f"{IS_LABELLED} AND pd_score BETWEEN 0 AND 1"

# One-sided 99% critical value of the standard normal distribution.
CALIBRATION_Z_THRESHOLD = 2.326


def build_prediction_pairs(scored: DataFrame, *targets: Target) -> DataFrame:
    """Return one row per input row and ``model`` where both ``predicted`` and ``observed`` are non-null."""
    pairs_expr = explode_structs(
        named_struct(
            model=literal(target.name),
            predicted=target.score,
            observed=f"double({target.label})",
        )
        for target in targets
    )
    labelled = with_columns(
        scored, default_flag=f"if({IS_LABELLED}, default_flag, NULL)"
    )
    return labelled.selectExpr("*", pairs_expr).filter(
        "predicted IS NOT NULL AND observed IS NOT NULL"
    )


def scored_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the scored portfolio's default rate, score statistics and model-based expected loss."""
    expected_loss = total("pd_score * lgd_score * ead_score * monto_aprobado")
    measures = {
        "n_rows": "count(row_id)",
        "default_count": "count_if(default_flag = 1)",
        "default_rate": ratio("count_if(default_flag = 1)", f"count_if({IS_LABELLED})"),
    }
    for target in TARGETS:
        measures |= {
            f"avg_{target.name}": f"avg({target.score})",
            f"{target.name}_std": f"stddev_samp({target.score})",
        }
    measures |= {
        "total_expected_loss": expected_loss,
        "el_rate": ratio(expected_loss, "sum(monto_aprobado)"),
    }
    scored = with_month_and_overall_groups(
        read_table(spark, data_dir, "scored_loans"), "fecha_corte"
    )
    return label_months(scored.groupBy("month").agg(*named(**measures)))


def prediction_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the PD, LGD and EAD scores are within their valid ranges and are not constant."""
    checks = (
        named_struct(
            model=literal(target.name),
            **evaluation.score_check_exprs(target.score, target.low, target.high),
        )
        for target in TARGETS
    )
    scored = with_month_and_overall_groups(
        read_table(spark, data_dir, "scored_loans"), "fecha_corte"
    )
    monthly_results = scored.groupBy("month").agg(
        *named(n_rows="count(row_id)", checks=f"array({', '.join(checks)})")
    )
    model_results = monthly_results.selectExpr("month", "n_rows", "inline(checks)")
    return label_months(model_results).selectExpr(
        "cut_month",
        "model",
        "n_scores",
        "n_rows - n_scores AS n_null",
        "out_of_range",
        "passed",
        "all_equal",
    )


def pd_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1, accuracy, log loss and Brier score for the PD scores."""
    outcomes = _monthly_outcomes(spark, data_dir)
    return label_months(
        evaluation.classification_metrics(outcomes, PD.label, PD.score, ["month"])
    )


def pd_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact discrimination metrics for the PD scores: AUC, Gini, KS and concordance."""
    return label_months(
        evaluation.discrimination_metrics(
            _monthly_outcomes(spark, data_dir), PD.label, PD.score, ["month"]
        )
    )


def pd_woe_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight of evidence per PD score decile, and the score's information value."""
    outcomes = read_table(spark, data_dir, "scored_loans").filter(IS_EVALUABLE)
    return evaluation.weight_of_evidence(outcomes, PD.label, [PD.score]).drop("score")


def pd_calibration_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether observed defaults exceed expected defaults, per snapshot month and rating band.

    Rows are deduplicated to the latest record per loan and month. The z-score assumes independent defaults.
    """
    scored, rating_scale = read_tables(spark, data_dir, "scored_loans", "dim_riesgo")
    snapshots = scored.filter(
        "numero_prestamo IS NOT NULL AND fecha_corte IS NOT NULL"
    ).selectExpr(
        "numero_prestamo",
        f"{month_index('fecha_corte')} AS month",
        "fecha_corte",
        "row_id",
        PD.label,
        PD.score,
    )
    loans = latest_per_key(
        snapshots, ["numero_prestamo", "month"], ["fecha_corte", "row_id"]
    ).filter(IS_EVALUABLE)
    z_score = ratio(
        "sum(default_flag - pd_score)", "sqrt(sum(pd_score * (1 - pd_score)))"
    )
    bands = with_rating_band(loans, rating_scale, PD.score, ["codigo_riesgo"]).groupBy(
        "month", "codigo_riesgo"
    )
    return label_months(
        bands.agg(
            *named(
                loans="count(*)",
                observed_defaults="sum(default_flag)",
                expected_defaults="sum(pd_score)",
                z_score=z_score,
                underestimated=holds(f"{z_score} > {literal(CALIBRATION_Z_THRESHOLD)}"),
            )
        )
    )


def lgd_ead_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics for the LGD and EAD scores against observed values, overall and by grade."""
    pairs = build_prediction_pairs(
        read_table(spark, data_dir, "scored_loans"), LGD, EAD
    ).filter("predicted >= 0 AND observed >= 0")
    segment_expr = f"explode(if({one_of('loan_grade', GRADES)}, array('{ALL}', loan_grade), array('{ALL}')))"
    segmented = with_columns(pairs, segment=segment_expr)
    return evaluation.regression_metrics(
        segmented, "observed", "predicted", ["model", "segment"]
    )


def _monthly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = read_table(spark, data_dir, "scored_loans").filter(IS_EVALUABLE)
    return with_month_and_overall_groups(
        outcomes.selectExpr("fecha_corte", PD.label, PD.score), "fecha_corte"
    )
