"""Model evaluation metrics for any scored table, computed overall or per ``group_by`` group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.numeric import clip, pearson, ratio, total, is_non_constant
from creditloom.functions.sql import holds, literal, named, quote, with_columns
from creditloom.functions.windows import grand_total
from creditloom.operators.binning import (
    edges_of_position,
    melt_into_bins,
    quantile_edges,
)
from creditloom.operators.cumulative import running_totals
from creditloom.operators.quantiles import DECILES
from creditloom.operators.reshape import value_at_position, with_null_row

MACHINE_EPSILON = 2.0**-52
# Avoids log(0) for empty bins.
SMOOTHING = 1e-6


def score_check_exprs(score: str, min_score: float, max_score: float) -> dict[str, str]:
    """Build aggregate expressions that check that model scores are within range and not constant."""
    out_of_range = (
        f"count_if({score} < {literal(min_score)} OR {score} > {literal(max_score)})"
    )
    return {
        "n_scores": f"count({score})",
        "out_of_range": out_of_range,
        "passed": f"{out_of_range} = 0",
        "all_equal": holds(f"min({score}) = max({score})"),
    }


def classification_metrics(
    df: DataFrame,
    label: str,
    score: str,
    group_by: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1, accuracy, log loss and Brier score.

    Scores above ``threshold`` are predicted positive.
    """
    label, score = quote(label), quote(score)
    predicted_positive = f"{score} > {literal(threshold)}"
    likelihood = clip(
        f"if({label} = 1, {score}, 1 - {score})", MACHINE_EPSILON, 1 - MACHINE_EPSILON
    )
    metrics_df = df.groupBy(*group_by).agg(
        *named(
            tp=f"count_if({label} = 1 AND {predicted_positive})",
            fp=f"count_if({label} = 0 AND {predicted_positive})",
            fn=f"count_if({label} = 1 AND NOT {predicted_positive})",
            tn=f"count_if({label} = 0 AND NOT {predicted_positive})",
            log_loss=f"avg(-ln({likelihood}))",
            brier_score=f"avg(pow({score} - {label}, 2))",
        )
    )
    return metrics_df.selectExpr(
        "* EXCEPT (log_loss, brier_score)",
        f"coalesce({ratio('tp', 'tp + fp')}, 0D) AS precision_score",
        f"coalesce({ratio('tp', 'tp + fn')}, 0D) AS recall_score",
        f"coalesce({ratio('2 * tp', '2 * tp + fp + fn')}, 0D) AS f1_score",
        f"coalesce({ratio('tp + tn', 'tp + fp + fn + tn')}, 0D) AS accuracy",
        "log_loss",
        "brier_score",
    )


def discrimination_metrics(
    df: DataFrame, label: str, score: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact AUC, Gini, KS and concordance. All are null if either class is absent.

    Rows are first grouped by score to handle ties. All four metrics are then derived from the cumulative
    class counts in score order, which avoids pairwise row comparisons.
    """
    counts_df = df.groupBy(*group_by, score).agg(
        *named(bad=_class_count_expr(label, 1), good=_class_count_expr(label, 0))
    )
    cumulative_df = running_totals(
        counts_df,
        group_by,
        [score],
        running={"bad_so_far": "bad", "good_so_far": "good"},
        overall={"all_bad": "bad", "all_good": "good"},
        population=df,
    )
    total_pairs = "double(sum(bad)) * sum(good)"
    concordant = "sum(double(bad) * (good_so_far - good))"
    tied = "sum(double(bad) * good)"
    auc = ratio(f"{concordant} + {tied} / 2", total_pairs)
    return cumulative_df.groupBy(*group_by).agg(
        *named(
            n_defaults=total("bad"),
            n_good=total("good"),
            auc=auc,
            gini=f"2 * {auc} - 1",
            ks=f"max(abs({ratio('bad_so_far', 'all_bad')} - {ratio('good_so_far', 'all_good')}))",
            concordance=ratio(concordant, total_pairs),
        )
    )


def weight_of_evidence(df: DataFrame, label: str, scores: Sequence[str]) -> DataFrame:
    """Compute class counts, weight of evidence and information value per ``score`` column and decile ``bin_no``."""
    edges = quantile_edges(df, scores, [0.0, *DECILES, 1.0])
    binned_df = melt_into_bins(df, edges, [label]).filter("value IS NOT NULL")
    bin_counts_df = binned_df.groupBy(
        "position", *named(bin_no="greatest(bin, 1)")
    ).agg(
        *named(
            n_defaults=_class_count_expr(label, 1), n_good=_class_count_expr(label, 0)
        )
    )
    shares_df = with_columns(
        bin_counts_df,
        edges=edges_of_position(edges),
        bad=ratio("n_defaults", grand_total("n_defaults", ["position"])),
        good=ratio("n_good", grand_total("n_good", ["position"])),
    )
    woe = f"ln((good + {literal(SMOOTHING)}) / (bad + {literal(SMOOTHING)}))"
    return shares_df.select(
        *named(
            score=value_at_position(scores),
            bin_no="bin_no",
            lower_edge="edges[bin_no - 1]",
            upper_edge="coalesce(nullif(get(edges, bin_no), double('inf')), edges[0])",
            n_defaults="n_defaults",
            n_good="n_good",
            woe=woe,
            iv_part=f"(good - bad) * {woe}",
            information_value=grand_total(f"(good - bad) * {woe}", ["position"]),
        )
    )


def regression_metrics(
    df: DataFrame, observed: str, score: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute RMSE, MAE, MAPE (as a fraction), R squared, MSLE and correlation. Undefined metrics are null."""
    observed, score = quote(observed), quote(score)
    error = f"({score} - {observed})"
    non_null_df = df.filter(f"{error} IS NOT NULL")
    return non_null_df.groupBy(*group_by).agg(
        *named(
            n_rows="count(*)",
            rmse=f"sqrt(avg({error} * {error}))",
            mae=f"avg(abs{error})",
            mape=f"avg(abs({ratio(error, observed)}))",
            r2=f"if({is_non_constant(observed)}, 1 - {ratio(f'avg({error} * {error})', f'var_pop({observed})')}, NULL)",
            msle=f"avg(pow(log1p({score}) - log1p({observed}), 2))",
            correlation=pearson(score, observed),
        )
    )


def population_stability(
    base_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    drift_threshold: float = 0.1,
) -> DataFrame:
    """Compute each feature's population stability index (PSI) over the base period's deciles, plus a bin for nulls."""
    columns = [quote(name) for name in features]
    combined_df = base_df.selectExpr(*columns, "true AS _is_base").union(
        current_df.selectExpr(*columns, "false")
    )
    binned_df = melt_into_bins(
        with_null_row(combined_df),
        quantile_edges(base_df, features, DECILES),
        ["_is_base"],
    )
    count_exprs = named(
        in_base="count_if(_is_base)", in_current="count_if(NOT _is_base)"
    )
    bin_counts_df = binned_df.groupBy("position", "bin").agg(*count_exprs)

    def build_share_expr(count_col: str) -> str:
        return f"greatest({ratio(count_col, grand_total(count_col, ['position']))}, {literal(SMOOTHING)})"

    shares_df = with_columns(
        bin_counts_df,
        expected=build_share_expr("in_base"),
        actual=build_share_expr("in_current"),
    )
    psi = "if(sum(in_base) > 0 AND sum(in_current) > 0, sum((actual - expected) * ln(actual / expected)), NULL)"
    psi_df = shares_df.groupBy("position").agg(
        *named(
            feature=value_at_position(features),
            n_base="sum(in_base)",
            n_current="sum(in_current)",
            psi=psi,
            drift=holds(f"{psi} > {literal(drift_threshold)}"),
        )
    )
    return psi_df.drop("position")


def _class_count_expr(label: str, value: int) -> str:
    return f"count_if({quote(label)} = {value})"
