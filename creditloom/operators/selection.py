"""Feature selection methods for a binary (0/1) label.

Each method reduces the input to a few rows per feature in a single aggregation and computes scores from those.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.numeric import ratio, is_non_constant
from creditloom.functions.sql import literal, named, quote, with_columns
from creditloom.functions.windows import grand_total, ranking
from creditloom.operators.binning import melt_into_bins, quantile_edges
from creditloom.operators.correlation import correlation_matrix
from creditloom.operators.imputation import fill_missing
from creditloom.operators.quantiles import DECILES
from creditloom.operators.reshape import value_at_position, melt, with_null_row


def flag_correlated_features(
    df: DataFrame, features: Sequence[str], threshold: float = 0.95
) -> DataFrame:
    """For each feature, count the earlier features whose absolute correlation with it exceeds ``threshold``.

    A feature is ``selected`` if there are none. Earlier features count even if they are not selected themselves.
    """
    is_correlated = f"abs(correlation) > {literal(threshold)}"
    pairs_df = with_null_row(correlation_matrix(df, features), later=0)
    summary_df = pairs_df.groupBy(*named(position="later")).agg(
        *named(
            max_abs_correlation="max(abs(correlation))",
            n_correlated=f"int(count_if({is_correlated}))",
            first_correlated=f"min_by(get({literal(list(features))}, earlier), earlier) FILTER (WHERE {is_correlated})",
        )
    )
    return summary_df.selectExpr(
        f"{value_at_position(features)} AS feature",
        "position + 1 AS column_no",
        "* EXCEPT (position)",
        "n_correlated = 0 AS selected",
    )


def mutual_information(
    df: DataFrame, features: Sequence[str], label: str, top: int
) -> DataFrame:
    """Rank decile-binned features by mutual information with the label, in nats. Missing values are imputed as 0."""
    imputed_df = fill_missing(df, dict.fromkeys(features, 0.0))
    binned_df = melt_into_bins(
        with_null_row(imputed_df),
        quantile_edges(imputed_df, features, DECILES),
        [label],
    )
    contingency_df = with_columns(
        binned_df.groupBy("position", "bin", label).agg(*named(n="count(bin)")),
        n_bin=grand_total("n", ["position", "bin"]),
        n_class=grand_total("n", ["position", quote(label)]),
        n_all=grand_total("n", ["position"]),
    )
    lift = ratio("double(n) * n_all", "double(n_bin) * n_class")
    scores_df = contingency_df.groupBy("position").agg(
        *named(
            feature=value_at_position(features),
            n_bins="size(collect_set(bin))",
            mutual_information=f"coalesce(sum({ratio('n', 'n_all')} * ln({lift})), 0D)",
        )
    )
    ranked_df = with_columns(
        scores_df, ranking=ranking("round(mutual_information, 10) DESC, position")
    )
    return with_columns(ranked_df, selected=f"ranking <= {top}").drop("position")


def chi2_and_anova(
    df: DataFrame, features: Sequence[str], label: str, top: int
) -> DataFrame:
    """Compute each feature's chi-squared and one-way ANOVA F against the label. Missing values are imputed as 0.

    Chi-squared compares per-class sums of the feature, shifted to a minimum of 1, with the sums expected from the
    class sizes. This equals the between-class sum of squares divided by the shifted mean, so one scan yields both.
    """
    melted_df = with_columns(
        melt(with_null_row(df), features, [label]), value="coalesce(value, 0D)"
    )
    class_stats_df = melted_df.groupBy("position", label).agg(
        *named(
            n=f"count({quote(label)})",
            low="min(value)",
            high="max(value)",
            mean="avg(value)",
            variance=f"if({is_non_constant('value')}, var_pop(value), 0D)",
        )
    )
    class_stats_df = with_columns(
        class_stats_df,
        grand_mean=ratio(
            grand_total("n * mean", ["position"]), grand_total("n", ["position"])
        ),
    )
    min_value = "min(low) FILTER (WHERE n > 0)"
    max_value = "max(high) FILTER (WHERE n > 0)"
    ss_between = f"CASE WHEN count_if(n > 0) > 1 THEN if({min_value} < {max_value}, sum(n * pow(mean - grand_mean, 2)), 0D) END"
    scores_df = class_stats_df.groupBy("position").agg(
        *named(
            chi2=ratio(ss_between, f"max(grand_mean) - {min_value} + 1"),
            f_value=ratio(ss_between, ratio("sum(n * variance)", "sum(n) - 2")),
        )
    )
    ranked_df = with_columns(
        scores_df, chi2_ranking=_rank_scores("chi2"), f_ranking=_rank_scores("f_value")
    )
    return ranked_df.selectExpr(
        f"{value_at_position(features)} AS feature",
        "chi2",
        "chi2_ranking",
        f"chi2_ranking <= {top} AS chi2_selected",
        "f_value",
        "f_ranking",
        f"f_ranking <= {top} AS f_selected",
    )


def _rank_scores(score: str) -> str:
    """Rank scores rounded to 12 significant digits, so that floating-point summation order cannot break a tie."""
    return ranking(
        f"if({score} IS NULL, NULL, double(format_string('%.11e', {score}))) DESC NULLS LAST, position"
    )


def category_importance(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    max_categories: int = 20,
    top: int = 10,
) -> DataFrame:
    """Return the ``top`` low-cardinality columns by frequency-weighted variance of the event rate across categories."""
    category_counts_df = (
        melt(df, columns, [label], "string")
        .groupBy("position", "value")
        .agg(*named(n="count(*)", events=f"sum({quote(label)})"))
    )
    non_null_filter = "FILTER (WHERE value IS NOT NULL)"
    moments_df = category_counts_df.groupBy("position").agg(
        *named(
            n_categories="count(value)",
            overall_rate=ratio("sum(events)", "sum(n)"),
            mean_rate=ratio(
                f"sum(events) {non_null_filter}", f"sum(n) {non_null_filter}"
            ),
            mean_square=ratio(
                f"sum(pow(events, 2) / n) {non_null_filter}",
                f"sum(n) {non_null_filter}",
            ),
        )
    )
    scores_df = moments_df.filter(
        f"n_categories BETWEEN 1 AND {max_categories}"
    ).selectExpr(
        f"{value_at_position(columns)} AS column_name",
        "n_categories",
        "greatest(mean_square - 2 * overall_rate * mean_rate + pow(overall_rate, 2), 0D) AS importance",
    )
    return with_columns(
        scores_df, ranking=ranking("round(importance, 12) DESC, column_name")
    ).filter(f"ranking <= {top}")
