"""Tests for cleaning, profiling, feature selection and evaluation operators on small tables with known results."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from creditloom.operators import evaluation
from creditloom.operators.correlation import correlation_matrix
from creditloom.operators.imputation import (
    count_nulls,
    fill_missing,
    compute_fill_values,
)
from creditloom.operators.outliers import (
    flag_iqr_outliers,
    flag_zscore_outliers,
    split_outliers,
)
from creditloom.operators.profiling import (
    profile_columns,
    describe_numeric_columns,
    frequent_values,
    herfindahl_index,
)
from creditloom.operators.rules import (
    Completeness,
    InDomain,
    InRange,
    MaxLength,
    NotNull,
    Unique,
    check_rules,
)
from creditloom.operators.selection import chi2_and_anova, mutual_information
from creditloom.session import materialize
from tests.helpers import assert_same_rows, create_df, rows


@pytest.fixture
def gappy(spark):
    data = [
        (1, "b", None, None),
        (2, "a", None, None),
        (9, None, None, None),
        (None, None, None, None),
        (1, "", None, None),
    ]
    return create_df(
        spark, "number int, text string, no_number double, no_text string", data
    )


@pytest.mark.parametrize(
    ("strategies", "expected"),
    [
        (("median", "mode"), (1.5, "", None, "Unknown")),
        (("mean", "unknown"), (3.25, "Unknown", None, "Unknown")),
        (("zero", "mode"), (0.0, "", 0.0, "Unknown")),
    ],
)
def test_fill_strategies(gappy, strategies, expected):
    fill_values = compute_fill_values(gappy, gappy.columns, *strategies)
    assert rows(fill_missing(gappy.where("number IS NULL"), fill_values)) == [expected]


def test_unknown_fill_strategy_raises(gappy):
    with pytest.raises(ValueError, match="median"):
        compute_fill_values(gappy, gappy.columns, "guess")


def test_sparse_column_threshold_is_exclusive(gappy):
    assert count_nulls(gappy, gappy.columns).sparse(0.4) == ["no_number", "no_text"]


def test_iqr_outlier_bounds(spark):
    data = [(1.0, 0.1), (1.0, 0.2), (1.0, 0.25), (1.0, 0.3), (9.0, 0.45), (None, None)]
    df = create_df(spark, "flat double, on_fence double", data)
    assert rows(flag_iqr_outliers(df, df.columns).where("is_outlier")) == []
    inliers_df, outliers_df = split_outliers(
        flag_iqr_outliers(df, df.columns, skip_zero_iqr=False)
    )
    assert (
        rows(outliers_df) == [(9.0, 0.45, 1, "flat", True)] and inliers_df.count() == 5
    )


@pytest.mark.parametrize(
    "flag_outliers",
    [partial(flag_iqr_outliers, skip_zero_iqr=False), flag_zscore_outliers],
)
def test_filters_outliers_in_wide_imputed_table(spark, flag_outliers):
    wide_df = create_df(
        spark,
        ", ".join(f"c{n} double" for n in range(40)),
        [[value] * 40 for value in (1, 1, 1, 1, None, 99)],
    )
    imputed_df = fill_missing(materialize(wide_df), dict.fromkeys(wide_df.columns, 1.0))
    assert rows(
        split_outliers(flag_outliers(imputed_df, wide_df.columns))[1],
        "c39",
        "n_extreme",
    ) == [(99, 40)]


def test_quality_rules_handle_nulls_as_documented(gappy):
    rules = [
        Completeness("number", 80),
        Completeness("text", 60.01),
        NotNull("number"),
        InRange("number", 1, 9),
        InDomain("number", (1, 2, 9)),
        MaxLength("text", 0),
        Unique(("text", "no_text")),
        NotNull("absent"),
    ]
    assert [
        (row.violations, row.passed) for row in check_rules(gappy, rules).collect()
    ] == [
        *[(1, True), (2, False), (1, False)],
        *[(0, True), (1, False), (2, False), (1, False)],
    ]
    assert check_rules(gappy, [NotNull("absent")]).isEmpty()


def test_profiling_empty_table_reports_every_column(gappy):
    empty_df = gappy.where("false")
    assert rows(describe_numeric_columns(empty_df, ["number"])) == [
        ("number", 0, *[None] * 7)
    ]
    assert rows(herfindahl_index(empty_df, ["text"])) == [("text", 0, 0, None, None)]
    assert rows(
        frequent_values(empty_df, ["text"]), "column_name", "ranking", "n_distinct"
    ) == [("text", 0, 0)]
    assert (
        rows(profile_columns(empty_df, empty_df.columns), "n_missing", "n_distinct")
        == [(0, 0)] * 4
    )


def test_pairwise_correlations_match_pandas(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=400)
    data = pd.DataFrame(
        {
            "a": base,
            "far": 1e9 + base + rng.normal(size=400),
            "constant": 0.1,
            "empty": np.nan,
        }
    )
    data["rare"] = np.where(base > 1, rng.normal(size=400), np.nan)
    data["flat_beside_rare"] = np.where(base > 1, 0.3, base)
    data.loc[::7, "a"] = np.nan
    df = create_df(
        spark,
        ", ".join(f"{name} double" for name in data),
        data.replace({np.nan: None}).values.tolist(),
    )
    actual = correlation_matrix(df.repartition(5), list(data)).collect()
    assert len(actual) == 15
    for left_index, right_index, correlation in actual:
        pair = data.iloc[:, [left_index, right_index]].dropna()
        assert correlation == (
            pytest.approx(pair.corr().iloc[0, 1], abs=1e-6)
            if pair.nunique().min() > 1
            else None
        )


def test_selection_scores_for_perfect_and_constant_features(spark):
    df = spark.range(100).selectExpr(
        "int(id % 2) AS label", "double(id % 2) AS same", "0.1D AS flat"
    )
    mutual_info_df = mutual_information(df, ["flat", "same"], "label", top=1)
    assert_same_rows(
        mutual_info_df.collect(),
        [("same", 2, math.log(2), 1, True), ("flat", 1, 0.0, 2, False)],
    )
    scores = rows(
        chi2_and_anova(df, ["flat", "same"], "label", top=1),
        "feature",
        "chi2",
        "f_value",
    )
    assert_same_rows(scores, [("flat", 0.0, None), ("same", 50 / 3, None)])
    assert rows(
        chi2_and_anova(df.where("label = 1"), ["same"], "label", 1), "chi2", "f_value"
    ) == [(None, None)]


def test_discrimination_metrics_match_brute_force(spark, either_size):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 300)
    scores = np.where(
        rng.random(300) < 1 / 3, 0.5, (0.3 * labels + 0.7 * rng.random(300)).round(2)
    )
    data = [
        ("mixed", int(label), float(score)) for label, score in zip(labels, scores)
    ] + [("pure", 1, 0.2)]
    metrics_df = evaluation.discrimination_metrics(
        create_df(spark, "part string, label int, score double", data),
        "label",
        "score",
        ["part"],
    )

    bad_scores = scores[labels == 1]
    good_scores = scores[labels == 0]
    concordance = (bad_scores[:, None] > good_scores).mean()
    tie_rate = (bad_scores[:, None] == good_scores).mean()
    ks = max(
        abs((bad_scores <= threshold).mean() - (good_scores <= threshold).mean())
        for threshold in scores
    )
    auc = concordance + tie_rate / 2
    expected = [
        ("mixed", len(bad_scores), len(good_scores), auc, 2 * auc - 1, ks, concordance),
        ("pure", 1, 0, *[None] * 4),
    ]
    assert_same_rows(metrics_df.collect(), expected)


def test_score_at_threshold_predicts_non_default(spark):
    df = create_df(
        spark,
        "label int, score double",
        [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), (1, 0.0)],
    )
    metrics = evaluation.classification_metrics(df, "label", "score").first()
    assert (
        metrics.tp,
        metrics.fp,
        metrics.fn,
        metrics.tn,
        metrics.precision_score,
    ) == (1, 0, 2, 2, 1.0)
    assert metrics.log_loss == pytest.approx(
        -math.log(0.9 * 0.5 * 0.5 * 0.9 * 2.0**-52) / 5
    )


def test_constant_score_has_one_bin_and_zero_information_value(spark):
    df = spark.range(10).selectExpr("int(id < 3) AS label", "0.2D AS pd")
    assert rows(evaluation.weight_of_evidence(df, "label", ["pd"])) == [
        ("pd", 1, 0.2, 0.2, 3, 7, 0.0, 0.0, 0.0)
    ]


def test_population_stability_detects_shifts_and_new_nulls(spark):
    baseline_df = spark.range(200).selectExpr(
        "id AS steady", "id AS shifted", "id AS vanishing"
    )
    current_df = spark.range(200).selectExpr(
        "id AS steady", "id + 80 AS shifted", "if(id % 4 = 0, NULL, id) AS vanishing"
    )
    actual = rows(
        evaluation.population_stability(baseline_df, current_df, baseline_df.columns),
        "feature",
        "drift",
    )
    assert actual == [("shifted", True), ("steady", False), ("vanishing", True)]
    assert rows(
        evaluation.population_stability(
            baseline_df, current_df.where("false"), ["steady"]
        ),
        "psi",
        "drift",
    ) == [(None, False)]
