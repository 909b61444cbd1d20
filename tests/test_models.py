"""Tests for model holdout accuracy, data leakage, persistence and exact explanations."""

import itertools
import json
import logging
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from creditloom.models import isolation
from creditloom.models.isolation import IsolationForest, average_path_length
from creditloom.models.targets import EAD, PD, validate_scores
from creditloom.plans.modelling import explanation, scoring
from creditloom.settings import DEFAULTS
from creditloom.sources.tables import read_table
from tests.helpers import FAST_SETTINGS, rows, write_table

OUTCOME_COLUMNS = {
    "loan_status",
    "recoveries",
    "out_prncp",
    "total_pymnt",
    "loss_amount",
    "payment_ratio",
    "row_id",
}
SMALL_TREES = replace(FAST_SETTINGS.pd, depth=4, min_leaf_rows=8)


def compute_auc(labels, scores):
    ranks = scores.rank(na_option="top")
    n_pos = labels.sum()
    return (
        (ranks[labels == 1].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def compute_rmse(errors):
    return math.sqrt((errors**2).mean())


@pytest.fixture(scope="module")
def large_dir(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def tape(large_dir):
    loans_pdf = pd.read_parquet(f"{large_dir}/loan_tape.parquet")
    return loans_pdf.assign(
        defaulted=loans_pdf.loan_status.isin(["Charged Off", "Default"]).astype(int)
    )


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


def test_isolation_forest_scores_single_outlier_among_identical_rows(spark):
    df = spark.range(100).selectExpr("id", "if(id = 0, 9D, 1D) AS x", "5D AS constant")
    scores = dict(
        rows(
            IsolationForest.fit(df, ["x", "constant"], ["id"], 42).score(df, "score"),
            "x",
            "score",
        )
    )
    avg_path = average_path_length(100)
    assert scores == pytest.approx(
        {
            9.0: 2 ** (-1 / avg_path),
            1.0: 2 ** (-(1 + average_path_length(99)) / avg_path),
        }
    )


def test_isolation_trees_sample_independently_from_all_rows(spark):
    sampled_pdf = isolation._sample_rows_per_tree(
        spark.range(200_000), ["id"], 42, trees=100, share=0.002
    ).toPandas()
    assert sampled_pdf.groupby("_tree").size().between(320, 480).sum() == 100
    assert sampled_pdf.id.nunique() == pytest.approx(
        200_000 * (1 - 0.998**100), rel=0.02
    )


def test_validate_scores_warns_on_out_of_range_and_constant_scores(spark, caplog):
    with caplog.at_level(logging.WARNING):
        results = validate_scores(
            spark.range(3).selectExpr("1.2D AS pd_score", "id * 0.75D AS ead_score"),
            PD,
            EAD,
        )
    assert (results["pd"]["passed"], results["ead"]["passed"]) == (False, True)
    assert caplog.messages == [
        "3 values of pd_score lie outside [0.0, 1.0]",
        "all values of pd_score are equal",
    ]


def test_scores_and_explanations_of_a_small_tape_can_be_filtered(
    spark, tiny_dir, output
):
    assert (
        explanation.pd_explain_by_grade(spark, tiny_dir, output.root, FAST_SETTINGS)
        .where("segment = 'ALL'")
        .count()
        == 20
    )
    loans_df = read_table(spark, tiny_dir, "loan_tape")
    assert (
        len(
            scoring.score_with_saved_model(loans_df, output.root)
            .where("pd_score > 0")
            .collect()
        )
        == loans_df.count()
    )
