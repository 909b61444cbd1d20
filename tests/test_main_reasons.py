"""Tests for selecting each loan's top feature from its stored contributions."""

from types import SimpleNamespace

from creditloom.plans.modelling import explanation
from tests.helpers import create_df, rows


def test_top_contribution_is_computed_outside_the_scan_codegen_stage(
    spark, output, monkeypatch
):
    contributions = [
        [0.5, -2.0, 1.0],
        [2.0, -2.0, 0.25],
        [-2.0, 2.0, 0.25],
        [0.0, 0.0, 0.0],
    ]
    schema = (
        "row_id bigint, pd_score double, base_value double, contributions array<double>"
    )
    explained_df = create_df(
        spark,
        schema,
        [(i, 0.5, -sum(values), values) for i, values in enumerate(contributions)],
    )
    model = SimpleNamespace(preparation=SimpleNamespace(features=["c", "b", "a"]))
    monkeypatch.setattr(explanation.recipes, "read_tape", lambda *_: None)
    monkeypatch.setattr(explanation, "_default_model", lambda *_: (model, None))
    monkeypatch.setattr(explanation, "explain", lambda *_: explained_df)

    reasons_df = explanation.pd_explain_loans(spark, "", output.root)
    assert rows(
        reasons_df, "row_id", "contribution_sum", "top_feature", "top_contribution"
    ) == [
        (0, -0.5, "b", -2.0),
        (1, 0.25, "b", -2.0),
        (2, 0.25, "b", 2.0),
        (3, 0.0, "a", 0.0),
    ]
    stages = reasons_df._jdf.queryExecution().debug().codegenToSeq()
    plans_above_scan = [
        stages.apply(i)._1().partition("ColumnarToRow")[0] for i in range(stages.size())
    ]
    assert "array_position" not in min(plans_above_scan, key=len)
