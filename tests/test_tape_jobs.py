"""Tests for loan tape preparation outputs and for results that cannot be expressed in SQL."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from creditloom.plans.tape import preparation
from creditloom.plans.tape.features import tape_derived_features, tape_risk_targets
from creditloom.plans.tape.profile import approx_tape_quantiles
from creditloom.settings import DEFAULTS
from creditloom.sources.schemas import TAPE_NUMERIC_COLUMNS
from creditloom.sources.tables import read_table
from tests.helpers import (
    get_physical_plan,
    run_duckdb_query,
    read_report,
    rows,
    write_table,
)


def test_approximate_quantiles_are_within_rank_error(spark, samples, distorted_dir):
    for input_dir in (samples / "sf0.1", distorted_dir):
        tape_pdf = pd.read_parquet(f"{input_dir}/loan_tape.parquet")
        quantiles = approx_tape_quantiles(spark, str(input_dir)).collect()
        assert len(quantiles) == 400
        for name, pct, n, value in quantiles:
            values = tape_pdf[name].dropna()
            assert n == len(values) and (value is None) == (n == 0)
            if n:
                min_rank = (values < value).sum() + 1
                max_rank = (values <= value).sum()
                tolerance = 0.001 * n + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance <= n * pct / 100 <= max_rank + tolerance
                )


def test_scaling_is_fitted_on_training_rows_only(
    spark, distorted_dir, output, tmp_path
):
    scaled_pdf = preparation.stratified_split_and_scale(
        spark, distorted_dir, output.root
    ).toPandas()
    loans_pdf = scaled_pdf.merge(
        pd.read_parquet(f"{distorted_dir}/loan_tape.parquet"),
        on="row_id",
        validate="1:1",
    )
    train_pdf = loans_pdf[loans_pdf.data_split == "train"]
    np.testing.assert_allclose(
        loans_pdf.dti_z,
        (loans_pdf.dti - train_pdf.dti.mean()) / train_pdf.dti.std(ddof=0),
    )
    assert (loans_pdf.policy_code_z == 0).all()
    assert read_report(tmp_path, "tape_scales")["dti"]["mean"] == pytest.approx(
        train_pdf.dti.mean()
    )
    stored_df = output.read("tape_splits/data_split=train")
    assert stored_df.count() == len(train_pdf) and {
        f"{name}_z" for name in TAPE_NUMERIC_COLUMNS
    } <= set(stored_df.columns)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (preparation.tape_outliers_iqr, "tape_iqr"),
        (preparation.tape_outliers_zscore, "tape_zscore"),
    ],
)
def test_union_of_inliers_and_outliers_equals_input(
    spark, tiny_dir, output, job, table
):
    job(
        spark,
        tiny_dir,
        output.root,
        replace(DEFAULTS, tape=replace(DEFAULTS.tape, outlier_factor=3.0)),
    )
    tape_df = read_table(spark, tiny_dir, "loan_tape")
    inliers_df, outliers_df = (
        output.read(f"{table}/verdict={verdict}") for verdict in ("kept", "outlier")
    )
    assert rows(inliers_df.union(outliers_df), *tape_df.columns) == rows(tape_df)
    assert set(rows(inliers_df, "is_outlier")) == {(False,)} and set(
        rows(outliers_df, "is_outlier")
    ) == {(True,)}


def test_non_default_fill_strategies_apply_to_output_table(spark, tiny_dir, output):
    settings = replace(
        DEFAULTS, tape=replace(DEFAULTS.tape, number_fill="zero", text_fill="unknown")
    )
    treatments_df = preparation.tape_missing_value_treatment(
        spark, tiny_dir, output.root, settings
    )
    treatments_by_column = {row.column_name: row for row in treatments_df.collect()}
    stored_df = output.read("tape_filled")
    dropped_columns = {
        name for name, row in treatments_by_column.items() if row.treatment == "dropped"
    }
    assert dropped_columns and dropped_columns == set(treatments_by_column) - set(
        stored_df.columns
    )
    assert (
        stored_df.where("emp_title = 'Unknown'").count()
        == treatments_by_column["emp_title"].n_null
        > 0
    )


def test_encoded_tape_matches_saved_label_mapping(spark, tiny_dir, output):
    mapping_df = preparation.tape_label_encoding(spark, tiny_dir, output.root).where(
        "column_name = 'emp_title'"
    )
    encoded_rows = rows(
        output.read("tape_encoded"), "coalesce(emp_title, 'nan')", "emp_title_encoded"
    )
    assert set(encoded_rows) == set(rows(mapping_df, "label", "code"))


def test_unmapped_statuses_are_reported(spark, data_dir, output):
    unmapped_count = (
        tape_risk_targets(spark, data_dir, output.root)
        .where("loan_status_clean = 'Other'")
        .count()
    )
    counts_by_status = dict(output.read("unmapped_statuses").collect())
    assert (
        sum(counts_by_status.values()) == unmapped_count > 0
        and "Current" not in counts_by_status
    )


def test_derived_features_skip_missing_inputs_and_prune_unused_columns(
    spark, tiny_dir, tmp_path
):
    narrow_tape = run_duckdb_query(
        tiny_dir,
        "SELECT row_id, grade, loan_amnt, annual_inc, loan_desc FROM loan_tape",
    )
    write_table(tmp_path, "loan_tape", narrow_tape.to_arrow_table())
    features_df = tape_derived_features(spark, str(tmp_path))
    assert features_df.columns == ["row_id", "loan_to_income", "high_risk_grade"]
    assert "loan_desc" not in get_physical_plan(
        features_df
    ) and "Exchange" not in get_physical_plan(features_df)
