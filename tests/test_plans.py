"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from creditloom.plans.applications.features import application_risk_features
from creditloom.plans.applications.quality import target_candidates
from creditloom.plans.credit_lines.exposure import (
    ead_behavior_features,
    utilization_segments,
)
from creditloom.plans.portfolio.limits import largest_borrowers
from creditloom.plans.tape.features import lgd_recovery_features
from creditloom.plans.warehouse.views import dashboard_summary, executive_kpis
from tests.helpers import get_physical_plan


def find_operators(plan, name):
    return re.findall(rf"^\(\d+\) {name}\b.*?(?=\n\n)", plan, re.MULTILINE | re.DOTALL)


@pytest.mark.parametrize("job", [application_risk_features, lgd_recovery_features])
def test_row_level_features_do_not_shuffle(spark, tiny_dir, job):
    assert not find_operators(get_physical_plan(job(spark, tiny_dir)), "Exchange")


def test_executive_kpis_pushes_down_filters_and_prunes_loan_count_columns(
    spark, tiny_dir
):
    scans = find_operators(
        get_physical_plan(executive_kpis(spark, tiny_dir)), "Scan parquet"
    )
    assert all(
        "In(estado_prestamo" in scan and "GreaterThanOrEqual(id_fecha,20230101)" in scan
        for scan in scans
    )
    (loan_count_scan,) = [scan for scan in scans if "numero_prestamo" in scan]
    assert (
        "ReadSchema: struct<numero_prestamo:string,id_fecha:int,estado_prestamo:string>"
        in loan_count_scan
    )


@pytest.mark.parametrize("job", [target_candidates, largest_borrowers])
def test_top_n_per_group_is_applied_before_shuffle(spark, tiny_dir, job):
    assert any(
        "Partial" in limit
        for limit in find_operators(
            get_physical_plan(job(spark, tiny_dir)), "WindowGroupLimit"
        )
    )


def test_behavior_features_sort_once_and_do_not_shuffle_transactions(spark, tiny_dir):
    plan = get_physical_plan(ead_behavior_features(spark, tiny_dir))
    assert len(find_operators(plan, "Sort")) == 1
    assert [
        "transactions#" in exchange for exchange in find_operators(plan, "Exchange")
    ] == [False, False]


def test_deduplication_allows_column_pruning(spark, tiny_dir):
    assert "transactions" not in get_physical_plan(
        utilization_segments(spark, tiny_dir)
    )


def test_dashboard_scans_loan_fact_table_twice(spark, tiny_dir):
    scans = find_operators(
        get_physical_plan(dashboard_summary(spark, tiny_dir)), "Scan parquet"
    )
    assert sum("fact_prestamos" in scan for scan in scans) == 2
