"""Tests for the end-to-end pipeline, settings loading and the CLI."""

from dataclasses import replace
from datetime import date

import pytest

from creditloom.cli import find_jobs, main
from creditloom.plans.end_to_end import PHASES, PhaseError, end_to_end_run
from creditloom.settings import DEFAULTS, load_settings
from creditloom.statements import get_sql_statements
from tests.helpers import FAST_SETTINGS, list_parquet_files, run_duckdb_query, rows


def test_pipeline_stops_at_failed_phase_and_resumes_from_it(
    spark, tiny_dir, output, tmp_path
):
    failing_phase = replace(PHASES[2], job=lambda session, *_: session.range(1))
    with pytest.raises(PhaseError, match="phase warehouse wrote 1 rows"):
        end_to_end_run(
            spark,
            tiny_dir,
            output.root,
            FAST_SETTINGS,
            [*PHASES[:2], failing_phase, *PHASES[3:]],
        )
    files_before_resume = list_parquet_files(tmp_path)
    assert not (tmp_path / "models").exists()

    def count_rows(source):
        return run_duckdb_query(tiny_dir, f"SELECT count(*) FROM {source}").fetchall()[
            0
        ][0]

    loan_date_count = count_rows(
        "(SELECT DISTINCT numero_prestamo, id_fecha FROM fact_prestamos)"
    )
    assert rows(end_to_end_run(spark, tiny_dir, output.root, FAST_SETTINGS)) == [
        (1, "etl", count_rows("applications"), count_rows("applications"), "done"),
        (2, "analysis", count_rows("applications"), 1, "done"),
        (3, "warehouse", count_rows("fact_prestamos"), loan_date_count, "done"),
        (4, "model", count_rows("loan_tape"), count_rows("loan_tape"), "done"),
        (5, "extract", count_rows("scored_loans"), count_rows("scored_loans"), "done"),
    ]
    assert files_before_resume < list_parquet_files(tmp_path)


def test_settings_file_overrides_only_specified_keys(tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        "seed = 7\n[calendar]\nlast_day = 2030-12-31\n[limits]\nregion_share = 8\n"
    )
    assert load_settings(str(settings_path)) == replace(
        DEFAULTS,
        seed=7,
        calendar=replace(DEFAULTS.calendar, last_day=date(2030, 12, 31)),
        limits=replace(DEFAULTS.limits, region_share=8.0),
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[pd]\ntrees = 3", "unknown settings: trees"),
        ("seed = 'x'", "seed"),
        (
            "[features]\nnumbers = ['recoveries']",
            "not known when a loan is granted: recoveries",
        ),
    ],
)
def test_invalid_settings_are_rejected(tmp_path, text, complaint):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        load_settings(str(tmp_path / "settings.toml"))


def test_cli_writes_report_and_passes_run_time_to_job(
    spark, tiny_dir, output, tmp_path
):
    (tmp_path / "settings.toml").write_text(
        "[limits]\nregion_share = 100\nproduct_share = 100\n"
    )
    common_args = ["--input", tiny_dir, "--output", output.root]
    main(
        [
            "concentration_limits",
            *common_args,
            "--settings",
            str(tmp_path / "settings.toml"),
        ]
    )
    assert set(rows(output.read("results/concentration_limits"), "limit_pct")) == {
        (100.0,)
    }
    main(["etl_daily_snapshot", *common_args, "--run-time", "2026-02-03T04:05"])
    assert set(rows(output.read("daily_snapshots"), "snapshot_date", "batch_id")) == {
        (date(2026, 2, 3), "ETL_20260203_040500")
    }


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = set(capsys.readouterr().out.split())
    assert set(get_sql_statements()) < set(find_jobs()) <= help_tokens
