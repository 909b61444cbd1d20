"""Tests that streaming results match batch results despite out-of-order input, failures and replays."""

import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from creditloom.operators.dimensions import with_rating_band
from creditloom.plans.modelling.scoring import score_with_saved_model
from creditloom.settings import DEFAULTS, Streams
from creditloom.sources.tables import read_table, get_table_path
from creditloom.statements import get_sql_statements
from creditloom.streaming import arrivals, dashboard, payments, scoring, snapshots
from tests.helpers import (
    FAST_SETTINGS,
    Result,
    assert_matches_sql,
    list_parquet_files,
    run_duckdb_query,
    rows,
    write_table,
)


def write_stream_input(source_dir, table, input_dir, name, condition="true"):
    """Write the table's rows matching `condition` as a new file in the stream's input directory."""
    write_table(
        Path(get_table_path(input_dir, table)),
        name,
        run_duckdb_query(
            source_dir, f"FROM {table} WHERE {condition}"
        ).to_arrow_table(),
    )


def inject_failure_before_commit(module, monkeypatch):
    """Fail a stream after its micro-batch is written but before Spark commits it, forcing a replay."""

    def follow_with_failure(*args):
        *stream_args, process_batch = args

        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("stopped")

        return arrivals.follow(*stream_args, process_batch_and_fail)

    monkeypatch.setattr(module, "follow", follow_with_failure)


@pytest.mark.parametrize(
    ("module", "job", "table", "row_id"),
    [
        (snapshots, snapshots.stream_snapshot_upsert, "snapshot_feed", "row_id"),
        (payments, payments.stream_daily_collections, "payment_feed", "id_pago"),
        (dashboard, dashboard.stream_dashboard_alerts, "fact_prestamos", "id_prestamo"),
    ],
    ids=["snapshots", "payments", "dashboard"],
)
def test_stream_matches_batch_after_overlapping_input_and_replay(
    spark, distorted_dir, tmp_path, monkeypatch, module, job, table, row_id
):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    write_stream_input(
        distorted_dir, table, input_dir, "first", f"hash({row_id}) % 10 < 6"
    )
    job(spark, input_dir, output_dir)
    write_stream_input(
        distorted_dir, table, input_dir, "second", f"hash({row_id}) % 10 > 3"
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_before_commit(module, patch)
        job(spark, input_dir, output_dir)
    assert_matches_sql(
        Result.of(job(spark, input_dir, output_dir)),
        distorted_dir,
        get_sql_statements()[job.__name__],
    )

    files_before = list_parquet_files(tmp_path)
    job(spark, input_dir, output_dir)
    assert list_parquet_files(tmp_path) == files_before


def test_running_stream_drops_date_when_all_loans_are_corrected_to_paid_off(
    spark, tiny_dir, output, tmp_path
):
    input_dir = tmp_path / "in" / "fact_prestamos.parquet"
    write_stream_input(
        tiny_dir,
        "fact_prestamos",
        input_dir.parent,
        "first",
        "id_fecha IN (20251130, 20251231)",
    )
    paid_off_sql = """
        SELECT * REPLACE ('PAGADO' AS estado_prestamo, DATE '2027-01-01' AS fecha_proceso)
        FROM fact_prestamos WHERE id_fecha = 20251130
    """
    pq.write_table(
        run_duckdb_query(tiny_dir, paid_off_sql).to_arrow_table(),
        tmp_path / "second.parquet",
    )
    # Backdate the correction file so it arrives with a much older modification time.
    os.utime(tmp_path / "second.parquet", (0, 0))
    query = dashboard.start_dashboard_alerts(
        arrivals.Arrivals(str(input_dir), files_per_batch=1, interval="1 second"),
        output,
    )
    try:
        query.processAllAvailable()
        november, december = rows(dashboard.read_dashboard(output))
        (input_dir / "second.parquet").hardlink_to(tmp_path / "second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert november[0] == 20251130 and rows(dashboard.read_dashboard(output)) == [
        december
    ]


def test_corrections_update_aggregates_without_rewriting_stored_rows(
    spark, tiny_dir, tmp_path, either_size
):
    input_dir = tmp_path / "in"
    log_dir = tmp_path / dashboard.POSITIONS_LOG
    write_stream_input(
        tiny_dir, "fact_prestamos", input_dir, "first", "id_fecha = 20251231"
    )
    dashboard.stream_dashboard_alerts(spark, str(input_dir), str(tmp_path))
    files_before = list_parquet_files(log_dir)
    # Three loans each receive a correction and a stale record.
    late_records_sql = """
        SELECT * EXCLUDE (day, amount) REPLACE (
            day AS fecha_proceso, 'DEFAULT' AS estado_prestamo, true AS en_default,
            cast_to_type(amount, saldo_pendiente) AS saldo_pendiente
        )
        FROM (FROM fact_prestamos WHERE id_fecha = 20251231 ORDER BY id_prestamo LIMIT 3),
            (VALUES (DATE '2027-01-01', 77.01), (DATE '2001-01-01', 99999)) AS versions (day, amount)
    """
    write_table(
        Path(get_table_path(input_dir, "fact_prestamos")),
        "second",
        run_duckdb_query(tiny_dir, late_records_sql).to_arrow_table(),
    )
    actual_df = dashboard.stream_dashboard_alerts(spark, str(input_dir), str(tmp_path))

    write_table(
        tmp_path / "all",
        "fact_prestamos",
        pq.read_table(get_table_path(input_dir, "fact_prestamos")),
    )
    assert_matches_sql(
        Result.of(actual_df),
        str(tmp_path / "all"),
        get_sql_statements()["stream_dashboard_alerts"],
    )
    assert (
        set(files_before) < set(list_parquet_files(log_dir))
        and spark.read.parquet(str(log_dir)).filter("batch = 1").count() == 6
    )


def test_many_micro_batches_leave_no_scratch_dirs(spark, tiny_dir, tmp_path):
    input_dir = tmp_path / "in"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for bucket in range(20):
        write_stream_input(
            tiny_dir,
            "fact_prestamos",
            input_dir,
            f"p{bucket}",
            f"id_fecha = 20251231 AND id_prestamo % 20 = {bucket}",
        )
    dirs_before = set(checkpoint_dir.iterdir())
    settings = replace(DEFAULTS, streams=Streams(files_per_batch=1))
    actual_df = dashboard.stream_dashboard_alerts(
        spark, str(input_dir), str(tmp_path), settings
    )
    expected_sql = f"FROM ({get_sql_statements()['stream_dashboard_alerts']}) WHERE id_fecha = 20251231"
    assert_matches_sql(Result.of(actual_df), tiny_dir, expected_sql)
    assert (
        tmp_path / "_streams" / dashboard.DASHBOARD_TABLE / "commits" / "19"
    ).exists()
    assert set(checkpoint_dir.iterdir()) == dirs_before and not list(
        tmp_path.glob("_staging/*/*")
    )


def test_streamed_scores_match_batch_scores(
    spark, distorted_dir, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    write_table(
        Path(input_dir),
        "dim_riesgo",
        run_duckdb_query(distorted_dir, "FROM dim_riesgo").to_arrow_table(),
    )
    write_stream_input(distorted_dir, "loan_tape", input_dir, "first", "row_id % 3 > 0")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_before_commit(scoring, patch)
        scoring.stream_pd_scoring(spark, input_dir, output_dir, FAST_SETTINGS)
    write_stream_input(
        distorted_dir, "loan_tape", input_dir, "second", "row_id % 3 = 0"
    )
    streamed_df = scoring.stream_pd_scoring(spark, input_dir, output_dir, FAST_SETTINGS)

    scored_df = score_with_saved_model(
        read_table(spark, distorted_dir, "loan_tape"), output_dir
    )
    expected_df = with_rating_band(
        scored_df,
        read_table(spark, input_dir, "dim_riesgo"),
        "pd_score",
        ["codigo_riesgo"],
    )
    assert rows(streamed_df) == rows(expected_df, *streamed_df.columns)
