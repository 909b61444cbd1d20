"""Tests for idempotent warehouse loads and the views over the loaded tables."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from creditloom.functions.dates import Calendar
from creditloom.functions.sql import with_columns
from creditloom.operators import joins
from creditloom.plans.portfolio.hierarchies import approx_distinct_borrowers
from creditloom.plans.portfolio.losses import workout_recoveries
from creditloom.plans.warehouse import dimensions, facts, views
from creditloom.plans.warehouse.build import open_warehouse, warehouse_build
from creditloom.plans.warehouse.quality import warehouse_quality_gate
from creditloom.plans.warehouse.refresh import (
    refresh_warehouse,
    warehouse_monthly_refresh,
)
from creditloom.settings import DEFAULTS
from creditloom.sources import schemas
from creditloom.sources.tables import TableValidationError, create_empty_df, read_table
from tests.helpers import (
    list_parquet_files,
    create_df,
    loan,
    get_physical_plan,
    force_large_table_paths,
    run_duckdb_query,
    read_report,
    rows,
    write_table,
)


def test_warehouse_can_be_rebuilt_reopened_and_queried(
    spark, tiny_dir, output, tmp_path, monkeypatch
):
    with pytest.raises(TableValidationError):
        open_warehouse(spark, output.root)
    first_result = rows(warehouse_build(spark, tiny_dir, output.root))
    assert rows(warehouse_build(spark, tiny_dir, output.root)) == first_result

    source_df = read_table(spark, tiny_dir, "fact_prestamos")
    superseded_df = output.read("errors/superseded_loans")
    quality_pdf = warehouse_quality_gate(spark, output.root).toPandas()
    assert (
        quality_pdf.n_rows.sum()
        == source_df.count() - superseded_df.count()
        < source_df.count()
    )
    assert rows(workout_recoveries(spark, output.root)) == rows(
        workout_recoveries(spark, tiny_dir)
    )

    # Even with dimensions too large to broadcast, opening the warehouse must not sample the fact table.
    force_large_table_paths(monkeypatch)
    monkeypatch.delattr(joins, "hot_keys")
    session = spark.newSession()
    tables = open_warehouse(session, output.root)
    assert tables["fact_prestamos"].schema == schemas.FACT_PRESTAMOS_SCHEMA
    assert (
        tables["fact_prestamos"]
        .where("dias_mora IS NULL OR en_default IS NULL")
        .isEmpty()
    )
    assert (tmp_path / "fact_prestamos" / "id_fecha=20251231").is_dir()
    view_names = [
        table.name
        for table in session.catalog.listTables()
        if table.name.startswith("vw_")
    ]
    assert len(view_names) == 7 and all(
        session.table(name).head() for name in view_names
    )

    months = session.sql(f"SELECT anio, mes FROM {views.EXECUTIVE_VIEW}").collect()
    assert months == sorted(months)
    plan = get_physical_plan(session.table(views.TRENDS_VIEW))
    assert (
        "PartitionFilters: [id_fecha" in plan
        and "PushedFilters: [In(estado_prestamo" in plan
    )


def test_build_uses_default_dimensions_when_master_data_is_missing(
    spark, tiny_dir, output, tmp_path
):
    for name in ("dim_cliente", "fact_prestamos", "payment_feed"):
        write_table(
            tmp_path / "in",
            name,
            run_duckdb_query(
                tiny_dir, f"SELECT * FROM {name} WHERE false"
            ).to_arrow_table(),
        )
    row_counts = dict(
        rows(
            warehouse_build(spark, str(tmp_path / "in"), output.root),
            "table_name",
            "n_rows",
        )
    )
    assert (
        row_counts["dim_riesgo"],
        row_counts["dim_producto_credito"],
        row_counts["fact_prestamos"],
    ) == (14, 13, 0)
    min_pds, max_pds, lgds = zip(
        *rows(output.published("dim_riesgo"), "pd_minimo", "pd_maximo", "lgd_esperada")
    )
    assert (0, *max_pds) == (*min_pds, 1) and (lgds[0], lgds[-1]) == (
        Decimal("0.1"),
        Decimal("0.75"),
    )


def test_extending_calendar_preserves_edited_days(spark, output):
    january_df = dimensions.load_calendar(
        output, Calendar(date(2024, 1, 1), date(2024, 1, 31))
    )
    output.publish(
        "dim_tiempo",
        with_columns(january_df, es_dia_habil="es_dia_habil AND id_fecha <> 20240131"),
    )
    extended_df = dimensions.load_calendar(
        output, Calendar(date(2024, 1, 30), date(2024, 2, 29))
    )
    assert extended_df.count() == 60
    assert rows(
        extended_df.where("id_fecha BETWEEN 20240131 AND 20240201"), "es_dia_habil"
    ) == [(False,), (True,)]


def test_customer_history_merge_is_idempotent(spark, distorted_dir, output):
    assert (
        dimensions.customer_history_merge(spark, distorted_dir, output.root)
        .where("is_new")
        .count()
        > 0
    )
    merged_df = output.published("dim_cliente")
    assert (
        merged_df.schema == schemas.DIM_CLIENTE_SCHEMA
        and merged_df.select("id_cliente").distinct().count() == merged_df.count()
    )
    rejected_rows = rows(output.read("errors/customer_updates"), "update_id", "reason")
    assert (
        len(dict(rejected_rows)) == len(rejected_rows)
        and "missing_customer_or_date" in dict(rejected_rows).values()
    )

    assert (
        dimensions.customer_history_merge(spark, distorted_dir, output.root)
        .where("is_new")
        .isEmpty()
    )
    assert rows(output.published("dim_cliente")) == rows(merged_df)


def test_corrections_are_idempotent_and_update_only_contact_columns(
    spark, tiny_dir, output
):
    assert (
        dimensions.customer_corrections_overwrite(spark, tiny_dir, output.root)
        .where("changed")
        .count()
        > 0
    )
    assert (
        dimensions.customer_corrections_overwrite(spark, tiny_dir, output.root)
        .where("changed")
        .isEmpty()
    )
    contact_columns = ("tipo_vivienda", *dimensions.ADDRESS_COLUMNS)
    assert rows(output.published("dim_cliente").drop(*contact_columns)) == rows(
        read_table(spark, tiny_dir, "dim_cliente").drop(*contact_columns)
    )


def test_product_upsert_is_idempotent(spark, data_dir, output):
    first_df = dimensions.product_catalog_upsert(spark, data_dir, output.root)
    second_df = dimensions.product_catalog_upsert(spark, data_dir, output.root)
    assert (
        first_df.where("merge_action = 'inserted'").count()
        > 0
        == second_df.where("merge_action = 'inserted'").count()
    )
    assert rows(first_df.drop("merge_action")) == rows(second_df.drop("merge_action"))
    assert (
        output.published("dim_producto_credito").schema
        == schemas.DIM_PRODUCTO_CREDITO_SCHEMA
    )


def test_rating_bands_are_overwritten_by_code_and_keep_their_ids(
    spark, tiny_dir, output
):
    scale_df = read_table(spark, tiny_dir, "dim_riesgo")
    code = scale_df.first().codigo_riesgo
    updates_df = create_df(
        spark,
        "id_riesgo long, codigo_riesgo string, pd_maximo double",
        [(999, code, 0.0123)],
    )
    revised_df = dimensions.revise_rating_scale(output, scale_df, updates_df)
    assert rows(revised_df) == rows(
        with_columns(
            scale_df, pd_maximo=f"if(codigo_riesgo = '{code}', 0.0123, pd_maximo)"
        )
    )
    assert rows(dimensions.revise_rating_scale(output, revised_df, updates_df)) == rows(
        revised_df
    )
    assert output.published("dim_riesgo").schema == schemas.DIM_RIESGO_SCHEMA
    with pytest.raises(TableValidationError, match="unknown"):
        dimensions.revise_rating_scale(
            output, scale_df, with_columns(updates_df, codigo_riesgo="'none'")
        )


def test_loading_one_portfolio_preserves_the_other_in_loan_fact(
    spark, tiny_dir, output, tmp_path
):
    def read_portfolio(is_scored):
        fact_df = output.read("fact_prestamos").where(
            f"(usuario_proceso <=> '{facts.SCORED_PORTFOLIO}') = {is_scored}"
        )
        return rows(
            fact_df,
            "id_fecha",
            "numero_prestamo",
            "id_prestamo",
            "monto_original + saldo_pendiente",
        )

    warehouse_build(spark, tiny_dir, output.root)
    serviced_rows = read_portfolio(False)
    loaded_count = facts.loan_fact_load(spark, tiny_dir, output.root).count()
    scored_rows = read_portfolio(True)
    rejected_count = (
        output.read("errors/scored_loans").where("reason <> 'missing_key'").count()
    )
    facts.loan_fact_incremental_merge(spark, tiny_dir, output.root)
    facts.loan_fact_load(spark, tiny_dir, output.root)
    assert (read_portfolio(False), read_portfolio(True)) == (
        serviced_rows,
        scored_rows,
    ) and len(scored_rows) == loaded_count - rejected_count > 0
    assert len(
        {row[2] for row in serviced_rows + scored_rows if row[3] is not None}
    ) == len(serviced_rows + scored_rows)

    unknown_customer_sql = "SELECT * REPLACE ('nobody' AS codigo_cliente) FROM scored_loans WHERE fecha_corte = '2025-12-31'"
    write_table(
        tmp_path / "in",
        "scored_loans",
        run_duckdb_query(tiny_dir, unknown_customer_sql).to_arrow_table(),
    )
    facts.loan_fact_load(spark, str(tmp_path / "in"), output.root)
    assert (
        read_portfolio(False) == serviced_rows
        and read_portfolio(True)
        == [row for row in scored_rows if row[0] != 20251231]
        != scored_rows
    )


def test_refresh_is_idempotent_and_materializes_all_views(
    spark, tiny_dir, output, tmp_path
):
    with pytest.raises(TableValidationError):
        refresh_warehouse(output, read_table(spark, tiny_dir, "fact_prestamos"))
    first_result = rows(warehouse_monthly_refresh(spark, tiny_dir, output.root))
    files_before = list_parquet_files(tmp_path / "fact_prestamos")
    assert rows(warehouse_monthly_refresh(spark, tiny_dir, output.root)) == first_result
    assert list_parquet_files(tmp_path / "fact_prestamos") == files_before
    assert all(output.published(f"views/{name}").count() for name in views.VIEWS)


def test_reloading_snapshot_overwrites_only_its_date_partition(
    spark, tiny_dir, output, tmp_path
):
    resolved_df = facts.loan_fact_load(spark, tiny_dir, output.root)
    stored_df = output.read("fact_prestamos")
    rejected_df = output.read("errors/scored_loans")
    row_count = stored_df.count()
    assert (
        stored_df.select(schemas.FACT_PRESTAMOS_SCHEMA.names).schema
        == schemas.FACT_PRESTAMOS_SCHEMA
    )
    assert (
        row_count + rejected_df.where("reason <> 'missing_key'").count()
        == resolved_df.count()
    )
    assert stored_df.where("id_cliente + id_producto + id_riesgo IS NULL").isEmpty()

    for name in ("dim_cliente", "dim_producto_credito", "dim_riesgo"):
        write_table(
            tmp_path / "in",
            name,
            run_duckdb_query(tiny_dir, f"FROM {name}").to_arrow_table(),
        )
    december_loans = run_duckdb_query(
        tiny_dir, "FROM scored_loans WHERE fecha_corte = '2025-12-31'"
    )
    write_table(tmp_path / "in", "scored_loans", december_loans.to_arrow_table())
    files_before = list_parquet_files(tmp_path / "fact_prestamos")
    facts.loan_fact_load(spark, str(tmp_path / "in"), output.root)
    assert {
        file.parent.name
        for file in files_before ^ list_parquet_files(tmp_path / "fact_prestamos")
    } == {"id_fecha=20251231"}
    assert output.read("fact_prestamos").count() == row_count


def test_loan_fact_is_independent_of_incremental_start_date(
    spark, tiny_dir, output, tmp_path
):
    merged_rows = rows(facts.loan_fact_incremental_merge(spark, tiny_dir, output.root))
    report = read_report(tmp_path, f"loan_fact_merge_{DEFAULTS.stamp}")
    assert report["initial_load"]["inserted"] + report["increment"]["inserted"] == len(
        merged_rows
    )

    early_start_settings = replace(
        DEFAULTS, periods=replace(DEFAULTS.periods, first_increment=date(2024, 1, 1))
    )
    assert (
        rows(
            facts.loan_fact_incremental_merge(
                spark, tiny_dir, output.root, early_start_settings
            )
        )
        == merged_rows
    )
    assert read_report(tmp_path, f"loan_fact_merge_{DEFAULTS.stamp}")["increment"] == {
        "inserted": 0,
        "replaced": 0,
    }


def test_payments_of_all_statuses_are_deduplicated_and_partitioned_by_quarter(
    spark, distorted_dir, output, tmp_path
):
    facts.payment_running_totals(spark, distorted_dir, output.root)
    expected = run_duckdb_query(
        distorted_dir, "SELECT DISTINCT id_pago FROM payment_feed ORDER BY 1"
    ).fetchall()
    assert rows(output.read("fact_pagos"), "id_pago") == expected
    assert {"periodo=2025-Q4", "periodo=sin_fecha"} <= {
        file.parent.name for file in list_parquet_files(tmp_path)
    }


def test_adjustments_sum_to_latest_provision_after_rerun(spark, tiny_dir, output):
    facts.provision_rollforward(spark, tiny_dir, output.root)
    facts.provision_rollforward(spark, tiny_dir, output.root)
    sql = """
        SELECT sum(ajuste_provision) = max_by(provision_constituida, id_fecha)
        FROM {stored} GROUP BY numero_prestamo
    """
    assert set(rows(spark.sql(sql, stored=output.read("fact_provisiones")))) == {
        (True,)
    }


def test_quality_gate_saves_invalid_rows_with_failed_rules(
    spark, distorted_dir, output
):
    quality_pdf = warehouse_quality_gate(spark, distorted_dir, output.root).toPandas()
    failed_rules = [
        rules.split(",")
        for (rules,) in rows(output.read("errors/fact_prestamos"), "failed_rules")
    ]
    assert len(failed_rules) == quality_pdf.invalid_rows.sum()
    assert (
        sum("bad_pd" in rules for rules in failed_rules) == quality_pdf.bad_pd.sum() > 0
    )


def test_ratios_exactly_at_thresholds_do_not_trigger_alerts(spark):
    loans = [
        loan(
            1,
            saldo_pendiente="0.15",
            dias_mora=31,
            en_default=True,
            perdida_esperada="0.35",
            provision_constituida="0.28",
        ),
        *(
            loan(loan_id, saldo_pendiente=balance)
            for loan_id, balance in [(2, "0.25"), (3, "0.30"), (4, "0.30")]
        ),
    ]
    empty_dimensions = (
        create_empty_df(spark, schema)
        for schema in (schemas.DIM_CLIENTE_SCHEMA, schemas.DIM_PRODUCTO_CREDITO_SCHEMA)
    )
    actual = views.dashboard_view(
        create_df(spark, schemas.FACT_PRESTAMOS_SCHEMA, loans), *empty_dimensions
    ).first()
    assert (
        actual.tasa_default,
        actual.par_30,
        actual.cobertura_provision,
        actual.top_linea_negocio,
    ) == (25, 15, 80, None)
    assert (actual.alerta_default, actual.alerta_par, actual.alerta_cobertura) == (
        "NORMAL",
        "NORMAL",
        "ADECUADO",
    )


def test_customer_view_supports_historical_versions_and_as_of_date(spark):
    versions = [(1, False, "old"), (2, True, "new")]
    customers = [
        {
            "id_cliente": customer_id,
            "codigo_cliente": "c",
            "es_actual": is_current,
            "region": region,
        }
        for customer_id, is_current, region in versions
    ]
    loans = [
        loan(1, saldo_pendiente=1),
        loan(2, id_cliente=2, saldo_pendiente=2),
        loan(3, id_fecha=20240229, saldo_pendiente=4),
    ]
    tables = (
        create_df(spark, schemas.FACT_PRESTAMOS_SCHEMA, loans),
        create_df(spark, schemas.DIM_CLIENTE_SCHEMA, customers),
        create_df(spark, schemas.DIM_PRODUCTO_CREDITO_SCHEMA, [{"id_producto": 1}]),
    )
    assert rows(views.customer_view(*tables), "region", "exposure_total") == [
        ("new", 2)
    ]
    all_versions_df = views.customer_view(
        *tables, as_of=date(2024, 1, 31), follow_versions=True
    )
    assert rows(all_versions_df, "region", "exposure_total") == [("new", 3)]


def test_approx_distinct_counts_are_within_tolerance_at_every_subtotal(
    spark, samples, distorted_dir
):
    sql = """
        SELECT coalesce((id_fecha // 10000)::VARCHAR, 'ALL'), coalesce(linea_negocio, 'ALL'),
            count(*), count(DISTINCT numero_prestamo), count(DISTINCT codigo_cliente)
        FROM fact_prestamos JOIN dim_producto_credito USING (id_producto) LEFT JOIN dim_cliente USING (id_cliente)
        WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')
            AND year(try_strptime(id_fecha::VARCHAR, '%Y%m%d')) BETWEEN 2023 AND 2027
        GROUP BY CUBE (id_fecha // 10000, linea_negocio)
    """
    for input_dir in (str(samples / "sf0.1"), distorted_dir):
        exact_rows = sorted(run_duckdb_query(input_dir, sql).fetchall())
        for estimate, expected in zip(
            rows(approx_distinct_borrowers(spark, input_dir)), exact_rows, strict=True
        ):
            assert estimate[:3] == expected[:3] and estimate[3:] == pytest.approx(
                expected[3:], rel=0.05, abs=2
            )
