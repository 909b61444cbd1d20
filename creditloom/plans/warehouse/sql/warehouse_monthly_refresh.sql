-- Merged rows, gate verdict and dashboard figures of each cut date after the monthly update.
WITH latest AS (
    SELECT * REPLACE (coalesce(provision_constituida, 0) AS provision_constituida),
        fecha_proceso >= DATE '2025-07-03' AS merged,
        min(fecha_proceso) OVER (PARTITION BY numero_prestamo, id_fecha) < DATE '2025-07-03' AS known
    FROM fact_prestamos
    QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha ORDER BY fecha_proceso DESC, id_prestamo DESC) = 1
), checked AS (
    SELECT latest.*, linea_negocio,
        probabilidad_default + perdida_dado_default + exposicion_en_default + perdida_esperada IS NULL AS incomplete,
        codigo_cliente IS NULL OR codigo_producto IS NULL OR codigo_riesgo IS NULL AS orphan,
        orphan OR probabilidad_default NOT BETWEEN 0 AND 1 OR perdida_dado_default NOT BETWEEN 0 AND 1
            OR monto_original <= 0 OR saldo_pendiente < 0 OR provision_constituida > perdida_esperada
            OR fecha_fin < fecha_inicio OR abs(
                exposicion_en_default::DECIMAL(24, 2) * probabilidad_default * perdida_dado_default - perdida_esperada
            ) > 0.01 AS invalid
    FROM latest LEFT JOIN dim_cliente USING (id_cliente) LEFT JOIN dim_producto_credito USING (id_producto)
        LEFT JOIN dim_riesgo USING (id_riesgo)
), gate AS (
    SELECT id_fecha, count(*) AS n_rows, count(*) FILTER (merged AND NOT known) AS inserted_rows,
        count(*) FILTER (merged AND known) AS replaced_rows, count(*) FILTER (incomplete) AS incomplete_rows,
        count(*) FILTER (orphan) AS orphan_rows, count(*) FILTER (invalid) AS invalid_rows,
        20 * incomplete_rows <= n_rows AND 10 * invalid_rows <= n_rows AS passed
    FROM checked GROUP BY id_fecha
), month_ends AS (
    SELECT strftime(last_day(day), '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-01', INTERVAL 1 MONTH) AS days (day)
), dashboard AS (
    SELECT id_fecha, count(*) AS total_prestamos,
        round((sum(saldo_pendiente) / 1e6)::DECIMAL(30, 11), 2)::DOUBLE AS saldo_pendiente_millones,
        round((100 * count(*) FILTER (en_default) / count(*))::DECIMAL(30, 11), 2)::DOUBLE AS tasa_default,
        round(
            (100 * sum(if(dias_mora > 30, saldo_pendiente, 0)) / nullif(sum(saldo_pendiente), 0))::DECIMAL(30, 11), 2
        )::DOUBLE AS par_30,
        round((100 * sum(provision_constituida) / nullif(sum(perdida_esperada), 0))::DECIMAL(30, 11), 2)::DOUBLE
            AS cobertura_provision,
        (
            SELECT linea_negocio FROM checked WHERE id_fecha = book.id_fecha AND linea_negocio IS NOT NULL
            GROUP BY 1 ORDER BY sum(saldo_pendiente) DESC, 1 LIMIT 1
        ) AS top_linea_negocio
    FROM checked AS book
    WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT') AND id_fecha IN (FROM month_ends)
    GROUP BY id_fecha
)
SELECT * FROM gate LEFT JOIN dashboard USING (id_fecha)
