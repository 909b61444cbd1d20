-- The month-end dashboard.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), book AS (
    SELECT * FROM fact_prestamos JOIN calendar USING (id_fecha)
    WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT') AND fecha = last_day(fecha)
)
SELECT fecha, year(fecha)::INT AS anio, month(fecha)::INT AS mes, monthname(fecha) AS mes_nombre,
    count(DISTINCT numero_prestamo) AS total_prestamos,
    round((sum(saldo_pendiente) / 1e6)::DECIMAL(30, 11), 2)::DOUBLE AS saldo_pendiente_millones,
    round((sum(perdida_esperada) / 1e6)::DECIMAL(30, 11), 2)::DOUBLE AS perdida_esperada_millones,
    round((100 * count(*) FILTER (en_default) / count(*))::DECIMAL(30, 11), 2)::DOUBLE AS tasa_default,
    round((100 * sum(if(dias_mora > 30, saldo_pendiente, 0)) / nullif(sum(saldo_pendiente), 0))::DECIMAL(30, 11),
        2)::DOUBLE
        AS par_30,
    round((100 * sum(perdida_esperada) / nullif(sum(saldo_pendiente), 0))::DECIMAL(30, 11), 2)::DOUBLE AS el_rate,
    round((100 * sum(provision_constituida) / nullif(sum(perdida_esperada), 0))::DECIMAL(30, 11), 2)::DOUBLE
        AS cobertura_provision,
    (
        SELECT bracket_ingreso FROM fact_prestamos JOIN dim_cliente USING (id_cliente)
        WHERE id_fecha = book.id_fecha AND es_actual GROUP BY 1 ORDER BY sum(saldo_pendiente) DESC, 1 LIMIT 1
    ) AS top_segmento_ingreso,
    (
        SELECT linea_negocio FROM fact_prestamos JOIN dim_producto_credito USING (id_producto)
        WHERE id_fecha = book.id_fecha GROUP BY 1 ORDER BY sum(saldo_pendiente) DESC, 1 LIMIT 1
    ) AS top_linea_negocio,
    if(100 * count(*) FILTER (en_default) / count(*) > 25, 'ALTO', 'NORMAL') AS alerta_default,
    if(100 * sum(if(dias_mora > 30, saldo_pendiente, 0)) / nullif(sum(saldo_pendiente), 0) > 15, 'ALTO', 'NORMAL')
        AS alerta_par,
    if(100 * sum(provision_constituida) / nullif(sum(perdida_esperada), 0) < 80, 'BAJO', 'ADECUADO') AS alerta_cobertura
FROM book GROUP BY id_fecha, fecha
