-- Month-end ratios and alerts after all corrections.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), corrected AS (
    SELECT * FROM fact_prestamos JOIN calendar USING (id_fecha) WHERE fecha = last_day(fecha)
    QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha ORDER BY fecha_proceso DESC, id_prestamo DESC) = 1
)
SELECT id_fecha, count(*) AS total_prestamos, sum(saldo_pendiente)::DOUBLE AS saldo_pendiente,
    100 * count(*) FILTER (en_default) / count(*) AS tasa_default,
    100 * sum(if(dias_mora > 30, saldo_pendiente, 0)) / nullif(sum(saldo_pendiente), 0) AS par_30,
    100 * coalesce(sum(provision_constituida), 0) / nullif(sum(perdida_esperada), 0) AS cobertura_provision,
    if(tasa_default > 25, 'ALTO', 'NORMAL') AS alerta_default,
    if(par_30 > 15, 'ALTO', 'NORMAL') AS alerta_par,
    if(cobertura_provision < 80, 'BAJO', 'ADECUADO') AS alerta_cobertura
FROM corrected WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')
GROUP BY id_fecha
