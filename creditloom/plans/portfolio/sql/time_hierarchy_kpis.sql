-- The book by month, quarter and year, with balances at the last cut.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), book AS (
    SELECT * FROM fact_prestamos JOIN calendar USING (id_fecha)
    WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')
), periods AS (
    SELECT *, unnest(['anio', 'trimestre', 'mes']) AS nivel,
        unnest([strftime(fecha, '%Y'), year(fecha) || '-Q' || quarter(fecha), strftime(fecha, '%Y-%m')]) AS periodo
    FROM book
), marked AS (
    SELECT *, id_fecha = max(id_fecha) OVER (PARTITION BY periodo) AS closes FROM periods
)
SELECT nivel, periodo, count(DISTINCT numero_prestamo) AS prestamos_periodo, max(id_fecha) AS id_fecha_cierre,
    count(DISTINCT numero_prestamo) FILTER (closes) AS prestamos_cierre,
    sum(saldo_pendiente) FILTER (closes)::DOUBLE AS saldo_pendiente,
    sum(perdida_esperada) FILTER (closes)::DOUBLE AS perdida_esperada,
    sum(provision_constituida) FILTER (closes)::DOUBLE AS provision_constituida,
    100 * count(*) FILTER (closes AND en_default) / count(*) FILTER (closes) AS tasa_default_pct,
    100 * sum(if(dias_mora > 30, saldo_pendiente, 0)) FILTER (closes) / nullif(sum(saldo_pendiente) FILTER (closes), 0)
        AS par_30_pct
FROM marked GROUP BY nivel, periodo
