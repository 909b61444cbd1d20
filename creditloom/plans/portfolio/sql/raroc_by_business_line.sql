-- Yearly risk-adjusted return of each business line.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), book AS (
    SELECT * FROM fact_prestamos JOIN calendar USING (id_fecha)
    WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT') AND fecha = last_day(fecha)
), cuts AS (
    SELECT fecha, linea_negocio, sum(if(en_default, 0, saldo_pendiente * tasa_interes / 100)) AS earned,
        coalesce(sum(perdida_esperada), 0) AS lost, coalesce(sum(capital_economico), 0) AS held
    FROM book JOIN dim_producto_credito USING (id_producto) GROUP BY ALL
)
SELECT year(fecha)::INT AS anio, linea_negocio, count(*) AS n_months, avg(earned) AS income, avg(lost) AS expected_loss,
    avg(held) AS capital, (income - expected_loss) / nullif(capital, 0) AS raroc, stddev_samp(lost) AS unexpected_loss
FROM cuts GROUP BY anio, linea_negocio
