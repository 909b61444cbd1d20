-- Month-end risk with its changes and moving averages.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), book AS (
    SELECT * FROM fact_prestamos JOIN calendar USING (id_fecha)
    WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT') AND fecha = last_day(fecha)
), cuts AS (
    SELECT fecha, 100 * count(*) FILTER (en_default) / count(*) AS rate, sum(saldo_pendiente) AS balance,
        100 * sum(perdida_esperada) / nullif(balance, 0) AS loss
    FROM book GROUP BY fecha
)
SELECT fecha, year(fecha)::INT AS anio, month(fecha)::INT AS mes,
    round((rate)::DECIMAL(30, 11), 2)::DOUBLE AS tasa_default_actual,
    round((balance / 1e6)::DECIMAL(30, 11), 2)::DOUBLE AS exposure_actual_millones,
    round((loss)::DECIMAL(30, 11), 2)::DOUBLE AS el_rate_actual,
    round((rate - lag(rate) OVER dates)::DECIMAL(30, 11), 2)::DOUBLE AS tasa_default_var_mom,
    round(((balance - lag(balance) OVER dates) / 1e6)::DECIMAL(30, 11), 2)::DOUBLE AS exposure_var_mom_millones,
    round((rate - lag(rate, 12) OVER dates)::DECIMAL(30, 11), 2)::DOUBLE AS tasa_default_var_yoy,
    round((100 * balance / nullif(lag(balance, 12) OVER dates, 0) - 100)::DECIMAL(30, 11), 2)::DOUBLE
        AS exposure_crecimiento_yoy_pct,
    round((avg(rate) OVER (dates ROWS 2 PRECEDING))::DECIMAL(30, 11), 2)::DOUBLE AS tasa_default_ma3,
    round((avg(loss) OVER (dates ROWS 2 PRECEDING))::DECIMAL(30, 11), 2)::DOUBLE AS el_rate_ma3
FROM cuts WINDOW dates AS (ORDER BY fecha)
