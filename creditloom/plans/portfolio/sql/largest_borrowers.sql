-- Each month-end's twenty largest borrowers.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), book AS (
    SELECT * FROM fact_prestamos JOIN calendar USING (id_fecha)
    WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT') AND fecha = last_day(fecha)
), borrowers AS (
    SELECT id_fecha, codigo_cliente, sum(saldo_pendiente) AS balance,
        100 * balance / nullif(sum(balance) OVER (PARTITION BY id_fecha), 0) AS share_pct
    FROM book LEFT JOIN dim_cliente USING (id_cliente) GROUP BY id_fecha, codigo_cliente
)
SELECT id_fecha, (row_number() OVER by_size)::INT AS ranking, codigo_cliente, balance::DOUBLE AS saldo_pendiente,
    share_pct, sum(share_pct) OVER by_size AS cumulative_share_pct
FROM borrowers WHERE codigo_cliente IS NOT NULL
WINDOW by_size AS (PARTITION BY id_fecha ORDER BY balance DESC, codigo_cliente)
QUALIFY ranking <= 20
