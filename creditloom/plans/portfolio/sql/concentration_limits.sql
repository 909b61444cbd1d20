-- Month-end exposure shares of regions and products against their limits.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), book AS (
    SELECT * FROM fact_prestamos JOIN calendar USING (id_fecha)
    WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT') AND fecha = last_day(fecha)
), labelled AS (
    SELECT * FROM book LEFT JOIN dim_cliente USING (id_cliente) LEFT JOIN dim_producto_credito USING (id_producto)
), shares AS (
    SELECT id_fecha, dimension, grupo, coalesce(sum(exposicion_en_default), 0) AS amount,
        100 * amount / nullif(sum(amount) OVER (PARTITION BY id_fecha, dimension), 0) AS share_pct
    FROM labelled UNPIVOT INCLUDE NULLS (grupo FOR dimension IN (region, codigo_producto AS producto))
    GROUP BY id_fecha, dimension, grupo
)
SELECT id_fecha, dimension, grupo, amount::DOUBLE AS exposure, share_pct,
    if(dimension = 'region', 5, 15)::DOUBLE AS limit_pct, coalesce(round(share_pct, 11) > limit_pct, false) AS breach
FROM shares WHERE grupo IS NOT NULL
