-- Month-end totals at every level of the geography and product hierarchies.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), book AS (
    SELECT * FROM fact_prestamos JOIN calendar USING (id_fecha)
    WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT') AND fecha = last_day(fecha)
), labelled AS (
    SELECT * FROM book LEFT JOIN dim_cliente USING (id_cliente) LEFT JOIN dim_producto_credito USING (id_producto)
), paths AS (
    SELECT *, 'geografia' AS jerarquia, region AS nivel_1, estado AS nivel_2, ciudad AS nivel_3 FROM labelled
    UNION ALL SELECT *, 'producto', linea_negocio, tipo_producto, codigo_producto FROM labelled
)
SELECT id_fecha, jerarquia, (3 - bit_count(grouping(nivel_1, nivel_2, nivel_3)))::INT AS profundidad,
    nivel_1, nivel_2, nivel_3, count(DISTINCT numero_prestamo) AS total_prestamos,
        sum(saldo_pendiente)::DOUBLE AS saldo_pendiente,
    coalesce(sum(perdida_esperada), 0)::DOUBLE AS perdida_esperada,
    100 * count(*) FILTER (en_default) / count(*) AS tasa_default_pct
FROM paths GROUP BY id_fecha, jerarquia, ROLLUP (nivel_1, nivel_2, nivel_3)
