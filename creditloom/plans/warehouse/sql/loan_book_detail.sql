-- The active book row by row with the labels of its dimensions.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), book AS (
    SELECT * FROM fact_prestamos JOIN calendar USING (id_fecha)
    WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')
)
SELECT id_prestamo, numero_prestamo, fecha, fecha = last_day(fecha) AS es_fin_mes, codigo_cliente, bracket_ingreso,
    grupo_edad, segmento_cliente, region, codigo_producto, linea_negocio, grado_credito, codigo_riesgo,
    categoria_regulatoria, estado_prestamo, dias_mora, saldo_pendiente::DOUBLE AS saldo_pendiente,
    perdida_esperada::DOUBLE AS perdida_esperada, provision_constituida::DOUBLE AS provision_constituida
FROM book LEFT JOIN dim_cliente USING (id_cliente) LEFT JOIN dim_producto_credito USING (id_producto)
    LEFT JOIN dim_riesgo USING (id_riesgo)
