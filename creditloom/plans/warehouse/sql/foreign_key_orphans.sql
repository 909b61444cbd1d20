-- Fact rows whose date, customer, product or band does not exist.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
)
SELECT DISTINCT 'payment_feed' AS table_name, id_pago AS fact_id, 'id_fecha_pago' AS column_name,
    id_fecha_pago::BIGINT AS missing_key
FROM payment_feed WHERE id_fecha_pago NOT IN (SELECT id_fecha FROM calendar)
UNION ALL SELECT 'fact_prestamos', id_prestamo, 'id_cliente', id_cliente
FROM fact_prestamos WHERE id_cliente NOT IN (SELECT id_cliente FROM dim_cliente)
UNION ALL SELECT 'fact_prestamos', id_prestamo, 'id_producto', id_producto
FROM fact_prestamos WHERE id_producto NOT IN (SELECT id_producto FROM dim_producto_credito)
UNION ALL SELECT 'fact_prestamos', id_prestamo, 'id_riesgo', id_riesgo
FROM fact_prestamos WHERE id_riesgo NOT IN (SELECT id_riesgo FROM dim_riesgo)
UNION ALL SELECT 'fact_prestamos', id_prestamo, 'id_fecha', id_fecha
FROM fact_prestamos WHERE id_fecha NOT IN (SELECT id_fecha FROM calendar)
UNION ALL SELECT 'fact_prestamos', id_prestamo, 'id_fecha_originacion', id_fecha_originacion
FROM fact_prestamos WHERE id_fecha_originacion NOT IN (SELECT id_fecha FROM calendar)
