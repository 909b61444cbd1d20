-- Violations of each uniqueness, not-null and length constraint.
WITH counts (table_name, kind, column_names, n_rows, violations) AS (
    SELECT 'dim_cliente', 'unique', 'id_cliente', count(*),
        count(*) - count(DISTINCT row(id_cliente)) FROM dim_cliente
    UNION ALL SELECT 'dim_cliente', 'unique', 'codigo_cliente,version', count(*),
        count(*) - count(DISTINCT row(codigo_cliente, version)) FROM dim_cliente
    UNION ALL SELECT 'dim_producto_credito', 'unique', 'codigo_producto', count(*),
        count(*) - count(DISTINCT row(codigo_producto)) FROM dim_producto_credito
    UNION ALL SELECT 'dim_riesgo', 'unique', 'codigo_riesgo', count(*),
        count(*) - count(DISTINCT row(codigo_riesgo)) FROM dim_riesgo
    UNION ALL SELECT 'fact_prestamos', 'unique', 'id_prestamo', count(*),
        count(*) - count(DISTINCT row(id_prestamo)) FROM fact_prestamos
    UNION ALL SELECT 'fact_prestamos', 'unique', 'numero_prestamo,id_fecha', count(*),
        count(*) - count(DISTINCT row(numero_prestamo, id_fecha)) FROM fact_prestamos
    UNION ALL SELECT 'payment_feed', 'unique', 'id_pago', count(*),
        count(*) - count(DISTINCT row(id_pago)) FROM payment_feed
    UNION ALL SELECT 'payment_feed', 'unique', 'numero_prestamo,numero_cuota', count(*),
        count(*) - count(DISTINCT row(numero_prestamo, numero_cuota)) FROM payment_feed
    UNION ALL SELECT 'customer_updates', 'not_null', 'codigo_cliente', count(*),
        count(*) - count(codigo_cliente) FROM customer_updates
    UNION ALL SELECT 'customer_updates', 'not_null', 'edad', count(*),
        count(*) - count(edad) FROM customer_updates
    UNION ALL SELECT 'customer_updates', 'not_null', 'ingreso_anual', count(*),
        count(*) - count(ingreso_anual) FROM customer_updates
    UNION ALL SELECT 'customer_updates', 'not_null', 'segmento_cliente', count(*),
        count(*) - count(segmento_cliente) FROM customer_updates
    UNION ALL SELECT 'customer_updates', 'not_null', 'tipo_vivienda', count(*),
        count(*) - count(tipo_vivienda) FROM customer_updates
    UNION ALL SELECT 'dim_cliente', 'length', 'codigo_cliente', count(*),
        count(*) FILTER (length(codigo_cliente) > 50) FROM dim_cliente
    UNION ALL SELECT 'dim_cliente', 'length', 'region', count(*),
        count(*) FILTER (length(region) > 50) FROM dim_cliente
    UNION ALL SELECT 'dim_cliente', 'length', 'ciudad', count(*),
        count(*) FILTER (length(ciudad) > 50) FROM dim_cliente
    UNION ALL SELECT 'fact_prestamos', 'length', 'numero_prestamo', count(*),
        count(*) FILTER (length(numero_prestamo) > 50) FROM fact_prestamos
    UNION ALL SELECT 'fact_prestamos', 'length', 'usuario_proceso', count(*),
        count(*) FILTER (length(usuario_proceso) > 50) FROM fact_prestamos
    UNION ALL SELECT 'payment_feed', 'length', 'canal_pago', count(*),
        count(*) FILTER (length(canal_pago) > 30) FROM payment_feed
)
SELECT *, violations = 0 AS passed FROM counts
