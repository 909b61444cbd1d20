-- Rows, defaulted cells and control totals of the seven warehouse tables.
SELECT 'dim_tiempo' AS table_name, 1826::BIGINT AS n_rows, 0::BIGINT AS defaults_filled, NULL::DOUBLE AS control_total
UNION ALL SELECT 'fact_provisiones', 0, 0, NULL
UNION ALL SELECT 'dim_cliente', count(*),
    4 * count(*) - count(tiene_default_previo) - count(fecha_fin) - count(es_actual) - count(version), NULL
FROM dim_cliente
UNION ALL SELECT 'dim_producto_credito', count(*), 2 * count(*) - count(requiere_colateral) - count(activo), NULL
FROM dim_producto_credito
UNION ALL SELECT 'dim_riesgo', count(*), 2 * count(*) - count(requiere_provision_especial) - count(activo), NULL
FROM dim_riesgo
UNION ALL SELECT 'fact_prestamos', count(*),
    6 * count(*) - count(dias_mora) - count(en_default) - count(provision_requerida) - count(provision_constituida)
        - count(total_intereses_pagados) - count(total_capital_pagado),
    coalesce(sum(saldo_pendiente), 0)
FROM (
    FROM fact_prestamos
    QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha ORDER BY fecha_proceso DESC, id_prestamo DESC) = 1
)
UNION ALL SELECT 'fact_pagos', count(*),
    3 * count(*) - count(monto_mora) - count(monto_otros_cargos) - count(dias_retraso),
    coalesce(sum(monto_total_pago), 0)
FROM (SELECT DISTINCT * FROM payment_feed)
