-- Risk and return by segment of the current customer version.
SELECT bracket_ingreso, grupo_edad, segmento_cliente, region,
    count(DISTINCT numero_prestamo) AS total_prestamos,
    sum(saldo_pendiente)::DOUBLE AS exposure_total,
    count(*) FILTER (en_default) AS prestamos_default,
    round((100 * count(*) FILTER (en_default) / count(*))::DECIMAL(30, 11), 2)::DOUBLE AS tasa_default_pct,
    sum(perdida_esperada)::DOUBLE AS perdida_esperada,
    round((100 * sum(perdida_esperada) / nullif(sum(saldo_pendiente), 0))::DECIMAL(30, 11), 2)::DOUBLE AS el_rate_pct,
    count(*) FILTER (grado_credito = 'A') AS grado_a_count,
    count(*) FILTER (grado_credito = 'B') AS grado_b_count,
    count(*) FILTER (grado_credito = 'C') AS grado_c_count,
    count(*) FILTER (grado_credito IN ('D', 'E', 'F', 'G')) AS grado_alto_riesgo_count,
    round(avg(monto_original)::DECIMAL(30, 8), 2)::DOUBLE AS ticket_promedio,
    round((avg(ratio_deuda_ingreso))::DECIMAL(30, 11), 4)::DOUBLE AS dti_promedio,
    round((100 * sum(total_intereses_pagados) / nullif(sum(monto_original), 0))::DECIMAL(30, 11), 2)::DOUBLE
        AS roa_segmento
FROM fact_prestamos JOIN dim_cliente USING (id_cliente) JOIN dim_producto_credito USING (id_producto)
WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT') AND es_actual
GROUP BY ALL
