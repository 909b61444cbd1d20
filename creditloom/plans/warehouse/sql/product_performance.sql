-- Credit quality and return by kind of product.
SELECT linea_negocio, tipo_producto, proposito_credito, grado_credito, categoria_riesgo,
    count(DISTINCT numero_prestamo) AS total_prestamos,
    sum(monto_original)::DOUBLE AS monto_originado,
    sum(saldo_pendiente)::DOUBLE AS saldo_pendiente,
    count(*) FILTER (en_default) AS prestamos_default,
    round((100 * count(*) FILTER (en_default) / count(*))::DECIMAL(30, 11), 2)::DOUBLE AS tasa_default_pct,
    round((avg(dias_mora))::DECIMAL(30, 11), 1)::DOUBLE AS dias_mora_promedio,
    count(*) FILTER (categoria_mora = 'AL_DIA') AS al_dia_count,
    count(*) FILTER (categoria_mora = 'MORA_30') AS mora_30_count,
    count(*) FILTER (categoria_mora = 'MORA_60') AS mora_60_count,
    count(*) FILTER (categoria_mora = 'MORA_90') AS mora_90_count,
    count(*) FILTER (categoria_mora = 'DEFAULT') AS default_count,
    round((avg(probabilidad_default))::DECIMAL(30, 11), 4)::DOUBLE AS pd_promedio,
    round((avg(perdida_dado_default))::DECIMAL(30, 11), 4)::DOUBLE AS lgd_promedio,
    sum(perdida_esperada)::DOUBLE AS perdida_esperada_total,
    sum(total_intereses_pagados)::DOUBLE AS intereses_cobrados_total,
    round((100 * sum(total_intereses_pagados) / nullif(sum(monto_original), 0))::DECIMAL(30, 11), 2)::DOUBLE
        AS roa_producto
FROM fact_prestamos JOIN dim_producto_credito USING (id_producto)
WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')
GROUP BY ALL
