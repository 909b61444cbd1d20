-- The monthly executive view.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), book AS (
    SELECT * FROM fact_prestamos JOIN calendar USING (id_fecha)
    WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')
)
SELECT year(fecha)::INT AS anio, month(fecha)::INT AS mes, quarter(fecha)::INT AS trimestre,
    monthname(fecha) AS mes_nombre, 'Q' || quarter(fecha) AS trimestre_nombre,
    count(DISTINCT numero_prestamo) AS total_prestamos,
    sum(monto_original)::DOUBLE AS monto_originado_total,
    sum(saldo_pendiente)::DOUBLE AS saldo_pendiente_total,
    sum(exposicion_en_default)::DOUBLE AS exposicion_total,
    count(*) FILTER (en_default) AS prestamos_default,
    round((100 * count(*) FILTER (en_default) / count(*))::DECIMAL(30, 11), 2)::DOUBLE AS tasa_default_pct,
    sum(if(dias_mora > 30, saldo_pendiente, 0))::DOUBLE AS par_30_monto,
    round((100 * sum(if(dias_mora > 30, saldo_pendiente, 0)) / nullif(sum(saldo_pendiente), 0))::DECIMAL(30, 11),
        2)::DOUBLE
        AS par_30_pct,
    sum(if(dias_mora > 90, saldo_pendiente, 0))::DOUBLE AS par_90_monto,
    round((100 * sum(if(dias_mora > 90, saldo_pendiente, 0)) / nullif(sum(saldo_pendiente), 0))::DECIMAL(30, 11),
        2)::DOUBLE
        AS par_90_pct,
    sum(perdida_esperada)::DOUBLE AS perdida_esperada_total,
    sum(provision_constituida)::DOUBLE AS provision_constituida_total,
    round((100 * sum(provision_constituida) / nullif(sum(perdida_esperada), 0))::DECIMAL(30, 11), 2)::DOUBLE
        AS cobertura_provision_pct,
    round((sum(probabilidad_default * saldo_pendiente) / nullif(sum(saldo_pendiente), 0))::DECIMAL(30, 11), 4)::DOUBLE
        AS pd_promedio_ponderada,
    round((sum(perdida_dado_default * saldo_pendiente) / nullif(sum(saldo_pendiente), 0))::DECIMAL(30, 11), 4)::DOUBLE
        AS lgd_promedio_ponderada,
    sum(total_intereses_pagados)::DOUBLE AS intereses_cobrados,
    round((100 * sum(total_intereses_pagados) / nullif(sum(monto_original), 0))::DECIMAL(30, 11), 2)::DOUBLE
        AS roa_pct
FROM book GROUP BY ALL
