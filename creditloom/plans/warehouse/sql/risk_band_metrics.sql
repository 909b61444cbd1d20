-- Observed against expected figures of each rating band.
WITH book AS (
    SELECT * FROM fact_prestamos JOIN dim_riesgo USING (id_riesgo)
        WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')
)
SELECT id_riesgo, rating_maestro, grado_interno, banda_pd, banda_lgd, categoria_regulatoria,
    count(DISTINCT numero_prestamo) AS prestamos_banda,
    sum(saldo_pendiente)::DOUBLE AS exposure_banda,
    round((100 * sum(saldo_pendiente) / nullif((SELECT sum(saldo_pendiente) FROM book), 0))::DECIMAL(30, 11), 2)::DOUBLE
        AS participacion_exposure_pct,
    round((avg(probabilidad_default))::DECIMAL(30, 11), 4)::DOUBLE AS pd_observada,
    pd_minimo::DOUBLE AS pd_minima_banda,
    pd_maximo::DOUBLE AS pd_maxima_banda,
    round((avg(perdida_dado_default))::DECIMAL(30, 11), 4)::DOUBLE AS lgd_observada,
    lgd_esperada::DOUBLE AS lgd_esperada_banda,
    count(*) FILTER (en_default) AS defaults_observados,
    round(sum(probabilidad_default))::BIGINT AS defaults_esperados,
    sum(perdida_esperada)::DOUBLE AS perdida_esperada_total,
    round((100 * sum(perdida_esperada) / nullif(sum(saldo_pendiente), 0))::DECIMAL(30, 11), 2)::DOUBLE AS el_rate_pct,
    sum(provision_constituida)::DOUBLE AS provision_constituida,
    round((100 * sum(provision_constituida) / nullif(sum(perdida_esperada), 0))::DECIMAL(30, 11), 2)::DOUBLE
        AS cobertura_pct
FROM book GROUP BY ALL
