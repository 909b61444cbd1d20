-- Observed against predicted defaults per cut month and rating band.
WITH loans AS (
    SELECT *, strftime(fecha_corte, '%Y-%m') AS cut_month, (
        SELECT min(id_riesgo) FROM dim_riesgo
        WHERE pd_score >= pd_minimo AND (pd_score < pd_maximo OR pd_score = 1 AND pd_maximo = 1)
    ) AS id_riesgo
    FROM scored_loans WHERE numero_prestamo IS NOT NULL AND fecha_corte IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY numero_prestamo, cut_month ORDER BY fecha_corte DESC, row_id DESC) = 1
)
SELECT cut_month, codigo_riesgo, count(*) AS loans, sum(default_flag)::BIGINT AS observed_defaults,
    sum(pd_score) AS expected_defaults,
    (observed_defaults - expected_defaults) / nullif(sqrt(sum(pd_score * (1 - pd_score))), 0) AS z_score,
    coalesce(z_score > 2.326, false) AS underestimated
FROM loans LEFT JOIN dim_riesgo USING (id_riesgo)
WHERE default_flag IN (0, 1) AND pd_score BETWEEN 0 AND 1
GROUP BY cut_month, codigo_riesgo
