-- The rating scale after its expected loss rates are set to those observed on enough defaults.
WITH latest AS (
    SELECT * FROM scored_loans WHERE numero_prestamo IS NOT NULL AND fecha_corte IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY numero_prestamo, fecha_corte)
), observations AS (
    SELECT min(id_riesgo) AS id_riesgo, loss_rate
    FROM latest JOIN dim_riesgo
        ON pd_score >= pd_minimo::DOUBLE AND (pd_score < pd_maximo::DOUBLE OR pd_score = 1 AND pd_maximo = 1)
    WHERE default_flag = 1 AND loss_rate BETWEEN 0 AND 1
    GROUP BY row_id, loss_rate
), observed AS (
    SELECT id_riesgo, count(*) AS n, avg(loss_rate) AS observed_lgd FROM observations GROUP BY id_riesgo
)
SELECT id_riesgo, codigo_riesgo, pd_minimo::DOUBLE AS pd_minimo, pd_maximo::DOUBLE AS pd_maximo,
    coalesce(n, 0) AS n_observations, observed_lgd, lgd_esperada::DOUBLE AS previous_lgd,
    if(n >= 30, round(observed_lgd::DECIMAL(12, 9), 4), lgd_esperada)::DOUBLE AS lgd_esperada,
    if(n >= 30, 'updated', 'kept') AS merge_action
FROM dim_riesgo LEFT JOIN observed USING (id_riesgo)
