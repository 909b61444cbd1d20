-- Each scored loan's band and conservative expected loss.
WITH rated AS (
    SELECT *, (
        SELECT min(id_riesgo) FROM dim_riesgo
        WHERE pd_score >= pd_minimo AND (pd_score < pd_maximo OR pd_score = 1 AND pd_maximo = 1)
    ) AS id_riesgo
    FROM scored_loans
)
SELECT row_id, codigo_riesgo, rating_maestro, categoria_regulatoria, requiere_provision_especial,
    lgd_esperada::DOUBLE AS lgd_esperada,
    CASE WHEN coalesce(lgd_score, lgd_esperada) IS NOT NULL
        THEN least(coalesce(lgd_score, lgd_esperada) + 0.05, 1) END AS lgd_conservative,
    if(id_riesgo IS NULL, NULL, pd_score * lgd_conservative * ead_score * monto_aprobado) AS conservative_loss
FROM rated LEFT JOIN dim_riesgo USING (id_riesgo)
