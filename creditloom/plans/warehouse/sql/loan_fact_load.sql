-- The latest row of each scored loan and cut, resolved against the dimensions.
WITH loans AS (
    SELECT * FROM scored_loans WHERE numero_prestamo IS NOT NULL AND fecha_corte IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY numero_prestamo, fecha_corte)
)
SELECT numero_prestamo, strftime(fecha_corte, '%Y%m%d')::INT AS id_fecha,
    strftime(fecha_originacion, '%Y%m%d')::INT AS id_fecha_originacion,
    (
        SELECT max(id_cliente) FROM dim_cliente
        WHERE codigo_cliente = loans.codigo_cliente AND fecha_inicio <= fecha_corte
            AND (fecha_fin IS NULL OR fecha_corte <= fecha_fin)
    ) AS id_cliente,
    (
        SELECT min(id_producto) FROM dim_producto_credito
        WHERE proposito_credito = upper(trim(loan_intent, ' ')) AND grado_credito = loan_grade
    ) AS id_producto,
    (
        SELECT min(id_riesgo) FROM dim_riesgo
        WHERE pd_score >= pd_minimo AND (pd_score < pd_maximo OR pd_score = 1 AND pd_maximo = 1)
    ) AS id_riesgo,
    CASE WHEN dias_mora > 90 THEN 'DEFAULT' WHEN dias_mora > 60 THEN 'MORA_90' WHEN dias_mora > 30 THEN 'MORA_60'
        WHEN dias_mora > 0 THEN 'MORA_30' ELSE 'AL_DIA' END AS categoria_mora,
    default_flag IS NOT DISTINCT FROM 1 AS en_default,
    CASE WHEN en_default THEN 'DEFAULT' WHEN saldo_capital = 0 THEN 'PAGADO' WHEN dias_mora > 0 THEN 'VENCIDO'
        ELSE 'VIGENTE' END AS estado_prestamo,
    ead_score * monto_aprobado AS exposicion_en_default,
        exposicion_en_default * pd_score * lgd_score AS perdida_esperada
FROM loans
