-- Delinquency, regional concentration and provision coverage per cut date, with halves to even.
WITH metrics (fecha_corte, metrica, grupo, pct) AS (
    SELECT fecha_corte, 'indice_morosidad', categoria_riesgo, 100 * count(*) FILTER (dias_mora > 30) / count(*)
    FROM scored_loans GROUP BY 1, 3
    UNION ALL SELECT fecha_corte, 'concentracion_regional', region,
        100 * coalesce(sum(monto_aprobado), 0) / nullif(sum(sum(monto_aprobado)) OVER (PARTITION BY fecha_corte), 0)
    FROM scored_loans GROUP BY 1, 3
    UNION ALL SELECT fecha_corte, 'cobertura_provisiones', 'TOTAL',
        100 * coalesce(sum(provision_constituida), 0) / nullif(sum(saldo_capital) FILTER (dias_mora > 30), 0)
    FROM scored_loans GROUP BY 1
)
SELECT fecha_corte, metrica, grupo, round_even(round(pct * 100, 7), 0) / 100 AS valor
FROM metrics WHERE fecha_corte IS NOT NULL AND grupo IS NOT NULL
