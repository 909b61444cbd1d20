-- The scored loans as the dashboard tool reads them from the extract.
SELECT row_id,
    nullif(numero_prestamo, '') AS numero_prestamo,
    fecha_corte::VARCHAR AS fecha_corte,
    fecha_originacion::VARCHAR AS fecha_originacion,
    nullif(codigo_cliente, '') AS codigo_cliente,
    nullif(loan_intent, '') AS loan_intent,
    nullif(loan_grade, '') AS loan_grade,
    nullif(region, '') AS region,
    nullif(categoria_riesgo, '') AS categoria_riesgo,
    round_even(round(monto_aprobado * 1e4, 6), 0) / 1e4 AS monto_aprobado,
    round_even(round(saldo_capital * 1e4, 6), 0) / 1e4 AS saldo_capital,
    round_even(round(provision_constituida * 1e4, 6), 0) / 1e4 AS provision_constituida,
    dias_mora,
    round_even(round(pd_score * 1e4, 6), 0) / 1e4 AS pd_score,
    round_even(round(lgd_score * 1e4, 6), 0) / 1e4 AS lgd_score,
    round_even(round(ead_score * 1e4, 6), 0) / 1e4 AS ead_score,
    default_flag,
    round_even(round(loss_rate * 1e4, 6), 0) / 1e4 AS loss_rate,
    round_even(round(ead_ratio * 1e4, 6), 0) / 1e4 AS ead_ratio
FROM scored_loans
