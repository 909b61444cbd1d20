-- Daily totals of the distinct payments by channel and state.
SELECT id_fecha_pago, coalesce(canal_pago, 'Desconocido') AS canal_pago, estado_pago, count(*) AS n_payments,
    count(*) FILTER (dias_retraso > 0) AS n_late,
    coalesce(sum(monto_total_pago), 0)::DOUBLE AS monto_total_pago,
    coalesce(sum(monto_capital), 0)::DOUBLE AS monto_capital,
    coalesce(sum(monto_interes), 0)::DOUBLE AS monto_interes,
    coalesce(sum(monto_mora), 0)::DOUBLE AS monto_mora
FROM (SELECT DISTINCT * FROM payment_feed)
GROUP BY 1, 2, 3
