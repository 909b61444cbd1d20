-- Cash, outcome and loss rate of each defaulted loan's 24-month workout.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), panel AS (
    SELECT *, en_default OR dias_mora > 90 OR estado_prestamo IN ('DEFAULT', 'CASTIGADO') AS defaulted
    FROM fact_prestamos JOIN calendar USING (id_fecha)
    WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT', 'PAGADO', 'CASTIGADO')
    QUALIFY row_number() OVER (
        PARTITION BY numero_prestamo, id_fecha // 100 ORDER BY id_fecha DESC, fecha_proceso DESC, id_prestamo DESC
    ) = 1
), defaults AS (
    SELECT numero_prestamo, min(fecha) AS default_date, last_day(min(fecha) + INTERVAL 24 MONTH) AS workout_end,
        min_by(saldo_pendiente, fecha)::DOUBLE AS ead
    FROM panel WHERE defaulted GROUP BY numero_prestamo
), outcomes AS (
    SELECT numero_prestamo, max_by(
        CASE WHEN estado_prestamo IN ('PAGADO', 'CASTIGADO') THEN estado_prestamo WHEN defaulted THEN 'DEFAULT'
            ELSE 'CURED' END, fecha
    ) AS outcome
    FROM panel JOIN defaults USING (numero_prestamo) WHERE fecha <= workout_end GROUP BY numero_prestamo
), cash AS (
    SELECT numero_prestamo, count(*) AS payments, sum(monto_total_pago) AS paid, sum(monto_capital) AS principal
    FROM (SELECT DISTINCT * FROM payment_feed) JOIN calendar ON id_fecha = id_fecha_pago
        JOIN defaults USING (numero_prestamo)
    WHERE estado_pago = 'APLICADO' AND fecha > default_date AND fecha <= workout_end AND fecha <= DATE '2025-12-31'
    GROUP BY numero_prestamo
)
SELECT defaults.*, coalesce(payments, 0) AS n_payments, coalesce(paid, 0)::DOUBLE AS collected,
    coalesce(principal, 0)::DOUBLE AS principal_recovered, outcome,
    CASE WHEN ead > 0 THEN if(outcome = 'CURED', 0, least(greatest(1 - principal_recovered / ead, 0), 1)) END
        AS loss_rate,
    outcome IN ('PAGADO', 'CASTIGADO') OR year(workout_end) < 2026 AS is_final
FROM defaults JOIN outcomes USING (numero_prestamo) LEFT JOIN cash USING (numero_prestamo)
