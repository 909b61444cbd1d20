-- Each loan's reported amounts paid against the ledger.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), reported AS (
    SELECT numero_prestamo, id_fecha, coalesce(total_capital_pagado, 0)::DOUBLE AS reported_capital,
        coalesce(total_intereses_pagados, 0)::DOUBLE AS reported_interest
    FROM fact_prestamos JOIN calendar USING (id_fecha)
    QUALIFY row_number() OVER (PARTITION BY numero_prestamo ORDER BY id_fecha DESC, fecha_proceso DESC,
        id_prestamo DESC) = 1
), paired AS (
    SELECT *, id_fecha IS NULL OR id_fecha_pago <= id_fecha AS counts
    FROM reported FULL JOIN (SELECT DISTINCT * FROM payment_feed WHERE estado_pago = 'APLICADO') USING (numero_prestamo)
)
SELECT numero_prestamo, id_fecha, reported_capital, reported_interest, count(*) FILTER (counts) AS n_payments,
    coalesce(sum(monto_capital) FILTER (counts), 0)::DOUBLE AS ledger_capital,
    coalesce(sum(monto_interes) FILTER (counts), 0)::DOUBLE AS ledger_interest,
    CASE WHEN id_fecha IS NULL THEN 'no_loan'
        WHEN abs(reported_capital - ledger_capital) + abs(reported_interest - ledger_interest) < 0.005 THEN 'matched'
        ELSE 'different' END AS status
FROM paired GROUP BY 1, 2, 3, 4
