-- Each origination quarter by observation month.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), aged AS (
    SELECT fact_prestamos.*, cut.fecha, start.fecha AS originated,
        date_diff('month', originated, cut.fecha) + if(
            cut.fecha >= originated, -(day(cut.fecha) < day(originated))::INT, (day(cut.fecha) > day(originated))::INT
        ) AS age
    FROM fact_prestamos JOIN calendar AS cut USING (id_fecha) JOIN calendar AS start
        ON start.id_fecha = id_fecha_originacion
    WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT', 'PAGADO')
)
SELECT year(originated)::INT AS anio_originacion, quarter(originated)::INT AS trimestre_originacion,
    year(originated) || '-Q' || quarter(originated) AS cohorte,
    year(fecha)::INT AS anio_observacion, month(fecha)::INT AS mes_observacion,
    max(age)::INT AS meses_vintage,
    count(DISTINCT numero_prestamo) AS prestamos_cohorte,
    sum(monto_original)::DOUBLE AS monto_originado_cohorte,
    sum(saldo_pendiente)::DOUBLE AS saldo_actual_cohorte,
    count(*) FILTER (en_default) AS defaults_acumulados,
    round((100 * count(*) FILTER (en_default) / count(*))::DECIMAL(30, 11), 2)::DOUBLE AS tasa_default_acumulada_pct,
    sum(total_intereses_pagados)::DOUBLE AS intereses_cobrados_acumulados,
    sum(perdida_esperada)::DOUBLE AS perdida_esperada_acumulada,
    round((100 * sum(saldo_pendiente) / nullif(sum(monto_original), 0))::DECIMAL(30, 11), 2)::DOUBLE
        AS factor_utilizacion_pct,
    round((100 * sum(total_capital_pagado) / nullif(sum(monto_original), 0))::DECIMAL(30, 11), 2)::DOUBLE
        AS amortizacion_pct
FROM aged WHERE age >= 0
GROUP BY ALL
