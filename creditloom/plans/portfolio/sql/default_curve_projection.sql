-- Each cohort's chances of default and payoff over sixty months, by repeated matrix products.
WITH RECURSIVE calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), panel AS (
    SELECT numero_prestamo, last_day(fecha) AS month, estado_prestamo AS state,
        id_fecha_originacion // 10000 || '-Q' || (id_fecha_originacion // 100 % 100 + 2) // 3 AS cohorte
    FROM fact_prestamos JOIN calendar USING (id_fecha)
    WHERE state IN ('VIGENTE', 'VENCIDO', 'DEFAULT', 'PAGADO')
        AND id_fecha_originacion IN (SELECT id_fecha FROM calendar)
    QUALIFY row_number() OVER (
        PARTITION BY numero_prestamo, id_fecha // 100 ORDER BY id_fecha DESC, fecha_proceso DESC, id_prestamo DESC
    ) = 1
), moves AS (
    SELECT a.cohorte, a.state, b.state AS next_state, count(*) / sum(count(*))
        OVER (PARTITION BY a.cohorte, a.state) AS p
    FROM panel AS a JOIN panel AS b ON a.numero_prestamo = b.numero_prestamo AND b.month = last_day(a.month + 1)
    GROUP BY a.cohorte, a.state, b.state
), chain AS (
    SELECT cohorte, start_state, 0 AS months_ahead, start_state AS state, 1::DOUBLE AS chance
    FROM (SELECT DISTINCT cohorte, unnest(['VIGENTE', 'VENCIDO']) AS start_state FROM moves)
    UNION ALL
    SELECT cohorte, start_state, months_ahead + 1, coalesce(next_state, state), sum(chance * coalesce(p, 1))
    FROM chain LEFT JOIN (SELECT * FROM moves WHERE state IN ('VIGENTE', 'VENCIDO')) USING (cohorte, state)
    WHERE months_ahead < 60
    GROUP BY 1, 2, 3, 4
)
SELECT cohorte, start_state, months_ahead, sum(if(state = 'DEFAULT', chance, 0)) AS default_probability,
    sum(if(state = 'PAGADO', chance, 0)) AS paid_probability
FROM chain WHERE months_ahead > 0 GROUP BY ALL
