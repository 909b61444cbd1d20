-- What becomes, within a year, of the loans of each internal grade in December.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), panel AS (
    SELECT numero_prestamo, year(fecha)::INT AS year, month(fecha) AS month, estado_prestamo AS state,
        if(state IN ('VIGENTE', 'VENCIDO'), coalesce(grado_interno, 'Desconocido'), state) AS grade
    FROM fact_prestamos JOIN calendar USING (id_fecha) LEFT JOIN dim_riesgo USING (id_riesgo)
    WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT', 'PAGADO', 'CASTIGADO')
    QUALIFY row_number() OVER (
        PARTITION BY numero_prestamo, id_fecha // 100 ORDER BY id_fecha DESC, fecha_proceso DESC, id_prestamo DESC
    ) = 1
), opening AS (
    SELECT * FROM panel WHERE month = 12 AND state NOT IN ('PAGADO', 'CASTIGADO')
), moves AS (
    SELECT a.year + 1 AS year, a.grade AS from_grade,
        CASE
            WHEN a.grade <> 'DEFAULT' AND bool_or(b.state IN ('DEFAULT', 'CASTIGADO')) THEN 'DEFAULT'
            WHEN max(b.month) = 12 OR max_by(b.state, b.month) IN ('PAGADO', 'CASTIGADO') THEN max_by(b.grade, b.month)
            ELSE 'NOT_REPORTED'
        END AS to_grade
    FROM opening AS a LEFT JOIN panel AS b ON a.numero_prestamo = b.numero_prestamo AND b.year = a.year + 1
    WHERE a.year + 1 IN (SELECT year FROM opening)
    GROUP BY a.numero_prestamo, a.year, a.grade
)
SELECT year, from_grade, to_grade, count(*) AS loans,
    100 * loans / sum(loans) OVER (PARTITION BY year, from_grade) AS loans_pct
FROM moves GROUP BY year, from_grade, to_grade
