-- The calendar dimension with the loan facts on each day.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
)
SELECT id_fecha, fecha, year(fecha)::INT AS anio, month(fecha)::INT AS mes, quarter(fecha)::INT AS trimestre,
    strftime(fecha, '%U')::INT AS semana, dayofweek(fecha)::INT + 1 AS dia_semana, monthname(fecha) AS mes_nombre,
    'Q' || trimestre AS trimestre_nombre, day(fecha + 1) = 1 AS es_fin_mes, isodow(fecha) <= 5 AS es_dia_habil,
    if(quarter(fecha + 1) <> trimestre, 'TRIMESTRE', 'MENSUAL') AS periodo_regulatorio, count(id_prestamo) AS fact_rows
FROM calendar LEFT JOIN fact_prestamos USING (id_fecha)
GROUP BY id_fecha, fecha
