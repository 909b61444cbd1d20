-- Each loan's monthly provision and adjustment.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), months AS (
    SELECT *, coalesce(provision_constituida, 0) AS booked FROM fact_prestamos JOIN calendar USING (id_fecha)
    QUALIFY row_number() OVER (
        PARTITION BY numero_prestamo, id_fecha // 100 ORDER BY id_fecha DESC, fecha_proceso DESC, id_prestamo DESC
    ) = 1
), rolled AS (
    SELECT *, lag(booked, 1, 0) OVER (PARTITION BY numero_prestamo ORDER BY id_fecha) AS previous FROM months
)
SELECT numero_prestamo, id_fecha, previous::DOUBLE AS provision_anterior,
    coalesce(provision_requerida, 0)::DOUBLE AS provision_calculada, booked::DOUBLE AS provision_constituida,
    (booked - previous)::DOUBLE AS ajuste_provision
FROM rolled
