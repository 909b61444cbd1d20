-- Month-end risk by the segment that each customer was in on that date.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), book AS (
    SELECT * FROM fact_prestamos JOIN calendar USING (id_fecha)
    WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT') AND fecha = last_day(fecha)
), resolved AS (
    SELECT book.*, booked.codigo_cliente, valid.segmento_cliente, valid.bracket_ingreso,
        valid.segmento_cliente <> booked.segmento_cliente OR valid.bracket_ingreso <> booked.bracket_ingreso AS migrated
    FROM book LEFT JOIN dim_cliente AS booked USING (id_cliente)
        LEFT JOIN dim_cliente AS valid ON valid.codigo_cliente = booked.codigo_cliente
            AND fecha >= valid.fecha_inicio AND fecha <= coalesce(valid.fecha_fin, DATE 'infinity')
    QUALIFY row_number() OVER (PARTITION BY id_prestamo ORDER BY valid.id_cliente DESC) = 1
)
SELECT id_fecha, coalesce(segmento_cliente, 'Desconocido') AS segmento_cliente,
    coalesce(bracket_ingreso, 'Desconocido') AS bracket_ingreso, count(*) AS n_rows,
    count(DISTINCT codigo_cliente) AS total_clientes, sum(saldo_pendiente)::DOUBLE AS saldo_pendiente,
    coalesce(sum(perdida_esperada), 0)::DOUBLE AS perdida_esperada,
    100 * count(*) FILTER (en_default) / count(*) AS tasa_default_pct, count(*) FILTER (migrated) AS migrated_rows
FROM resolved GROUP BY 1, 2, 3
