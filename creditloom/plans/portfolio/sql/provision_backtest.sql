-- Each month's provisions against the write-offs of the next 24 months.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days (day)
), panel AS (
    SELECT * FROM fact_prestamos JOIN calendar USING (id_fecha)
    QUALIFY row_number() OVER (
        PARTITION BY numero_prestamo, id_fecha // 100 ORDER BY id_fecha DESC, fecha_proceso DESC, id_prestamo DESC
    ) = 1
), positions AS (
    SELECT strftime(fecha, '%Y-%m') AS cut_month, coalesce(categoria_regulatoria, 'UNRATED') AS category,
        coalesce(provision_constituida, 0) AS provision,
        (
            SELECT greatest(later.saldo_pendiente, 0) FROM panel AS later
            WHERE later.numero_prestamo = panel.numero_prestamo AND later.estado_prestamo = 'CASTIGADO'
                AND date_diff('month', panel.fecha, later.fecha) BETWEEN 1 AND 24
            ORDER BY later.fecha LIMIT 1
        ) AS loss
    FROM panel LEFT JOIN dim_riesgo USING (id_riesgo)
    WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT')
)
SELECT cut_month, category AS categoria_regulatoria, count(*) AS n_loans, count(loss) AS n_written_off,
    sum(provision)::DOUBLE AS provisions, coalesce(sum(loss), 0)::DOUBLE AS realised_loss,
    sum(greatest(coalesce(loss, 0) - provision, 0))::DOUBLE AS shortfall,
    provisions / nullif(realised_loss, 0) AS coverage, cut_month <= '2023-12' AS window_complete
FROM positions GROUP BY cut_month, category
