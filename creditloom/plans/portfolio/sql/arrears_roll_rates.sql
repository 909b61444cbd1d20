-- Where the loans of each arrears band stand a month later.
WITH calendar AS (
    SELECT day::DATE AS fecha, strftime(day, '%Y%m%d')::INT AS id_fecha
    FROM generate_series(DATE '2023-01-01', DATE '2027-12-31', INTERVAL 1 DAY) AS days (day)
), panel AS (
    SELECT numero_prestamo, last_day(fecha) AS month, saldo_pendiente,
        CASE WHEN estado_prestamo IN ('PAGADO', 'CASTIGADO') THEN estado_prestamo WHEN dias_mora > 90 THEN 'DEFAULT'
            WHEN dias_mora > 60 THEN 'MORA_90' WHEN dias_mora > 30 THEN 'MORA_60' WHEN dias_mora > 0 THEN 'MORA_30'
            ELSE 'AL_DIA' END AS band
    FROM fact_prestamos JOIN calendar USING (id_fecha)
    WHERE estado_prestamo IN ('VIGENTE', 'VENCIDO', 'DEFAULT', 'PAGADO', 'CASTIGADO')
    QUALIFY row_number() OVER (
        PARTITION BY numero_prestamo, id_fecha // 100 ORDER BY id_fecha DESC, fecha_proceso DESC, id_prestamo DESC
    ) = 1
)
SELECT strftime(a.month, '%Y-%m') AS cut_month, a.band AS from_band, coalesce(b.band, 'NOT_REPORTED') AS to_band,
    count(*) AS loans, sum(a.saldo_pendiente)::DOUBLE AS balance, 100 * loans / sum(loans) OVER origin AS loans_pct,
    100 * balance / nullif(sum(balance) OVER origin, 0) AS balance_pct
FROM panel AS a LEFT JOIN panel AS b ON a.numero_prestamo = b.numero_prestamo AND b.month = last_day(a.month + 1)
WHERE a.band NOT IN ('PAGADO', 'CASTIGADO')
    AND a.month < (SELECT max(month) FROM panel WHERE band NOT IN ('PAGADO', 'CASTIGADO'))
GROUP BY a.month, a.band, b.band
WINDOW origin AS (PARTITION BY a.month, a.band)
