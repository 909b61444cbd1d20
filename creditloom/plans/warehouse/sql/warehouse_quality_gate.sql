-- Rule violations and the verdict for each cut of the loan fact.
WITH checked AS (
    SELECT id_fecha,
        probabilidad_default + perdida_dado_default + exposicion_en_default + perdida_esperada IS NULL AS incomplete,
        probabilidad_default < 0 OR probabilidad_default > 1 AS pd,
        perdida_dado_default < 0 OR perdida_dado_default > 1 AS lgd,
        monto_original <= 0 OR saldo_pendiente < 0 AS amount,
        abs(exposicion_en_default::DECIMAL(24,
            2) * probabilidad_default * perdida_dado_default - perdida_esperada) > 0.01
            AS mismatch,
        provision_constituida > perdida_esperada AS provision,
        codigo_cliente IS NULL OR id_producto NOT IN (SELECT id_producto FROM dim_producto_credito)
            OR id_riesgo NOT IN (SELECT id_riesgo FROM dim_riesgo) AS orphan,
        fecha_fin < fecha_inicio AS dates
    FROM fact_prestamos LEFT JOIN dim_cliente USING (id_cliente)
)
SELECT id_fecha, count(*) AS n_rows, count(*) FILTER (incomplete) AS incomplete_rows, count(*) FILTER (pd) AS bad_pd,
    count(*) FILTER (lgd) AS bad_lgd, count(*) FILTER (amount) AS bad_amount, count(*) FILTER (mismatch) AS el_mismatch,
    count(*) FILTER (provision) AS provision_over_el, count(*) FILTER (orphan) AS orphan_rows,
    count(*) FILTER (dates) AS bad_customer_dates,
    count(*) FILTER (pd OR lgd OR amount OR mismatch OR provision OR orphan OR dates) AS invalid_rows,
    100 * (n_rows - incomplete_rows) / n_rows AS completeness_pct, 100 * invalid_rows / n_rows AS invalid_pct,
    completeness_pct >= 95 AND invalid_pct <= 10 AS passed
FROM checked GROUP BY id_fecha
