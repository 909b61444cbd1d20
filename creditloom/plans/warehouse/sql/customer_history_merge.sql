-- The versioned customer dimension after the updates. New ids follow customer code and start date.
WITH heads AS (
    SELECT * FROM dim_cliente
    QUALIFY row_number() OVER (PARTITION BY codigo_cliente ORDER BY fecha_inicio DESC, id_cliente DESC) = 1
), timeline AS (
    SELECT id_cliente, codigo_cliente, coalesce(version, 1) AS head_version, bracket_ingreso, segmento_cliente,
        score_crediticio, fecha_inicio
    FROM heads
    UNION ALL
    SELECT NULL, codigo_cliente, 0,
        CASE WHEN sent.ingreso_anual <= 50000 THEN 'Low' WHEN sent.ingreso_anual <= 100000 THEN 'Medium'
            WHEN sent.ingreso_anual > 100000 THEN 'High' END,
        sent.segmento_cliente, sent.score_crediticio, fecha_cambio
    FROM customer_updates AS sent LEFT JOIN heads USING (codigo_cliente)
    WHERE codigo_cliente IS NOT NULL AND fecha_cambio > coalesce(fecha_inicio, DATE '-infinity')
    QUALIFY row_number() OVER (PARTITION BY codigo_cliente, fecha_cambio ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM timeline
    QUALIFY lag((bracket_ingreso, segmento_cliente, score_crediticio))
        OVER (PARTITION BY codigo_cliente ORDER BY fecha_inicio)
        IS DISTINCT FROM (bracket_ingreso, segmento_cliente, score_crediticio)
), chained AS (
    SELECT *, lead(fecha_inicio) OVER in_order - 1 AS ends,
        first_value(head_version) OVER in_order + count(*) FILTER (id_cliente IS NULL) OVER in_order AS number
    FROM changes WINDOW in_order AS (PARTITION BY codigo_cliente ORDER BY fecha_inicio)
)
SELECT id_cliente, kept.codigo_cliente, version, kept.bracket_ingreso, kept.segmento_cliente,
    kept.score_crediticio::DOUBLE AS score_crediticio, kept.fecha_inicio, coalesce(ends, fecha_fin) AS fecha_fin,
    if(ends IS NULL, es_actual, false) AS es_actual, false AS is_new
FROM dim_cliente AS kept LEFT JOIN chained USING (id_cliente)
UNION ALL
SELECT (SELECT coalesce(max(id_cliente), 0) FROM dim_cliente) + row_number()
    OVER (ORDER BY codigo_cliente, fecha_inicio),
    codigo_cliente, number::INT, bracket_ingreso, segmento_cliente, score_crediticio, fecha_inicio,
    coalesce(ends, DATE '9999-12-31'), ends IS NULL, true
FROM chained WHERE id_cliente IS NULL
