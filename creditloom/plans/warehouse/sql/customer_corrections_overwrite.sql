-- Each customer version with the customer's latest housing and complete address.
WITH latest AS (
    SELECT codigo_cliente,
        first(tipo_vivienda ORDER BY fecha_cambio DESC NULLS LAST, update_id DESC)
            FILTER (tipo_vivienda IS NOT NULL) AS housing,
        first([region, estado, ciudad] ORDER BY fecha_cambio DESC NULLS LAST, update_id DESC)
            FILTER (region || estado || ciudad IS NOT NULL) AS address
    FROM customer_updates GROUP BY codigo_cliente
), compared AS (
    SELECT *, [tipo_vivienda, region, estado, ciudad] AS earlier,
        [coalesce(housing, tipo_vivienda)] || coalesce(address, [region, estado, ciudad]) AS later
    FROM dim_cliente LEFT JOIN latest USING (codigo_cliente)
)
SELECT id_cliente, codigo_cliente, later[1] AS tipo_vivienda, later[2] AS region, later[3] AS estado,
    later[4] AS ciudad,
    earlier IS DISTINCT FROM later AS changed
FROM compared
