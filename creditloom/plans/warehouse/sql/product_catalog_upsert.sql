-- The product dimension after the upsert. New ids follow purpose and grade.
WITH offers AS (
    SELECT upper(trim(loan_intent, ' ')) AS proposito_credito, loan_grade AS grado_credito,
        min(loan_amnt)::DOUBLE AS smallest, max(loan_amnt)::DOUBLE AS largest
    FROM applications
    WHERE loan_amnt > 0 AND loan_grade IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') AND proposito_credito <> ''
    GROUP BY ALL
)
SELECT id_producto, codigo_producto, if(smallest IS NULL, 'kept', 'updated') AS merge_action, proposito_credito,
    grado_credito, coalesce(smallest, monto_minimo) AS monto_minimo, coalesce(largest, monto_maximo) AS monto_maximo
FROM dim_producto_credito LEFT JOIN offers USING (proposito_credito, grado_credito)
UNION ALL
SELECT (SELECT coalesce(max(id_producto), 0) FROM dim_producto_credito)
        + row_number() OVER (ORDER BY proposito_credito, grado_credito),
    proposito_credito || '_' || grado_credito, 'inserted', proposito_credito, grado_credito, smallest, largest
FROM offers ANTI JOIN dim_producto_credito USING (proposito_credito, grado_credito)
