-- Each tape row's values beyond the quartile fences.
WITH numbers AS (
    SELECT column_name, row_number() OVER ()::INT AS place FROM (DESCRIBE loan_tape) WHERE column_type = 'DOUBLE'
), cells AS (
    SELECT row_id, column_name, place, text::DOUBLE AS value
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM loan_tape)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
        JOIN numbers USING (column_name)
), quartiles AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM cells GROUP BY 1
), judged AS (
    SELECT *, greatest(q1 - value, value - q3) - 1.5 * (q3 - q1) > 1e-9 AS is_extreme
    FROM cells JOIN quartiles USING (column_name)
)
SELECT row_id, count(*) FILTER (is_extreme)::INT AS n_extreme,
    coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (is_extreme), '') AS extreme_columns,
    n_extreme > 0 AS is_outlier
FROM judged GROUP BY row_id
