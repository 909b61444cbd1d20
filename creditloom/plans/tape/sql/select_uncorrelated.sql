-- Each numeric column's correlation with the columns before it.
WITH numbers AS (
    SELECT column_name, row_number() OVER ()::INT AS place FROM (DESCRIBE loan_tape) WHERE column_type = 'DOUBLE'
), cells AS (
    SELECT row_id, column_name, place, text::DOUBLE AS value
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM loan_tape)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
        JOIN numbers USING (column_name)
), pairs AS (
    SELECT b.column_name, a.column_name AS earlier, a.place AS earlier_place,
        abs(nullif(corr(a.value, b.value), 'nan')) AS r
    FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.place < b.place
    GROUP BY ALL
)
SELECT column_name AS feature, place AS column_no, max(r) AS max_abs_correlation,
    count(*) FILTER (r > 0.95)::INT AS n_correlated,
        arg_min(earlier, earlier_place) FILTER (r > 0.95) AS first_correlated,
    n_correlated = 0 AS selected
FROM numbers LEFT JOIN pairs USING (column_name)
GROUP BY column_name, place
