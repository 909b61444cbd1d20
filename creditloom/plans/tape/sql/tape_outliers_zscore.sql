-- Each tape row's distances from the column means.
WITH numbers AS (
    SELECT column_name, row_number() OVER ()::INT AS place FROM (DESCRIBE loan_tape) WHERE column_type = 'DOUBLE'
), cells AS (
    SELECT row_id, column_name, place, text::DOUBLE AS value
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM loan_tape)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
        JOIN numbers USING (column_name)
), distances AS (
    SELECT row_id, abs(value - avg(value) OVER by_column) / nullif(stddev_samp(value) OVER by_column, 0) AS z
    FROM cells WINDOW by_column AS (PARTITION BY column_name)
)
SELECT row_id, count(*) FILTER (z > 1.5)::INT AS n_extreme, max(z) AS max_z, n_extreme > 0 AS is_outlier
FROM distances GROUP BY row_id
