-- Type, missing values, distinct values and range of every tape column.
WITH layout AS (
    SELECT column_name, column_type FROM (DESCRIBE loan_tape)
), cells AS (
    SELECT column_name, column_type, text, if(column_type = 'DOUBLE', text, NULL)::DOUBLE AS number
    FROM (SELECT COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM loan_tape)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
        JOIN layout USING (column_name)
)
SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS data_type,
    count(*) FILTER (text IS NULL OR text IN ('', 'NULL')) AS n_missing, 100 * n_missing / count(*) AS missing_pct,
    missing_pct > 50 AS critical, row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS missing_ranking,
    count(DISTINCT number) + count(DISTINCT text) FILTER (number IS NULL AND text NOT IN ('', 'NULL')) AS n_distinct,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM cells GROUP BY column_name, column_type
