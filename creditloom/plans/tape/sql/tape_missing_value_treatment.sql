-- What each text or numeric tape column lacks and is filled with.
WITH layout AS (
    SELECT column_name, column_type FROM (DESCRIBE loan_tape)
), cells AS (
    SELECT column_name, column_type, text, if(column_type = 'DOUBLE', text, NULL)::DOUBLE AS number
    FROM (SELECT COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM loan_tape)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
        JOIN layout USING (column_name)
), modes AS (
    SELECT column_name, text AS most_frequent FROM cells WHERE column_type = 'VARCHAR' AND text IS NOT NULL
    GROUP BY column_name, text
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text) = 1
)
SELECT column_name, count(*) - count(text) AS n_null,
    CASE WHEN 2 * n_null > count(*) THEN 'dropped' WHEN n_null > 0 THEN 'filled' ELSE 'complete' END AS treatment,
    if(treatment = 'dropped', NULL, median(number)) AS median_fill,
    if(treatment = 'dropped', NULL, avg(number)) AS mean_fill,
    if(treatment = 'dropped', NULL, most_frequent) AS mode_fill,
    if(treatment = 'dropped', NULL, 0::BIGINT) AS nulls_after
FROM cells LEFT JOIN modes USING (column_name)
WHERE column_type <> 'DATE'
GROUP BY column_name, most_frequent
