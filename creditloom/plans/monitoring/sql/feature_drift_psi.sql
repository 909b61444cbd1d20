-- Population stability of each origination number between 2023 and the time since.
WITH numbers AS (
    SELECT column_name, row_number() OVER ()::INT AS place FROM (DESCRIBE loan_tape) WHERE column_type = 'DOUBLE'
), cells AS (
    SELECT year(issue_d) = 2023 AS in_base, year(issue_d) > 2023 AS in_current,
        column_name, place, text::DOUBLE AS value
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM loan_tape)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
        JOIN numbers USING (column_name)
        JOIN loan_tape USING (row_id)
    WHERE place <= 40
), sorted AS (
    SELECT column_name, list(value ORDER BY value) AS ascending, count(*) - 1 AS last FROM cells
    WHERE in_base AND value IS NOT NULL GROUP BY ALL
), edges AS (
    SELECT column_name, list_sort(list(DISTINCT below + last * tenth % 10 / 10 * (above - below))) AS edges
    FROM (
        SELECT *, ascending[last * tenth // 10 + 1] AS below, ascending[(last * tenth + 9) // 10 + 1] AS above
        FROM (SELECT *, unnest(generate_series(1, 9)) AS tenth FROM sorted)
    )
    GROUP BY ALL
), bins AS (
    SELECT column_name, if(value IS NULL, -1, len(list_filter(edges, lambda edge: edge < value))) AS bin,
        count(*) FILTER (in_base) AS base, count(*) FILTER (in_current) AS since,
        greatest(base / sum(base) OVER by_column, 1e-6) AS e, greatest(since / sum(since) OVER by_column, 1e-6) AS a
    FROM cells LEFT JOIN edges USING (column_name) GROUP BY 1, 2
    WINDOW by_column AS (PARTITION BY column_name)
)
SELECT column_name AS feature, sum(base)::BIGINT AS n_base, sum(since)::BIGINT AS n_current,
    if(n_base > 0 AND n_current > 0, sum((a - e) * ln(a / e)), NULL) AS psi, coalesce(psi > 0.1, false) AS drift
FROM bins GROUP BY column_name
