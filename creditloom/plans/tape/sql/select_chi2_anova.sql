-- Chi-squared and ANOVA F of each origination number against default.
WITH numbers AS (
    SELECT column_name, row_number() OVER ()::INT AS place FROM (DESCRIBE loan_tape) WHERE column_type = 'DOUBLE'
), cells AS (
    SELECT coalesce(loan_status IN ('Charged Off', 'Default'), false) AS defaulted,
        column_name, place, coalesce(text::DOUBLE, 0) AS value
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM loan_tape)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
        JOIN numbers USING (column_name)
        JOIN loan_tape USING (row_id)
    WHERE place <= 40
), shifted AS (
    SELECT *, value - min(value) OVER (PARTITION BY column_name) + 1 AS x FROM cells
), classes AS (
    SELECT column_name, place, count(*) AS n, fsum(x) AS observed, n * var_pop(x) AS scatter,
        n * sum(observed) OVER by_column / sum(n) OVER by_column AS expected
    FROM shifted GROUP BY column_name, place, defaulted
    WINDOW by_column AS (PARTITION BY column_name)
), scores AS (
    SELECT column_name, place, if(count(*) = 2, sum((observed - expected) ** 2 / expected), NULL) AS chi2,
        if(count(*) = 2 AND sum(scatter) > 0, sum((observed - expected) ** 2 / n) / (sum(scatter) / (sum(n) - 2)),
            NULL) AS f_value
    FROM classes GROUP BY column_name, place
)
SELECT column_name AS feature,
    chi2, row_number() OVER (ORDER BY chi2::FLOAT DESC NULLS LAST, place)::INT AS chi2_ranking,
    chi2_ranking <= 15 AS chi2_selected,
    f_value, row_number() OVER (ORDER BY f_value::FLOAT DESC NULLS LAST, place)::INT AS f_ranking,
    f_ranking <= 15 AS f_selected
FROM scores
