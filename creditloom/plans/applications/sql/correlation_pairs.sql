-- Notably correlated pairs of the key variables.
WITH scored AS (
    SELECT *,
        CASE WHEN loan_status = 'Default' THEN 1 ELSE 0 END AS default_flag,
        CASE WHEN cb_person_default_on_file = 'Y' THEN 30 ELSE 0 END
            + coalesce(10 * list_position(['G', 'F', 'E', 'D', 'C', 'B', 'A'], loan_grade), 0)
            + least(coalesce(loan_int_rate, 0) / 23.22 * 40, 40) AS risk_score
    FROM applications
), cells AS (
    SELECT row_id, unnest([1, 2, 3, 4, 5, 6]) AS place,
        unnest(['default_flag', 'risk_score', 'loan_int_rate', 'debt_to_income_ratio', 'person_income', 'loan_amnt'])
            AS name,
        unnest([default_flag, risk_score, loan_int_rate, loan_percent_income, person_income, loan_amnt]) AS value
    FROM scored
)
SELECT a.name AS variable_a, b.name AS variable_b,
    nullif(corr(coalesce(a.value, 0), coalesce(b.value, 0)), 'nan') AS correlation
FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.place < b.place
GROUP BY 1, 2 HAVING abs(correlation) > 0.1
