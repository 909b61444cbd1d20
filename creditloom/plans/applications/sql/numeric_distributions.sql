-- Exact statistics and positional quartiles of the key numbers.
WITH scored AS (
    SELECT *,
        loan_percent_income AS debt_to_income_ratio,
        CASE WHEN cb_person_default_on_file = 'Y' THEN 30 ELSE 0 END
            + coalesce(10 * list_position(['G', 'F', 'E', 'D', 'C', 'B', 'A'], loan_grade), 0)
            + least(coalesce(loan_int_rate, 0) / 23.22 * 40, 40) AS risk_score
    FROM applications
)
SELECT variable, count(value) AS n, avg(value) AS mean_value, median(value) AS median_value,
    if(n = 1, 0, stddev_samp(value)) AS std_value, min(value) AS min_value, max(value) AS max_value,
    if(n <= 4, min(value), list(value ORDER BY value NULLS LAST)[n // 4 + 1]) AS q25,
    if(n <= 4, max(value), list(value ORDER BY value NULLS LAST)[3 * n // 4 + 1]) AS q75
FROM scored UNPIVOT INCLUDE NULLS (
    value FOR variable IN (person_age, person_income, loan_amnt, loan_int_rate, debt_to_income_ratio, risk_score)
)
GROUP BY variable
