-- Numeric variables ranked by their correlation with default.
WITH scored AS (
    SELECT *,
        CASE WHEN loan_status = 'Default' THEN 1 ELSE 0 END AS default_flag,
        coalesce(list_position(['A', 'B', 'C', 'D', 'E', 'F', 'G'], loan_grade), 4) / 10 AS lgd_estimate,
        loan_percent_income AS debt_to_income_ratio,
        loan_amnt AS ead_amount,
        loan_amnt / nullif(person_income, 0) AS loan_to_income_ratio,
        CASE WHEN cb_person_default_on_file = 'Y' THEN 30 ELSE 0 END
            + coalesce(10 * list_position(['G', 'F', 'E', 'D', 'C', 'B', 'A'], loan_grade), 0)
            + least(coalesce(loan_int_rate, 0) / 23.22 * 40, 40) AS risk_score
    FROM applications
)
SELECT feature, coalesce(nullif(corr(coalesce(value, 0), default_flag), 'nan'), 0) AS correlation,
    100 * abs(correlation) AS importance,
    row_number() OVER (ORDER BY round(importance, 6) DESC, feature)::INT AS ranking,
    nullif(corr(value, default_flag), 'nan') AS correlation_complete
FROM scored UNPIVOT INCLUDE NULLS (value FOR feature IN (
    person_age, person_income, person_emp_length, loan_amnt, loan_int_rate, cb_person_cred_hist_length,
    debt_to_income_ratio, ead_amount, loan_to_income_ratio, lgd_estimate, risk_score
))
GROUP BY feature
