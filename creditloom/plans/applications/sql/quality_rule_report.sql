-- Violations of the standard completeness, range and domain rules.
WITH tests (rule_type, column_name, is_violation) AS (
    SELECT 'completeness', name, is_null
    FROM (SELECT COLUMNS(*) IS NULL FROM applications) UNPIVOT (is_null FOR name IN (
        person_age, person_income, person_home_ownership, person_emp_length, loan_intent, loan_grade, loan_amnt,
        loan_int_rate, loan_status, loan_percent_income, cb_person_default_on_file, cb_person_cred_hist_length
    ))
    UNION ALL SELECT 'range', 'person_age', person_age NOT BETWEEN 18 AND 90 FROM applications
    UNION ALL SELECT 'range', 'loan_int_rate', loan_int_rate NOT BETWEEN 0 AND 60 FROM applications
    UNION ALL SELECT 'range', 'loan_percent_income', loan_percent_income NOT BETWEEN 0 AND 100 FROM applications
    UNION ALL SELECT 'domain', 'loan_grade', loan_grade IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') IS NOT TRUE
        FROM applications
    UNION ALL SELECT 'domain', 'cb_person_default_on_file', cb_person_default_on_file IN ('Y', 'N') IS NOT TRUE
        FROM applications
    UNION ALL SELECT 'domain', 'person_home_ownership',
        person_home_ownership IN ('RENT', 'OWN', 'MORTGAGE', 'OTHER') IS NOT TRUE FROM applications
    UNION ALL SELECT 'domain', 'loan_intent',
        loan_intent IN ('PERSONAL', 'EDUCATION', 'MEDICAL', 'VENTURE', 'HOMEIMPROVEMENT', 'DEBTCONSOLIDATION')
            IS NOT TRUE
        FROM applications
), results AS (
    SELECT rule_type, column_name, count(*) AS n_rows, count(*) FILTER (is_violation) AS violations,
        100 * (n_rows - violations) / n_rows AS ok_pct,
        if(rule_type = 'completeness', ok_pct >= 95, violations = 0) AS passed
    FROM tests GROUP BY 1, 2
)
SELECT *, bool_and(passed) OVER () AS all_passed FROM results
