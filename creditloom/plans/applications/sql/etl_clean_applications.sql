-- Applications with risk targets, filled core columns and outlier marks.
WITH scored AS (
    SELECT *,
        CASE WHEN loan_status = 'Default' THEN 1 ELSE 0 END AS default_flag,
        coalesce(list_position(['A', 'B', 'C', 'D', 'E', 'F', 'G'], loan_grade), 4) / 10 AS lgd_estimate,
        CASE WHEN cb_person_default_on_file = 'Y' THEN 30 ELSE 0 END
            + coalesce(10 * list_position(['G', 'F', 'E', 'D', 'C', 'B', 'A'], loan_grade), 0)
            + least(coalesce(loan_int_rate, 0) / 23.22 * 40, 40) AS risk_score
    FROM applications
), filled AS (
    SELECT row_id,
        coalesce(person_age, median(person_age) OVER ()) AS person_age,
        coalesce(person_income, median(person_income) OVER ()) AS person_income,
        coalesce(person_home_ownership, (
            SELECT person_home_ownership FROM applications WHERE person_home_ownership IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ), 'Desconocido') AS person_home_ownership,
        coalesce(person_emp_length, median(person_emp_length) OVER ()) AS person_emp_length,
        coalesce(loan_intent, (
            SELECT loan_intent FROM applications WHERE loan_intent IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ), 'Desconocido') AS loan_intent,
        coalesce(loan_grade, (
            SELECT loan_grade FROM applications WHERE loan_grade IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ), 'Desconocido') AS loan_grade,
        coalesce(loan_amnt, median(loan_amnt) OVER ()) AS loan_amnt,
        coalesce(loan_int_rate, median(loan_int_rate) OVER ()) AS loan_int_rate,
        coalesce(loan_status, (
            SELECT loan_status FROM applications WHERE loan_status IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ), 'Desconocido') AS loan_status,
        coalesce(loan_percent_income, median(loan_percent_income) OVER ()) AS loan_percent_income,
        coalesce(cb_person_default_on_file, (
            SELECT cb_person_default_on_file FROM applications WHERE cb_person_default_on_file IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ), 'Desconocido') AS cb_person_default_on_file,
        coalesce(cb_person_cred_hist_length, median(cb_person_cred_hist_length) OVER ()) AS cb_person_cred_hist_length,
        default_flag, lgd_estimate, risk_score,
        list_bool_or(list_transform([
            person_age::VARCHAR, person_income::VARCHAR, person_home_ownership, person_emp_length::VARCHAR,
            loan_intent, loan_grade, loan_amnt::VARCHAR, loan_int_rate::VARCHAR, loan_status,
            loan_percent_income::VARCHAR, cb_person_default_on_file, cb_person_cred_hist_length::VARCHAR
        ], lambda cell: cell IS NULL)) AS had_missing
    FROM scored
), fenced AS (
    SELECT row_id, value, quantile_cont(value, 0.25) OVER by_name AS q1, quantile_cont(value, 0.75) OVER by_name AS q3
    FROM filled UNPIVOT (value FOR name IN (
        person_age, person_income, person_emp_length, loan_amnt, loan_int_rate, loan_percent_income,
        cb_person_cred_hist_length, lgd_estimate, risk_score
    ))
    WINDOW by_name AS (PARTITION BY name)
)
SELECT *, row_id IN (
    SELECT row_id FROM fenced WHERE q1 < q3 AND greatest(q1 - value, value - q3) - 2 * (q3 - q1) > 1e-9
) AS is_outlier
FROM filled
