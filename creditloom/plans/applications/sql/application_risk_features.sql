-- Each application's risk score and bands.
WITH scored AS (
    SELECT *,
        CASE WHEN cb_person_default_on_file = 'Y' THEN 30 ELSE 0 END
            + coalesce(10 * list_position(['G', 'F', 'E', 'D', 'C', 'B', 'A'], loan_grade), 0)
            + least(coalesce(loan_int_rate, 0) / 23.22 * 40, 40) AS risk_score
    FROM applications
)
SELECT row_id, risk_score, list_position(['G', 'F', 'E', 'D', 'C', 'B', 'A'], loan_grade) AS grade_numeric,
    CASE WHEN risk_score < 40 THEN 'Low' WHEN risk_score < 70 THEN 'Medium' ELSE 'High' END AS risk_bucket,
    CASE WHEN risk_score <= 50 THEN 'Bajo Riesgo' WHEN risk_score <= 75 THEN 'Riesgo Medio'
        WHEN risk_score <= 100 THEN 'Alto Riesgo' ELSE 'Riesgo Extremo' END AS risk_segment,
    CASE WHEN person_age <= 25 THEN '18-25' WHEN person_age <= 35 THEN '26-35' WHEN person_age <= 50 THEN '36-50'
        WHEN person_age <= 65 THEN '51-65' WHEN person_age > 65 THEN '65+' END AS age_group,
    CASE WHEN person_income <= 50000 THEN 'Low' WHEN person_income <= 100000 THEN 'Medium'
        WHEN person_income > 100000 THEN 'High' END AS income_bracket,
    CASE WHEN loan_percent_income <= 0.2 THEN '<=0.2' WHEN loan_percent_income <= 0.4 THEN '0.2-0.4'
        WHEN loan_percent_income <= 0.6 THEN '0.4-0.6' WHEN loan_percent_income > 0.6 THEN '>0.6'
        ELSE 'Desconocido' END AS dti_bucket,
    CASE WHEN person_emp_length <= 1 THEN '0-1' WHEN person_emp_length <= 5 THEN '2-5'
        WHEN person_emp_length <= 10 THEN '6-10' WHEN person_emp_length > 10 THEN '>10'
        ELSE 'Desconocido' END AS emp_length_bucket,
    CASE WHEN person_emp_length <= 2 THEN 'Nuevo' WHEN person_emp_length <= 10 THEN 'Junior'
        WHEN person_emp_length <= 20 THEN 'Senior' WHEN person_emp_length > 20 THEN 'Experto' END AS employment_category
FROM scored
