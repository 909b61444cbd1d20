-- Size, default rate and means of each borrower segment.
WITH scored AS (
    SELECT *,
        CASE WHEN loan_status = 'Default' THEN 1 ELSE 0 END AS default_flag,
        CASE WHEN cb_person_default_on_file = 'Y' THEN 30 ELSE 0 END
            + coalesce(10 * list_position(['G', 'F', 'E', 'D', 'C', 'B', 'A'], loan_grade), 0)
            + least(coalesce(loan_int_rate, 0) / 23.22 * 40, 40) AS risk_score
    FROM applications
), members AS (
    SELECT *, 'loan_intent' AS dimension, loan_intent AS segment FROM scored
    UNION ALL SELECT *, 'loan_grade', loan_grade FROM scored
    UNION ALL SELECT *, 'risk_segment',
        CASE WHEN risk_score <= 50 THEN 'Bajo Riesgo' WHEN risk_score <= 75 THEN 'Riesgo Medio'
        WHEN risk_score <= 100 THEN 'Alto Riesgo' ELSE 'Riesgo Extremo' END FROM scored
    UNION ALL SELECT *, 'employment',
        CASE WHEN person_emp_length <= 2 THEN 'Nuevo' WHEN person_emp_length <= 10 THEN 'Junior'
        WHEN person_emp_length <= 20 THEN 'Senior' WHEN person_emp_length > 20 THEN 'Experto' END FROM scored
    UNION ALL SELECT *, 'prior_default', cb_person_default_on_file FROM scored
        WHERE cb_person_default_on_file IN ('Y', 'N') QUALIFY count(DISTINCT cb_person_default_on_file) OVER () = 2
    UNION ALL SELECT *, 'cohort', 'high_value' FROM scored WHERE person_income > 150000
    UNION ALL SELECT *, 'cohort', 'high_risk' FROM scored WHERE risk_score > 90
)
SELECT dimension, segment, count(*) AS loans, 100 * count(*) / (SELECT count(*) FROM applications) AS share_pct,
    avg(default_flag) AS default_rate, avg(loan_amnt) AS avg_amount, avg(person_income) AS avg_income,
    avg(loan_int_rate) AS avg_rate, avg(risk_score) AS avg_risk_score
FROM members WHERE segment IS NOT NULL
GROUP BY dimension, segment
