-- The day's snapshot. A derived loan id is the digest of the row's other values as JSON, by column name.
WITH scored AS (
    SELECT *,
        CASE WHEN loan_status = 'Default' THEN 1 ELSE 0 END AS default_flag,
        CASE WHEN cb_person_default_on_file = 'Y' THEN 30 ELSE 0 END
            + coalesce(10 * list_position(['G', 'F', 'E', 'D', 'C', 'B', 'A'], loan_grade), 0)
            + least(coalesce(loan_int_rate, 0) / 23.22 * 40, 40) AS risk_score
    FROM applications
), identified AS (
    SELECT *, coalesce(nullif(loan_id, ''), 'L' || sha256(json_merge_patch('{}', to_json(struct_pack(
        cb_person_cred_hist_length, cb_person_default_on_file, employment_type, geo_region, industry, loan_amnt,
        loan_grade, loan_int_rate, loan_intent, loan_percent_income, loan_status, loan_term, monthly_payment,
        origination_date, outstanding_at_default, pep_flag, person_age, person_emp_length,
        person_home_ownership, person_income
    )))::VARCHAR)) AS stable_id
    FROM scored
), filled AS (
    SELECT row_id, stable_id AS loan_id, default_flag, risk_score, outstanding_at_default,
        coalesce(person_age, median(person_age) OVER ()) AS person_age,
        coalesce(person_income, median(person_income) OVER ()) AS person_income,
        coalesce(person_emp_length, median(person_emp_length) OVER ()) AS person_emp_length,
        coalesce(loan_amnt, median(loan_amnt) OVER ()) AS loan_amnt,
        coalesce(loan_int_rate, median(loan_int_rate) OVER ()) AS loan_int_rate,
        coalesce(loan_percent_income, median(loan_percent_income) OVER ()) AS loan_percent_income,
        coalesce(loan_status, (
            SELECT loan_status FROM applications WHERE loan_status IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ), 'Desconocido') AS loan_status,
        quantile_cont(risk_score, 0.3) OVER () AS low_score
    FROM identified
)
SELECT row_id, loan_id, DATE '2025-12-31' AS snapshot_date, 'ETL_20251231_180000' AS batch_id, default_flag,
    CASE WHEN default_flag = 1 THEN 'Default' WHEN regexp_matches(lower(loan_status), 'paid|closed') THEN 'Closed'
        ELSE 'Active' END AS status_final,
    if(default_flag = 1, snapshot_date, NULL) AS default_date,
    if(default_flag = 1, coalesce(outstanding_at_default, loan_amnt), outstanding_at_default) AS outstanding_at_default,
    loan_amnt / nullif(person_income, 0) AS loan_to_income_ratio,
    loan_amnt * loan_int_rate / 1200 AS monthly_payment_estimate,
    risk_score,
    if(default_flag = 1 OR loan_percent_income > 0.4 OR loan_to_income_ratio > 0.3 OR loan_int_rate > 25
        OR risk_score < low_score - 1e-11, 1, 0) AS high_risk_flag,
    if(NOT coalesce(loan_amnt > 0 AND person_income > 0 AND loan_int_rate BETWEEN 0 AND 60
            AND person_age BETWEEN 18 AND 90, false)
        OR loan_percent_income NOT BETWEEN 0 AND 100 OR loan_to_income_ratio NOT BETWEEN 0 AND 1.5
        OR person_emp_length < 0 OR risk_score < 0, 1, 0) AS qc_error
FROM filled
QUALIFY row_id = min(row_id) OVER (PARTITION BY loan_id)
