-- The history of three daily snapshots, each filled and flagged from that day's applications alone.
WITH scored AS (
    SELECT *, day::DATE AS snapshot_date,
        CASE WHEN loan_status = 'Default' THEN 1 ELSE 0 END AS default_flag,
        CASE WHEN cb_person_default_on_file = 'Y' THEN 30 ELSE 0 END
            + coalesce(10 * list_position(['G', 'F', 'E', 'D', 'C', 'B', 'A'], loan_grade), 0)
            + least(coalesce(loan_int_rate, 0) / 23.22 * 40, 40) AS risk_score,
        coalesce(nullif(loan_id, ''), 'L' || sha256(json_merge_patch('{}', to_json(struct_pack(
            cb_person_cred_hist_length, cb_person_default_on_file, employment_type, geo_region, industry, loan_amnt,
            loan_grade, loan_int_rate, loan_intent, loan_percent_income, loan_status, loan_term, monthly_payment,
            origination_date, outstanding_at_default, pep_flag, person_age, person_emp_length,
            person_home_ownership, person_income
        )))::VARCHAR)) AS stable_id
    FROM applications, generate_series(DATE '2025-12-29', DATE '2025-12-31', INTERVAL 1 DAY) AS days (day)
    WHERE day = DATE '2025-12-31' OR origination_date IS NULL OR origination_date <= day
), usual AS (
    SELECT DISTINCT ON (snapshot_date) snapshot_date, loan_status AS usual_status
    FROM scored WHERE loan_status IS NOT NULL GROUP BY 1, 2 ORDER BY 1, count(*) DESC, 2
), filled AS (
    SELECT snapshot_date, row_id, stable_id AS loan_id, default_flag, risk_score, origination_date AS given_date,
        coalesce(person_age, median(person_age) OVER run) AS age,
        coalesce(person_income, median(person_income) OVER run) AS income,
        coalesce(person_emp_length, median(person_emp_length) OVER run) AS emp_length,
        coalesce(loan_amnt, median(loan_amnt) OVER run) AS amount,
        coalesce(loan_int_rate, median(loan_int_rate) OVER run) AS rate,
        coalesce(loan_percent_income, median(loan_percent_income) OVER run) AS debt,
        CASE WHEN default_flag = 1 THEN 'Default'
            WHEN regexp_matches(lower(coalesce(loan_status, usual_status)), 'paid|closed') THEN 'Closed'
            ELSE 'Active' END AS status_final,
        quantile_cont(risk_score, 0.3) OVER run AS low_score,
        min(snapshot_date) OVER () < DATE '2025-12-31' AS spans_days
    FROM scored LEFT JOIN usual USING (snapshot_date)
    WINDOW run AS (PARTITION BY snapshot_date)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY snapshot_date, stable_id)
)
SELECT snapshot_date, row_id, loan_id, strftime(snapshot_date, 'ETL_%Y%m%d_180000') AS batch_id, default_flag,
    status_final, amount AS loan_amnt, rate AS loan_int_rate,
    if(default_flag = 1 OR debt > 0.4 OR amount / nullif(income, 0) > 0.3 OR rate > 25
        OR risk_score < low_score - 1e-11, 1, 0) AS high_risk_flag,
    if(NOT coalesce(amount > 0 AND income > 0 AND rate BETWEEN 0 AND 60 AND age BETWEEN 18 AND 90, false)
        OR debt NOT BETWEEN 0 AND 100 OR amount / nullif(income, 0) NOT BETWEEN 0 AND 1.5
        OR emp_length < 0 OR risk_score < 0, 1, 0) AS qc_error,
    if(spans_days, min(snapshot_date) OVER loan, given_date) AS origination_date,
    min(snapshot_date) FILTER (default_flag = 1) OVER loan AS default_date,
    min(snapshot_date) FILTER (spans_days AND status_final = 'Closed') OVER loan AS closure_date
FROM filled
WINDOW loan AS (PARTITION BY loan_id)
