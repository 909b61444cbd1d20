-- Sizes, missing and repeated data, default rate and key distributions of the applications.
WITH scored AS (
    SELECT *,
        CASE WHEN loan_status = 'Default' THEN 1 ELSE 0 END AS default_flag,
        CASE WHEN cb_person_default_on_file = 'Y' THEN 30 ELSE 0 END
            + coalesce(10 * list_position(['G', 'F', 'E', 'D', 'C', 'B', 'A'], loan_grade), 0)
            + least(coalesce(loan_int_rate, 0) / 23.22 * 40, 40) AS risk_score
    FROM applications
), filled AS (
    SELECT default_flag, risk_score, person_home_ownership, loan_intent, loan_grade,
        coalesce(person_age, median(person_age) OVER ()) AS person_age,
        coalesce(person_income, median(person_income) OVER ()) AS person_income,
        coalesce(loan_amnt, median(loan_amnt) OVER ()) AS loan_amnt,
        coalesce(loan_int_rate, median(loan_int_rate) OVER ()) AS loan_int_rate
    FROM scored
), gaps AS (
    SELECT * FROM (SELECT count(*) - count(COLUMNS(*)) FROM applications) UNPIVOT (n_null FOR name IN (COLUMNS(*)))
)
SELECT count(*) AS total_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM applications)) AS duplicate_rows,
    (SELECT sum(n_null)::BIGINT FROM gaps WHERE name IN (
        'person_age', 'person_income', 'person_home_ownership', 'person_emp_length', 'loan_intent',
        'loan_grade', 'loan_amnt', 'loan_int_rate', 'loan_status', 'loan_percent_income',
        'cb_person_default_on_file', 'cb_person_cred_hist_length'
    )) AS missing_values,
    (SELECT count(*) FROM gaps WHERE n_null > 0.7 * (SELECT count(*) FROM applications)) AS sparse_columns,
    avg(default_flag) AS default_rate, default_rate NOT BETWEEN 0.05 AND 0.5 AS default_rate_warning,
    avg(person_age) AS mean_age, stddev_pop(person_age) AS std_age,
    avg(person_income) AS mean_income, stddev_pop(person_income) AS std_income,
    avg(loan_amnt) AS mean_amount, stddev_pop(loan_amnt) AS std_amount,
    avg(loan_int_rate) AS mean_rate, stddev_pop(loan_int_rate) AS std_rate,
    avg(risk_score) AS mean_risk_score, stddev_pop(risk_score) AS std_risk_score,
    count(DISTINCT person_home_ownership) AS home_ownerships,
    count(DISTINCT loan_intent) AS intents,
    count(DISTINCT loan_grade) AS grades
FROM filled
