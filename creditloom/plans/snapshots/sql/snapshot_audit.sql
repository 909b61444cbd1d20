-- Rows, keys, batches and failed rows per snapshot date and overall.
WITH checked AS (
    SELECT *, concat_ws(',',
        if(regexp_full_match(batch_id, 'ETL_[0-9]{8}_[0-9]{6}'), NULL, 'batch_id_pattern'),
        if(data_version = '1.0', NULL, 'data_version'),
        if(debt_to_income_ratio NOT BETWEEN 0 AND 100, 'debt_to_income_ratio', NULL),
        if(default_flag = 1 AND default_date IS NULL, 'default_date_missing', NULL),
        if(default_flag = 0 AND default_date IS NOT NULL, 'default_date_should_be_null', NULL),
        if(default_flag IN (0, 1), NULL, 'default_flag'),
        if(loan_amnt > 0, NULL, 'loan_amnt'),
        if(loan_int_rate BETWEEN 0 AND 60, NULL, 'loan_int_rate'),
        if(loan_term_est NOT BETWEEN 6 AND 120, 'loan_term_est', NULL),
        if(loan_to_income_ratio NOT BETWEEN 0 AND 1.5, 'loan_to_income_ratio', NULL),
        if(person_age BETWEEN 18 AND 90, NULL, 'person_age'),
        if(person_emp_length < 0, 'person_emp_length', NULL),
        if(person_income > 0, NULL, 'person_income'),
        if(processing_timestamp::DATE = snapshot_date, NULL, 'processing_timestamp_out_of_day'),
        if(max(risk_score) OVER (PARTITION BY batch_id) <= 150 AND risk_score < 0, 'risk_score', NULL),
        if(snapshot_date > DATE '2025-12-31', 'snapshot_date_future', NULL),
        if(snapshot_date IS NULL, 'snapshot_date_invalid', NULL),
        if(source_file <> '', NULL, 'source_file')
    ) AS failed_checks
    FROM snapshot_feed
)
SELECT if(grouping(snapshot_date) = 1, 'ALL', coalesce(snapshot_date::VARCHAR, 'undated')) AS audit_scope,
    count(*) AS n_rows, count(DISTINCT (coalesce(loan_id, ''), snapshot_date)) AS n_keys,
        n_rows - n_keys AS surplus_rows,
    count(DISTINCT snapshot_date) AS n_dates, count(DISTINCT batch_id) AS n_batches,
    count(*) FILTER (failed_checks <> '') AS qc_error_rows
FROM checked GROUP BY ROLLUP (snapshot_date)
