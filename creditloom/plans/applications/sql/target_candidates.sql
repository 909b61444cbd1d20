-- Range and most frequent values of the columns whose names suggest a target.
WITH cells (column_name, is_primary, text_value, number_value) AS (
    SELECT 'loan_id', false, loan_id, NULL::DOUBLE FROM applications
    UNION ALL SELECT 'loan_intent', false, loan_intent, NULL FROM applications
    UNION ALL SELECT 'loan_grade', false, loan_grade, NULL FROM applications
    UNION ALL SELECT 'loan_amnt', false, NULL, loan_amnt FROM applications
    UNION ALL SELECT 'loan_int_rate', false, NULL, loan_int_rate FROM applications
    UNION ALL SELECT 'loan_status', true, loan_status, NULL FROM applications
    UNION ALL SELECT 'loan_percent_income', false, NULL, loan_percent_income FROM applications
    UNION ALL SELECT 'cb_person_default_on_file', true, cb_person_default_on_file, NULL FROM applications
    UNION ALL SELECT 'loan_term', false, NULL, loan_term FROM applications
    UNION ALL SELECT 'outstanding_at_default', true, NULL, outstanding_at_default FROM applications
), summary AS (
    SELECT column_name, is_primary, count(DISTINCT text_value) + count(DISTINCT number_value) AS n_distinct,
        min(number_value) AS min_value, max(number_value) AS max_value
    FROM cells GROUP BY ALL
), frequent AS (
    SELECT column_name, text_value, number_value, count(*) AS n_rows,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text_value, number_value) AS ranking
    FROM cells WHERE text_value IS NOT NULL OR number_value IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY ranking <= 5 AND count(number_value) OVER (PARTITION BY column_name) < 20
)
SELECT column_name, coalesce(ranking, 0)::INT AS ranking, is_primary, n_distinct, min_value, max_value,
    text_value, number_value, n_rows
FROM summary LEFT JOIN frequent USING (column_name)
