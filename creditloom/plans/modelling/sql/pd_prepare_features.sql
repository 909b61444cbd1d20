-- The main columns of the default model's feature table.
WITH filled AS (
    SELECT row_id, coalesce(loan_status IN ('Charged Off', 'Default'), false)::INT AS default_flag, earliest_cr_line,
        coalesce(int_rate, median(int_rate) OVER ()) AS int_rate,
        coalesce(annual_inc, median(annual_inc) OVER ()) AS annual_inc,
        coalesce(dti, median(dti) OVER ()) AS dti,
        coalesce(revol_util, median(revol_util) OVER ()) AS revol_util,
        coalesce(il_util, median(il_util) OVER ()) AS il_util,
        coalesce(installment, median(installment) OVER ()) AS installment,
        coalesce(fico_range_low, median(fico_range_low) OVER ()) AS fico_range_low,
        coalesce(fico_range_high, median(fico_range_high) OVER ()) AS fico_range_high,
        coalesce(revol_bal, median(revol_bal) OVER ()) AS revol_bal,
        coalesce(grade, (
            SELECT grade FROM loan_tape WHERE grade IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ), 'Unknown') AS grade,
        coalesce(sub_grade, (
            SELECT sub_grade FROM loan_tape WHERE sub_grade IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ), 'Unknown') AS sub_grade,
        coalesce(emp_title, (
            SELECT emp_title FROM loan_tape WHERE emp_title IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ), 'Unknown') AS emp_title,
        coalesce(home_ownership, (
            SELECT home_ownership FROM loan_tape WHERE home_ownership IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC,
                1 LIMIT 1
        ), 'Unknown') AS home_ownership,
        coalesce(purpose, (
            SELECT purpose FROM loan_tape WHERE purpose IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ), 'Unknown') AS purpose,
        coalesce(addr_state, (
            SELECT addr_state FROM loan_tape WHERE addr_state IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ), 'Unknown') AS addr_state
    FROM loan_tape
)
SELECT row_id, default_flag, int_rate, annual_inc, dti, revol_util, il_util,
    12 * installment / nullif(annual_inc, 0) AS dti_installment, (fico_range_low + fico_range_high) / 2 AS fico_avg,
    revol_bal AS credit_utilization_amount, (DATE '2025-12-31' - earliest_cr_line) / 365.25 AS credit_history_length,
    dense_rank() OVER (ORDER BY grade) - 1 AS grade_encoded,
    dense_rank() OVER (ORDER BY sub_grade) - 1 AS sub_grade_encoded,
    dense_rank() OVER (ORDER BY emp_title) - 1 AS emp_title_encoded,
    dense_rank() OVER (ORDER BY home_ownership) - 1 AS home_ownership_encoded,
    dense_rank() OVER (ORDER BY purpose) - 1 AS purpose_encoded,
    dense_rank() OVER (ORDER BY addr_state) - 1 AS addr_state_encoded
FROM filled
