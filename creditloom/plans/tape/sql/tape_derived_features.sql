-- Each tape loan's burden, history, bureau score and repayment features.
SELECT row_id, 12 * installment / nullif(annual_inc, 0) AS dti_installment,
    loan_amnt / nullif(annual_inc, 0) AS loan_to_income, total_pymnt / nullif(funded_amnt, 0) AS payment_ratio,
    (fico_range_low + fico_range_high) / 2 AS fico_avg, revol_bal AS credit_utilization_amount,
    (DATE '2025-12-31' - earliest_cr_line) / 365.25 AS credit_history_length,
    if(grade IN ('E', 'F', 'G'), 1, 0) AS high_risk_grade
FROM loan_tape
