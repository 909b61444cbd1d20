-- Each tape loan's standard status and observed default, loss and exposure.
SELECT row_id,
    CASE WHEN loan_status = 'Fully Paid' THEN 'Paid'
        WHEN loan_status IN ('Current', 'In Grace Period', 'Issued') THEN 'Current'
        WHEN loan_status IN ('Charged Off', 'Default') THEN 'Default'
        WHEN loan_status IN ('Late (16-30 days)', 'Late (31-120 days)') THEN 'Late'
        ELSE 'Other' END AS loan_status_clean,
    (loan_status_clean = 'Default')::INT AS default_flag,
    round(funded_amnt - total_rec_prncp - recoveries, 2) AS loss_amount,
    CASE WHEN default_flag = 1 AND funded_amnt <> 0 AND loss_amount IS NOT NULL
        THEN least(greatest(loss_amount / funded_amnt, 0), 1) END AS loss_rate,
    out_prncp AS ead_amount, out_prncp / nullif(funded_amnt, 0) AS ead_ratio
FROM loan_tape
