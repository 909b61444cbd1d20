-- Recovery and seasoning of each defaulted loan.
SELECT row_id,
    if(funded_amnt > 0, recoveries / funded_amnt, NULL) AS recovery_rate,
    if(funded_amnt > 0, total_rec_prncp / funded_amnt, NULL) AS principal_recovery_rate,
    if(installment * term > 0, total_pymnt / (installment * term), NULL) AS payment_efficiency,
    if(installment * term > funded_amnt, total_rec_int / (installment * term - funded_amnt), NULL)
        AS interest_recovery_rate,
    year(issue_d)::INT AS vintage_effect,
    CASE WHEN last_pymnt_d >= issue_d
        THEN date_diff('month', issue_d, last_pymnt_d) - (day(last_pymnt_d) < day(issue_d))::INT END::INT
            AS time_to_default
FROM loan_tape WHERE loan_status IN ('Charged Off', 'Default')
