-- Each application's instalments and implied term.
WITH loans AS (
    SELECT *, loan_amnt AS p, loan_int_rate / 100 / 12 AS r FROM applications
)
SELECT row_id, r AS interest_monthly_rate,
    CASE WHEN r = 0 THEN p / 36 WHEN r > -1 THEN r * p / (1 - pow(1 + r, -36)) END AS installment_36m,
    CASE WHEN r = 0 THEN p / 60 WHEN r > -1 THEN r * p / (1 - pow(1 + r, -60)) END AS installment_60m,
    p * r AS monthly_payment_estimate,
    p / nullif(person_income, 0) AS loan_to_income_ratio,
    CASE WHEN r > 0 AND p > 0 AND monthly_payment > 0 AND 1 - p * r / monthly_payment > 0
        THEN least(greatest(ceil(-ln(1 - p * r / monthly_payment) / ln(1 + r)), 6), 120)::INT END AS loan_term_est
FROM loans
