-- Errors of the loss and exposure scores, overall and by grade.
WITH pairs AS (
    SELECT *, 'lgd' AS model, lgd_score AS score, loss_rate AS observed FROM scored_loans
    UNION ALL SELECT *, 'ead', ead_score, ead_ratio FROM scored_loans
)
SELECT model, coalesce(loan_grade, 'ALL') AS segment, count(*) AS n_rows, sqrt(avg((score - observed) ** 2)) AS rmse,
    avg(abs(score - observed)) AS mae, avg(abs(score - observed) / nullif(observed, 0)) AS mape,
    1 - sum((score - observed) ** 2) / nullif(regr_sxx(score, observed), 0) AS r2,
    avg((ln(1 + score) - ln(1 + observed)) ** 2) AS msle, nullif(corr(score, observed), 'nan') AS correlation
FROM pairs WHERE score >= 0 AND observed >= 0
GROUP BY model, ROLLUP (loan_grade)
HAVING grouping(loan_grade) = 1 OR loan_grade IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')
