-- Confusion matrix, rates and losses of the default scores by month and overall.
WITH dated AS (
    SELECT *, strftime(fecha_corte, '%Y-%m') AS month FROM scored_loans
    WHERE default_flag IN (0, 1) AND pd_score BETWEEN 0 AND 1
)
SELECT coalesce(month, 'ALL') AS cut_month,
    count(*) FILTER (default_flag = 1 AND pd_score > 0.5) AS tp,
        count(*) FILTER (default_flag = 0 AND pd_score > 0.5) AS fp,
    count(*) FILTER (default_flag = 1) - tp AS fn, count(*) FILTER (default_flag = 0) - fp AS tn,
    tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score, (tp + tn) / greatest(count(*), 1) AS accuracy,
    avg(-ln(least(greatest(if(default_flag = 1, pd_score, 1 - pd_score), pow(2, -52)), 1 - pow(2, -52)))) AS log_loss,
    avg((pd_score - default_flag) ** 2) AS brier_score
FROM dated GROUP BY ROLLUP (month) HAVING month IS NOT NULL OR grouping(month) = 1
