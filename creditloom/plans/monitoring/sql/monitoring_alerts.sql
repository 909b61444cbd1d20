-- Monthly early-warning metrics, their changes and alerts.
WITH statements AS (
    SELECT DISTINCT ON (account_id, statement_date) * FROM credit_lines
), series (metric, month, metric_value) AS (
    SELECT 'default_rate', last_day(fecha_corte), avg(default_flag) FROM scored_loans WHERE default_flag IN (0, 1)
        GROUP BY 2
    UNION ALL SELECT 'average_lgd', last_day(fecha_corte), avg(loss_rate) FROM scored_loans GROUP BY 2
    UNION ALL SELECT 'recovery_rate', last_day(fecha_corte), 1 - avg(loss_rate) FROM scored_loans GROUP BY 2
    UNION ALL SELECT 'average_utilization', last_day(statement_date), avg(utilization_rate) FROM statements GROUP BY 2
    UNION ALL SELECT 'ccf', last_day(statement_date),
        sum(ead_ratio * credit_limit - current_balance) / sum(credit_limit - current_balance)
    FROM statements WHERE ead_ratio IS NOT NULL AND credit_limit > current_balance GROUP BY 2
)
SELECT now.metric, strftime(now.month, '%Y-%m') AS cut_month, now.metric_value, past.metric_value AS previous_value,
    (now.metric_value - previous_value) / nullif(abs(previous_value), 0) AS relative_change,
    coalesce(CASE now.metric
        WHEN 'average_lgd' THEN round(relative_change, 9) > 0.05
        WHEN 'recovery_rate' THEN round(relative_change, 9) < -0.1
        WHEN 'ccf' THEN abs(round(relative_change, 9)) > 0.05
        ELSE round(relative_change, 9) > 0.1
    END, false) AS alert
FROM series AS now LEFT JOIN series AS past ON past.metric = now.metric AND last_day(past.month + 1) = now.month
WHERE now.month IS NOT NULL AND now.metric_value IS NOT NULL
