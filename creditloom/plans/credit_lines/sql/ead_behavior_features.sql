-- Behaviour of each credit line at each statement, from a join with all its statements so far.
WITH statements AS (
    SELECT DISTINCT ON (account_id, statement_date) * FROM credit_lines
), enriched AS (
    SELECT *, credit_limit <> lag(credit_limit) OVER (PARTITION BY account_id ORDER BY statement_date) AS changed,
        list_filter(transactions, lambda entry: entry.posted_on IS NOT NULL AND entry.amount IS NOT NULL) AS posted,
        coalesce(len(posted), 0) AS frequency,
        list_avg(list_transform(posted, lambda entry: abs(entry.amount))) AS mean_size,
        list_max(list_transform(posted, lambda entry: entry.posted_on)) AS last_posted,
        year(statement_date) * 12 + month(statement_date) AS month
    FROM statements
)
SELECT now.account_id, now.statement_date,
    now.utilization_rate - arg_max_null(past.utilization_rate, past.statement_date)
        FILTER (past.month = now.month - 3) AS utilization_trend_3m,
    now.utilization_rate - arg_max_null(past.utilization_rate, past.statement_date)
        FILTER (past.month = now.month - 6) AS utilization_trend_6m,
    now.utilization_rate - arg_max_null(past.utilization_rate, past.statement_date)
        FILTER (past.month = now.month - 12) AS utilization_trend_12m,
    stddev_samp(past.current_balance) FILTER (past.month >= now.month - 11) AS balance_volatility,
    now.current_balance / nullif(max(past.credit_limit), 0) AS limit_utilization_ratio,
    count(*) FILTER (past.changed) AS credit_limit_changes,
    now.frequency AS transaction_frequency, now.mean_size AS average_transaction_size,
    (now.statement_date - max(past.last_posted))::INT AS days_since_last_transaction
FROM enriched AS now JOIN enriched AS past ON past.account_id = now.account_id
    AND past.statement_date <= now.statement_date
GROUP BY now.account_id, now.statement_date, now.utilization_rate, now.current_balance, now.frequency, now.mean_size
