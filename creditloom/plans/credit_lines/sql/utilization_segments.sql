-- Credit lines per statement date, utilisation and account age.
WITH statements AS (
    SELECT DISTINCT ON (account_id, statement_date) * FROM credit_lines
)
SELECT statement_date,
    CASE WHEN utilization_rate > 0.8 THEN 'high_utilizers' WHEN utilization_rate >= 0.2 THEN 'moderate_utilizers'
        WHEN utilization_rate < 0.2 THEN 'low_utilizers' ELSE 'unknown' END AS utilization_segment,
    CASE WHEN months_since_origination > 24 THEN 'seasoned_accounts' WHEN months_since_origination >= 12 THEN 'other'
        WHEN months_since_origination < 12 THEN 'new_accounts' ELSE 'unknown' END AS age_segment,
    count(*) AS accounts, coalesce(sum(current_balance), 0) AS total_balance,
        coalesce(sum(credit_limit), 0) AS total_limit,
    avg(utilization_rate) AS avg_utilization, count(*) FILTER (current_balance > credit_limit) AS limit_breaches
FROM statements GROUP BY ALL
