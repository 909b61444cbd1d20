-- AUC, Gini, KS and concordance of the default scores, from the ranks of single rows.
WITH months AS (
    SELECT *, unnest(['ALL', strftime(fecha_corte, '%Y-%m')]) AS cut_month FROM scored_loans
    WHERE default_flag IN (0, 1) AND pd_score BETWEEN 0 AND 1
), ranked AS (
    SELECT cut_month, default_flag,
        sum(default_flag) OVER up_to / nullif(sum(default_flag) OVER whole, 0) AS bad_share,
        sum(1 - default_flag) OVER up_to / nullif(sum(1 - default_flag) OVER whole, 0) AS good_share,
        sum(1 - default_flag) OVER tied / nullif(sum(1 - default_flag) OVER whole, 0) AS tied_share
    FROM months WHERE cut_month IS NOT NULL
    WINDOW whole AS (PARTITION BY cut_month), up_to AS (PARTITION BY cut_month ORDER BY pd_score),
        tied AS (PARTITION BY cut_month, pd_score)
    UNION ALL SELECT 'ALL', NULL, NULL, NULL, NULL
)
SELECT cut_month, count(*) FILTER (default_flag = 1) AS n_defaults, count(*) FILTER (default_flag = 0) AS n_good,
    avg(good_share - tied_share / 2) FILTER (default_flag = 1) AS auc, 2 * auc - 1 AS gini,
    max(abs(bad_share - good_share)) AS ks, avg(good_share - tied_share) FILTER (default_flag = 1) AS concordance
FROM ranked GROUP BY cut_month
