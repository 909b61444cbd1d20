-- Scores against outcomes over moving windows of months.
WITH pairs AS (
    SELECT *, 'lgd' AS model, lgd_score AS score, loss_rate AS observed FROM scored_loans
    UNION ALL SELECT *, 'ead', ead_score, ead_ratio FROM scored_loans
    UNION ALL SELECT *, 'pd', pd_score, default_flag FROM scored_loans WHERE default_flag IN (0, 1)
), dated AS (
    SELECT *, date_trunc('month', fecha_corte) AS month FROM pairs WHERE score + observed IS NOT NULL
        AND month IS NOT NULL
), windows AS (
    SELECT model, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS last_month FROM dated
        GROUP BY model
)
SELECT model, strftime(last_month, '%Y-%m') AS window_end, count(*) AS n_rows, avg(score) AS mean_predicted,
    avg(observed) AS mean_observed, sqrt(avg((score - observed) ** 2)) AS rmse,
    model <> 'ead' OR n_rows >= 1000 AS enough_rows
FROM windows JOIN dated USING (model)
WHERE date_diff('month', month, last_month) BETWEEN 0 AND if(model = 'lgd', 23, 11)
    AND (model <> 'ead' OR month(last_month) IN (3, 6, 9, 12))
GROUP BY model, last_month
