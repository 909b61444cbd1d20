-- Default rate, score levels and expected loss by month and overall.
WITH dated AS (
    SELECT *, strftime(fecha_corte, '%Y-%m') AS month FROM scored_loans
)
SELECT coalesce(month, 'ALL') AS cut_month, count(*) AS n_rows, count(*) FILTER (default_flag = 1) AS default_count,
    avg(default_flag) FILTER (default_flag IN (0, 1)) AS default_rate,
    avg(pd_score) AS avg_pd, stddev_samp(pd_score) AS pd_std,
    avg(lgd_score) AS avg_lgd, stddev_samp(lgd_score) AS lgd_std,
    avg(ead_score) AS avg_ead, stddev_samp(ead_score) AS ead_std,
    coalesce(sum(pd_score * lgd_score * ead_score * monto_aprobado), 0) AS total_expected_loss,
    total_expected_loss / nullif(sum(monto_aprobado), 0) AS el_rate
FROM dated GROUP BY ROLLUP (month) HAVING month IS NOT NULL OR grouping(month) = 1
