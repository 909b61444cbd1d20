-- Range and variety checks of the three scores by month and overall.
WITH dated AS (
    SELECT *, strftime(fecha_corte, '%Y-%m') AS month FROM scored_loans
)
SELECT coalesce(month, 'ALL') AS cut_month, model, count(score) AS n_scores, count(*) - count(score) AS n_null,
    count(*) FILTER (score NOT BETWEEN 0 AND if(model = 'ead', 1.5, 1)) AS out_of_range, out_of_range = 0 AS passed,
    count(DISTINCT score) = 1 AS all_equal
FROM dated UNPIVOT INCLUDE NULLS (score FOR model IN (pd_score AS pd, lgd_score AS lgd, ead_score AS ead))
GROUP BY model, ROLLUP (month) HAVING month IS NOT NULL OR grouping(month) = 1
