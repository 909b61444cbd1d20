-- Errors from 2025 on of the loss and exposure scores and of three earlier averages.
WITH pairs AS (
    SELECT *, 'lgd' AS model, lgd_score AS score, loss_rate AS observed FROM scored_loans
    UNION ALL SELECT *, 'ead', ead_score, ead_ratio FROM scored_loans
), forecasts AS (
    SELECT model AS name, observed, fecha_corte >= DATE '2025-01-01' AND score IS NOT NULL AS tested, score AS model,
        avg(known) OVER (PARTITION BY name) AS historical_average,
        coalesce(avg(known) FILTER (loan_grade IS NOT NULL) OVER (PARTITION BY name, loan_grade), historical_average)
            AS grade_average,
        coalesce(avg(known) FILTER (vintage IS NOT NULL) OVER (PARTITION BY name, vintage), historical_average)
            AS vintage_average
    FROM (
        SELECT *, year(fecha_originacion) AS vintage,
            if(fecha_corte < DATE '2025-01-01' AND score IS NOT NULL, observed, NULL) AS known
        FROM pairs
    )
)
SELECT name AS model, predictor, count(forecast - observed) FILTER (tested) AS n_rows,
    sqrt(avg((forecast - observed) ** 2) FILTER (tested)) AS rmse, avg(abs(forecast - observed)) FILTER (tested) AS mae
FROM forecasts UNPIVOT INCLUDE NULLS (forecast FOR predictor IN (model, historical_average, grade_average,
    vintage_average))
GROUP BY name, predictor
