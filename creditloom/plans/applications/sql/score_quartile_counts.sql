-- Applications per quartile of the risk score.
WITH scored AS (
    SELECT *,
        CASE WHEN cb_person_default_on_file = 'Y' THEN 30 ELSE 0 END
            + coalesce(10 * list_position(['G', 'F', 'E', 'D', 'C', 'B', 'A'], loan_grade), 0)
            + least(coalesce(loan_int_rate, 0) / 23.22 * 40, 40) AS risk_score
    FROM applications
), quartiles AS (
    SELECT count(*) AS n, [
        if(n <= 4, min(risk_score), list(risk_score ORDER BY risk_score)[n // 4 + 1]),
        median(risk_score),
        if(n <= 4, max(risk_score), list(risk_score ORDER BY risk_score)[3 * n // 4 + 1])
    ] AS cuts, unnest([1, 2, 3, 4]) AS quartile
    FROM scored
)
SELECT quartile, cuts[quartile] AS upper_cut, count(risk_score) AS loans, 100 * loans / nullif(n, 0) AS share_pct
FROM quartiles LEFT JOIN scored
    ON (quartile = 1 OR risk_score > cuts[quartile - 1]) AND (quartile = 4 OR risk_score <= cuts[quartile])
GROUP BY quartile, cuts, n
