-- Each grade's long-run, worst-year and downturn loss given default.
WITH years AS (
    SELECT grade, year(last_pymnt_d)::INT AS year, count(*) AS n, sum(funded_amnt) AS funded,
        sum(least(greatest(round(funded_amnt - total_rec_prncp - recoveries, 2), 0), funded_amnt)) AS lost
    FROM loan_tape
    WHERE loan_status IN ('Charged Off', 'Default') AND last_pymnt_d <= DATE '2023-12-31' AND funded_amnt > 0
        AND total_rec_prncp + recoveries IS NOT NULL AND grade IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')
    GROUP BY ALL
)
SELECT grade, sum(n)::BIGINT AS defaults, sum(lost) / sum(funded) AS long_run_lgd,
    first(year ORDER BY lost / funded DESC, year DESC) FILTER (n >= 10) AS worst_year,
    max(lost / funded) FILTER (n >= 10) AS worst_year_lgd,
    least(greatest(worst_year_lgd, long_run_lgd) + 0.05, 1) AS downturn_lgd
FROM years GROUP BY grade
