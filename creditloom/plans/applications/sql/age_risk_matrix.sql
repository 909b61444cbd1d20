-- Loans and default rate by age group and risk segment.
WITH scored AS (
    SELECT *,
        CASE WHEN loan_status = 'Default' THEN 1 ELSE 0 END AS default_flag,
        CASE WHEN cb_person_default_on_file = 'Y' THEN 30 ELSE 0 END
            + coalesce(10 * list_position(['G', 'F', 'E', 'D', 'C', 'B', 'A'], loan_grade), 0)
            + least(coalesce(loan_int_rate, 0) / 23.22 * 40, 40) AS risk_score
    FROM applications
), segmented AS (
    SELECT *, 1 + (risk_score > 50)::INT + (risk_score > 75)::INT + (risk_score > 100)::INT AS segment FROM scored
)
SELECT
    CASE WHEN person_age <= 25 THEN '18-25' WHEN person_age <= 35 THEN '26-35' WHEN person_age <= 50 THEN '36-50'
        WHEN person_age <= 65 THEN '51-65' WHEN person_age > 65 THEN '65+' END AS age_group,
    count(*) FILTER (segment = 1) AS loans_bajo,
    count(*) FILTER (segment = 2) AS loans_medio,
    count(*) FILTER (segment = 3) AS loans_alto,
    count(*) FILTER (segment = 4) AS loans_extremo,
    coalesce(avg(default_flag) FILTER (segment = 1), 0) AS default_rate_bajo,
    coalesce(avg(default_flag) FILTER (segment = 2), 0) AS default_rate_medio,
    coalesce(avg(default_flag) FILTER (segment = 3), 0) AS default_rate_alto,
    coalesce(avg(default_flag) FILTER (segment = 4), 0) AS default_rate_extremo
FROM segmented WHERE person_age IS NOT NULL
GROUP BY age_group
