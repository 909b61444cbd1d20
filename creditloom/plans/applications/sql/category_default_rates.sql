-- Size and default rate of each category of the key variables.
WITH scored AS (
    SELECT *,
        CASE WHEN loan_status = 'Default' THEN 1 ELSE 0 END AS default_flag,
        CASE WHEN person_age <= 25 THEN '18-25' WHEN person_age <= 35 THEN '26-35' WHEN person_age <= 50 THEN '36-50'
            WHEN person_age <= 65 THEN '51-65' WHEN person_age > 65 THEN '65+' END AS age_group,
        CASE WHEN person_income <= 50000 THEN 'Low' WHEN person_income <= 100000 THEN 'Medium'
            WHEN person_income > 100000 THEN 'High' END AS income_bracket,
        'ALL' AS "ALL"
    FROM applications
)
SELECT variable, category,
    row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, category NULLS LAST)::INT AS ranking,
    count(*) AS loans, 100 * count(*) / (SELECT count(*) FROM applications) AS share_pct,
    sum(default_flag)::BIGINT AS defaults, avg(default_flag) AS default_rate
FROM scored UNPIVOT INCLUDE NULLS (
    category FOR variable IN (person_home_ownership, loan_intent, loan_grade, age_group, income_bracket, "ALL")
)
GROUP BY variable, category
