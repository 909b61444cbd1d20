-- Herfindahl index of each categorical column.
WITH shares AS (
    SELECT column_name, category, count(category) AS n,
        n / nullif(sum(n) OVER (PARTITION BY column_name), 0) AS share
    FROM applications UNPIVOT INCLUDE NULLS (
        category FOR column_name IN (person_home_ownership, loan_intent, loan_grade, geo_region, employment_type,
            industry)
    )
    GROUP BY column_name, category
)
SELECT column_name, sum(n)::BIGINT AS n_values, count(category) AS n_categories,
    sum(share * share) AS herfindahl, max(share) AS top_share
FROM shares GROUP BY column_name
