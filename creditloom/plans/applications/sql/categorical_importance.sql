-- Categories ranked by the variance of the default rate across their values.
WITH scored AS (
    SELECT *,
        CASE WHEN loan_status = 'Default' THEN 1 ELSE 0 END AS default_flag
    FROM applications
), categories AS (
    SELECT column_name, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
        avg(default_flag) - (SELECT avg(default_flag) FROM scored) AS excess
    FROM scored UNPIVOT (category FOR column_name IN (
        person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file, geo_region, employment_type, industry
    ))
    GROUP BY column_name, category
)
SELECT column_name, count(*) AS n_categories, sum(share * excess * excess) AS importance,
    row_number() OVER (ORDER BY round(importance, 12) DESC, column_name)::INT AS ranking
FROM categories GROUP BY column_name HAVING n_categories <= 20
QUALIFY ranking <= 10
