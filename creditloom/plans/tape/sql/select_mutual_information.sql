-- Mutual information between default and the decile of each origination number.
WITH numbers AS (
    SELECT column_name, row_number() OVER ()::INT AS place FROM (DESCRIBE loan_tape) WHERE column_type = 'DOUBLE'
), cells AS (
    SELECT coalesce(loan_status IN ('Charged Off', 'Default'), false) AS defaulted,
        column_name, place, coalesce(text::DOUBLE, 0) AS value
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM loan_tape)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
        JOIN numbers USING (column_name)
        JOIN loan_tape USING (row_id)
    WHERE place <= 40
), sorted AS (
    SELECT column_name, list(value ORDER BY value) AS ascending, count(*) - 1 AS last FROM cells GROUP BY ALL
), edges AS (
    SELECT column_name, list_sort(list(DISTINCT below + last * tenth % 10 / 10 * (above - below))) AS edges
    FROM (
        SELECT *, ascending[last * tenth // 10 + 1] AS below, ascending[(last * tenth + 9) // 10 + 1] AS above
        FROM (SELECT *, unnest(generate_series(1, 9)) AS tenth FROM sorted)
    )
    GROUP BY ALL
), joint AS (
    SELECT column_name, place, len(list_filter(edges, lambda edge: edge < value)) AS bin, defaulted, count(*) AS n
    FROM cells JOIN edges USING (column_name) GROUP BY ALL
), terms AS (
    SELECT *, sum(n) OVER (PARTITION BY column_name) AS n_all, sum(n) OVER (PARTITION BY column_name, bin) AS n_bin,
        sum(n) OVER (PARTITION BY column_name, defaulted) AS n_class
    FROM joint
)
SELECT column_name AS feature, count(DISTINCT bin)::INT AS n_bins,
    sum(n / n_all * ln(n * n_all / (n_bin * n_class))) AS mutual_information,
    row_number() OVER (ORDER BY round(mutual_information, 10) DESC, place)::INT AS ranking, ranking <= 15 AS selected
FROM terms GROUP BY column_name, place
