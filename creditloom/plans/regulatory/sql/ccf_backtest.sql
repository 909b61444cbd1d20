-- Realised against assumed conversion factors by year and product.
WITH statements AS (
    SELECT DISTINCT ON (account_id, statement_date) * FROM credit_lines
), drawn AS (
    SELECT *, credit_limit - current_balance AS room,
        CASE exposure_class WHEN 'retail_revolving' THEN 0.2 WHEN 'corporate_commitments' THEN 0.1
            WHEN 'retail_commitments' THEN 0.05 ELSE 0 END::DOUBLE AS lowest,
        list_position(['credit_card', 'line_of_credit', 'home_equity_line'], credit_type) AS product
    FROM statements WHERE credit_line_type IN ('revolving', 'loc') AND ead_ratio IS NOT NULL AND room > 0
)
SELECT year(statement_date)::INT AS year, credit_type, count(*) AS statements, sum(room) AS undrawn,
    sum(ead_ratio * credit_limit - current_balance) / undrawn AS ccf_realised,
    sum(greatest([0.75, 0.5, 0.6][product], lowest) * room) / undrawn AS ccf_typical,
    sum(greatest([0.85, 0.7, 0.8][product], lowest) * room) / undrawn AS ccf_stressed,
    ccf_realised > ccf_stressed + 1e-9 AS exceeds_stressed
FROM drawn GROUP BY 1, 2
