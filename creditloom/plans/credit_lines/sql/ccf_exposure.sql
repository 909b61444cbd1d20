-- Typical and stressed exposure of each revolving statement.
WITH statements AS (
    SELECT DISTINCT ON (account_id, statement_date) * FROM credit_lines
), floored AS (
    SELECT *, CASE exposure_class WHEN 'retail_revolving' THEN 0.2 WHEN 'corporate_commitments' THEN 0.1
        WHEN 'retail_commitments' THEN 0.05 ELSE 0 END::DOUBLE AS lowest,
        list_position(['credit_card', 'line_of_credit', 'home_equity_line'], credit_type) AS product
    FROM statements WHERE credit_line_type IN ('revolving', 'loc')
)
SELECT account_id, statement_date,
    if(credit_limit - current_balance IS NULL, NULL, greatest(credit_limit - current_balance, 0)) AS undrawn,
    greatest([0.75, 0.5, 0.6][product], lowest) AS ccf_typical,
        greatest([0.85, 0.7, 0.8][product], lowest) AS ccf_stressed,
    current_balance + ccf_typical * undrawn AS ead_typical, current_balance + ccf_stressed * undrawn AS ead_stressed
FROM floored
