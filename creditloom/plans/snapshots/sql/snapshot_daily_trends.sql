-- Daily and month-to-date movement of the snapshot history.
WITH kept AS (
    SELECT * FROM snapshot_feed
    WHERE snapshot_date IS NOT NULL AND loan_id <> ''
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, loan_id ORDER BY processing_timestamp DESC NULLS LAST,
        row_id) = 1
), lives AS (
    SELECT loan_id, min(snapshot_date) AS opened, min(snapshot_date) FILTER (default_flag = 1) AS defaulted,
        min(snapshot_date) FILTER (status_final = 'Closed') AS closed
    FROM kept GROUP BY loan_id
)
SELECT snapshot_date, count(*) AS loans, coalesce(sum(loan_amnt), 0) AS exposure,
    count(*) FILTER (default_flag = 1) / count(*) AS default_rate,
    count(*) FILTER (snapshot_date = opened) AS new_loans,
    count(*) FILTER (snapshot_date = defaulted) AS new_defaults,
    count(*) FILTER (snapshot_date = closed) AS new_closures,
    (sum(new_loans) OVER so_far)::BIGINT AS new_loans_mtd,
    (sum(new_defaults) OVER so_far)::BIGINT AS new_defaults_mtd,
    (sum(new_closures) OVER so_far)::BIGINT AS new_closures_mtd
FROM kept JOIN lives USING (loan_id)
GROUP BY snapshot_date
WINDOW so_far AS (PARTITION BY last_day(snapshot_date) ORDER BY snapshot_date)
