-- One row per day and loan, with lifecycle dates. The streamed history must equal it too.
WITH kept AS (
    SELECT * FROM snapshot_feed
    WHERE snapshot_date IS NOT NULL AND loan_id <> ''
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, loan_id ORDER BY processing_timestamp DESC NULLS LAST,
        row_id) = 1
), dated AS (
    SELECT *, if(count(DISTINCT snapshot_date) OVER () >= 2, snapshot_date, NULL) AS day FROM kept
)
SELECT snapshot_date, loan_id, row_id, processing_timestamp, default_flag, status_final, loan_amnt, batch_id,
    coalesce(min(day) OVER loan, origination_date) AS origination_date,
    coalesce(min(day) FILTER (default_flag = 1) OVER loan, default_date) AS default_date,
    coalesce(min(day) FILTER (status_final = 'Closed') OVER loan, closure_date) AS closure_date
FROM dated
WINDOW loan AS (PARTITION BY loan_id)
