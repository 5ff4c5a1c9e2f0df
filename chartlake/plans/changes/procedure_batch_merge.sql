-- The procedures table after a backlog was merged into it, with the outcome per key.
WITH marked AS (
    SELECT *, arrived_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' AS was_stored FROM procedure_feed
)
SELECT * EXCLUDE (arrived_at, was_stored),
       CASE WHEN bool_and(was_stored) OVER same_key THEN 'untouched'
            WHEN NOT bool_or(was_stored) OVER same_key THEN 'inserted'
            WHEN was_stored THEN 'ignored'
            ELSE 'updated' END AS outcome
FROM marked
WINDOW same_key AS (PARTITION BY title, document_date, author_org, proc_id)
QUALIFY row_number() OVER (same_key ORDER BY file_modification_time DESC, change_id DESC) = 1
