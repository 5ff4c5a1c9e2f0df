-- The procedures in the newest issue of each document.
WITH procedures AS (
    SELECT * FROM procedure_feed
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, proc_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
)
SELECT * EXCLUDE (arrived_at) FROM procedures
QUALIFY file_modification_time = max(file_modification_time) OVER (
    PARTITION BY title, document_date, author_org)
