-- Gold rows that are older than the newest issue of their document.
WITH observations AS (
    SELECT * FROM observation_feed
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, obs_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
), procedures AS (
    SELECT * FROM procedure_feed
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, proc_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
), items AS (
    SELECT 'observations' AS gold_table, obs_id AS item_id, obs_code AS item_code,
           obs_name AS item_name, obs_date AS item_date, *
    FROM observations
    UNION ALL BY NAME
    SELECT 'procedures' AS gold_table, proc_id AS item_id, proc_code AS item_code,
           proc_name AS item_name, proc_date AS item_date, *
    FROM procedures
)
SELECT gold_table, change_id, title, document_date, author_org, item_id, item_code,
       file_modification_time,
       max(file_modification_time) OVER (PARTITION BY title, document_date, author_org)
           AS reissued_at
FROM items
QUALIFY file_modification_time < reissued_at
