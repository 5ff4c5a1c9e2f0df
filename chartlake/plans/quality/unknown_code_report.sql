-- Gold codes that the catalog lacks.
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
), spellings AS (
    SELECT gold_table, author_org, item_code, item_name, count(*) AS uses
    FROM items WHERE item_code NOT IN (SELECT code FROM code_catalog)
    GROUP BY ALL
)
SELECT gold_table, author_org, item_code, sum(uses)::BIGINT AS gold_rows,
       first(item_name ORDER BY uses DESC, item_name) FILTER (item_name IS NOT NULL) AS usual_name,
       (SELECT min_by(code, length(code)) FROM code_catalog
        WHERE code = repeat('0', length(code) - length(item_code)) || item_code) AS padded_code
FROM spellings
GROUP BY gold_table, author_org, item_code
