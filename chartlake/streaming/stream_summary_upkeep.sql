-- The current observations, counted by organisation, type and status.
WITH observations AS (
    SELECT * FROM observation_feed
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, obs_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
)
SELECT author_org, data_type, obs_status, count(*) AS gold_rows, count(obs_value) AS valued_rows
FROM observations GROUP BY ALL
