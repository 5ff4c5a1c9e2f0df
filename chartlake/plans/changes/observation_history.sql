-- The successive states of each observation with their periods.
WITH issues AS (
    SELECT *, [obs_code, obs_value, obs_unit, obs_status] AS state FROM observation_feed
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, obs_id, file_modification_time
        ORDER BY change_id DESC) = 1
), starts AS (
    SELECT * FROM issues
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY title, document_date, author_org, obs_id ORDER BY file_modification_time)
)
SELECT title, document_date, author_org, obs_id,
       (row_number() OVER in_time)::INTEGER AS version_no,
       obs_code, obs_value, obs_unit, obs_status,
       file_modification_time AS valid_from,
       lead(file_modification_time) OVER in_time AS valid_to,
       lead(file_modification_time) OVER in_time IS NULL AS is_current
FROM starts
WINDOW in_time AS (
    PARTITION BY title, document_date, author_org, obs_id ORDER BY file_modification_time)
