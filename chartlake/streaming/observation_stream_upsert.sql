-- The newest change of each observation. The job adds insert_date, the time of processing.
SELECT * EXCLUDE (arrived_at)
FROM observation_feed
QUALIFY row_number() OVER (
    PARTITION BY title, document_date, author_org, obs_id
    ORDER BY file_modification_time DESC, change_id DESC) = 1
