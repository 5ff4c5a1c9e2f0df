-- The changes to the observations table since the start of 2024.
WITH observations AS (
    SELECT * FROM observation_feed
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, obs_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
), synced AS (
    SELECT * FROM observation_feed
    WHERE arrived_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, obs_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
)
SELECT if(s.change_id IS NULL, 'insert', 'update_postimage') AS change_type,
       o.* EXCLUDE (arrived_at)
FROM observations o LEFT JOIN synced s
  ON o.title IS NOT DISTINCT FROM s.title AND o.document_date IS NOT DISTINCT FROM s.document_date
 AND o.author_org IS NOT DISTINCT FROM s.author_org AND o.obs_id IS NOT DISTINCT FROM s.obs_id
WHERE o.change_id IS DISTINCT FROM s.change_id
UNION ALL
SELECT 'update_preimage', * EXCLUDE (arrived_at)
FROM synced WHERE change_id NOT IN (SELECT change_id FROM observations)
