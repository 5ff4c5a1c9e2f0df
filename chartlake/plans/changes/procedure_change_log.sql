-- The change feed of the procedures table, with one commit per day of arrival.
WITH winners AS (
    SELECT DISTINCT title, document_date, author_org, proc_id,
           (arrived_at AT TIME ZONE 'UTC')::DATE AS commit_day,
           max({'modified': file_modification_time, 'id': change_id}) OVER (
               PARTITION BY title, document_date, author_org, proc_id
               ORDER BY (arrived_at AT TIME ZONE 'UTC')::DATE) AS winner
    FROM procedure_feed
), steps AS (
    SELECT commit_day, winner.id AS new_id,
           lag(winner.id) OVER (
               PARTITION BY title, document_date, author_org, proc_id ORDER BY commit_day) AS old_id
    FROM winners
), images AS (
    SELECT commit_day, if(old_id IS NULL, 'insert', 'update_postimage') AS change_type,
           new_id AS change_id
    FROM steps WHERE new_id IS DISTINCT FROM old_id
    UNION ALL
    SELECT commit_day, 'update_preimage', old_id FROM steps WHERE new_id <> old_id
)
SELECT DISTINCT commit_day, change_type, title, document_date, author_org, proc_id, change_id,
       file_modification_time, data_type, proc_code, proc_date, proc_status
FROM images JOIN procedure_feed USING (change_id)
