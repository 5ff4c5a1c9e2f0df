-- What each half-yearly commit changed in the procedures table.
WITH changes AS (
    SELECT DISTINCT
        1 + (arrived_at >= TIMESTAMPTZ '2023-07-01 00:00:00+00')::BIGINT
          + (arrived_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00')::BIGINT
          + (arrived_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00')::BIGINT AS commit_version,
        * EXCLUDE (arrived_at)
    FROM procedure_feed
), states AS (
    SELECT DISTINCT commit_version, title, document_date, author_org, proc_id,
           (max({'at': file_modification_time, 'id': change_id}) OVER so_far).id AS new_id
    FROM changes
    WINDOW so_far AS (PARTITION BY title, document_date, author_org, proc_id ORDER BY commit_version)
), steps AS (
    SELECT commit_version, new_id, lag(new_id) OVER so_far AS old_id
    FROM states
    WINDOW so_far AS (PARTITION BY title, document_date, author_org, proc_id ORDER BY commit_version)
), images AS (
    SELECT commit_version, 'insert' AS change_type, new_id AS id FROM steps WHERE old_id IS NULL
    UNION ALL
    SELECT commit_version, 'update_preimage', old_id FROM steps WHERE old_id != new_id
    UNION ALL
    SELECT commit_version, 'update_postimage', new_id FROM steps WHERE old_id != new_id
)
SELECT images.commit_version, change_type, changes.* EXCLUDE (commit_version)
FROM images JOIN changes ON changes.change_id = images.id
