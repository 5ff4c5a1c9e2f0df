-- Every insert, delete and update image of the bronze table.
WITH edits AS (
    SELECT e.*, f.file_path,
           count(*) FILTER (edit_kind = 'DELETE') OVER earlier AS earlier_deletes,
           if(count(*) OVER earlier = 0, f.value, last_value(new_value) OVER earlier) AS old_value
    FROM bronze_edits e JOIN bronze_files f USING (load_id)
    WHERE edit_kind IN ('UPDATE', 'DELETE')
    WINDOW earlier AS (
        PARTITION BY load_id ORDER BY edited_at, edit_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT load_id, NULL::BIGINT AS edit_id, 'insert' AS change_type, load_datetime AS changed_at,
       file_path, value
FROM bronze_files
UNION ALL
SELECT load_id, edit_id, if(edit_kind = 'DELETE', 'delete', 'update_preimage'), edited_at,
       file_path, old_value
FROM edits WHERE earlier_deletes = 0
UNION ALL
SELECT load_id, edit_id, 'update_postimage', edited_at, file_path, new_value
FROM edits WHERE earlier_deletes = 0 AND edit_kind = 'UPDATE'
