-- The merge keys that stand for more than one entry.
WITH marked AS (
    SELECT *, file_modification_time = max(file_modification_time) OVER (
        PARTITION BY title, document_date, author_org, obs_id) AS tied
    FROM observation_feed
)
SELECT title, document_date, author_org, obs_id,
       count(DISTINCT (patient_first_name, patient_last_name, patient_dob)) AS identities,
       count(DISTINCT (patient_first_name, patient_last_name, patient_dob, obs_code, obs_date))
           AS entries,
       count(DISTINCT change_id) AS changes,
       count(DISTINCT change_id) FILTER (tied) AS tied_changes,
       max(change_id) FILTER (tied) AS winner_change_id
FROM marked
GROUP BY title, document_date, author_org, obs_id
HAVING entries >= 2
