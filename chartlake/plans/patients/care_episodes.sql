-- Each patient's documents, grouped wherever no more than 720 hours lie between them.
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
), paused AS (
    SELECT *, document_date > lag(document_date) OVER (
        PARTITION BY patient_first_name, patient_last_name, patient_dob
        ORDER BY document_date) + INTERVAL 720 HOURS AS after_pause
    FROM items
    WHERE (patient_first_name || patient_last_name) IS NOT NULL AND patient_dob IS NOT NULL
      AND document_date IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (after_pause) OVER (
        PARTITION BY patient_first_name, patient_last_name, patient_dob
        ORDER BY document_date) AS episode
    FROM paused
)
SELECT patient_first_name, patient_last_name, patient_dob, episode::INTEGER AS episode_no,
       min(document_date) AS started_at, max(document_date) AS ended_at,
       count(*) FILTER (gold_table = 'observations') AS observation_rows,
       count(*) FILTER (gold_table = 'procedures') AS procedure_rows,
       count(DISTINCT author_org) AS organisations
FROM numbered GROUP BY ALL
