-- The patients that each two organisations have in common.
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
), treated AS (
    SELECT patient_first_name, patient_last_name, patient_dob, author_org,
           count(*) OVER (PARTITION BY author_org) AS patients
    FROM items
    WHERE (patient_first_name || patient_last_name) IS NOT NULL AND patient_dob IS NOT NULL
    GROUP BY patient_first_name, patient_last_name, patient_dob, author_org
)
SELECT a.author_org AS org_a, b.author_org AS org_b, count(*) AS patients_shared,
       a.patients AS patients_a, b.patients AS patients_b,
       count(*) / (a.patients + b.patients - count(*)) AS overlap
FROM treated a JOIN treated b USING (patient_first_name, patient_last_name, patient_dob)
WHERE a.author_org < b.author_org
GROUP BY a.author_org, b.author_org, a.patients, b.patients
