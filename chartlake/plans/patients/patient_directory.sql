-- One row per patient with the newest known details.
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
), ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY file_modification_time DESC, gold_table, change_id DESC) AS age
    FROM items
    WHERE (patient_first_name || patient_last_name) IS NOT NULL AND patient_dob IS NOT NULL
)
SELECT patient_first_name, patient_last_name, patient_dob,
       first(patient_gender ORDER BY age) FILTER (patient_gender IS NOT NULL) AS patient_gender,
       first(patient_street ORDER BY age) FILTER (patient_street IS NOT NULL) AS patient_street,
       first(patient_city ORDER BY age) FILTER (patient_street IS NOT NULL) AS patient_city,
       first(patient_state ORDER BY age) FILTER (patient_street IS NOT NULL) AS patient_state,
       first(patient_zip ORDER BY age) FILTER (patient_street IS NOT NULL) AS patient_zip,
       count(DISTINCT (title, document_date, author_org)) AS documents,
       count(DISTINCT author_org) AS organisations,
       min(document_date) AS first_document, max(document_date) AS last_document
FROM ranked
GROUP BY patient_first_name, patient_last_name, patient_dob
