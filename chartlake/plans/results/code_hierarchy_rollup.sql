-- Gold rows and patients at and below each catalog code.
WITH RECURSIVE observations AS (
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
), covered AS (
    SELECT code, code AS item_code FROM code_catalog
    UNION
    SELECT covered.code, child.code
    FROM covered JOIN code_catalog child ON child.parent_code = covered.item_code
)
SELECT code, count(DISTINCT item_code) AS codes_covered,
       count(*) FILTER (gold_table = 'observations') AS observation_rows,
       count(*) FILTER (gold_table = 'procedures') AS procedure_rows,
       count(DISTINCT (patient_first_name, patient_last_name, patient_dob)) FILTER (
           (patient_first_name || patient_last_name) IS NOT NULL AND patient_dob IS NOT NULL
       ) AS patients
FROM covered LEFT JOIN items USING (item_code)
GROUP BY code
