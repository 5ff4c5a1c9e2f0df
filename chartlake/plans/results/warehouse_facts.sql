-- The facts of the star schema with their members' columns, but without the surrogate keys.
WITH items AS (
    SELECT 'observations' AS gold_table, obs_id AS item_id, obs_code AS item_code,
           obs_date AS item_date, *
    FROM observation_feed
    UNION ALL BY NAME
    SELECT 'procedures' AS gold_table, proc_id AS item_id, proc_code AS item_code,
           proc_date AS item_date, *
    FROM procedure_feed
), facts AS (
    SELECT *, patient_first_name || patient_last_name || patient_dob IS NOT NULL AS known
    FROM items
    QUALIFY row_number() OVER (
        PARTITION BY gold_table, title, document_date, author_org, item_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
)
SELECT gold_table, change_id, data_type, item_date,
       if(known, patient_first_name, NULL) AS patient_first_name,
       if(known, patient_last_name, NULL) AS patient_last_name,
       if(known, patient_dob, NULL) AS patient_dob,
       author_org, item_code, kind AS code_kind, display_name AS code_name
FROM facts LEFT JOIN code_catalog ON code = item_code
