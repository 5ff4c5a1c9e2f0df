-- Each patient's dated gold rows, numbered in time order.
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
)
SELECT patient_first_name, patient_last_name, patient_dob, row_number() OVER in_time AS event_no,
       item_date AS event_time, gold_table, change_id, data_type, item_code,
       (epoch_us(item_date) - lag(epoch_us(item_date)) OVER in_time) // 1000000
           AS seconds_since_previous
FROM items
WHERE (patient_first_name || patient_last_name) IS NOT NULL AND patient_dob IS NOT NULL
  AND item_date IS NOT NULL
WINDOW in_time AS (
    PARTITION BY patient_first_name, patient_last_name, patient_dob
    ORDER BY item_date, gold_table, change_id)
