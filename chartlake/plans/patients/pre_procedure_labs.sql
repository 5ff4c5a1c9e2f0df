-- Each procedure with the patient's labs of the 720 hours up to it.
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
)
SELECT p.change_id, proc_code, proc_date, count(o.change_id) AS lab_results,
       last(obs_code ORDER BY obs_date, o.change_id) AS last_lab_code,
       last(obs_value ORDER BY obs_date, o.change_id) AS last_lab_value,
       last(obs_unit ORDER BY obs_date, o.change_id) AS last_lab_unit,
       max(obs_date) AS last_lab_date
FROM procedures p LEFT JOIN observations o
  ON o.data_type = 'LAB_RESULTS' AND o.patient_first_name = p.patient_first_name
 AND o.patient_last_name = p.patient_last_name AND o.patient_dob = p.patient_dob
 AND obs_date BETWEEN proc_date - INTERVAL 720 HOURS AND proc_date
GROUP BY p.change_id, proc_code, proc_date
