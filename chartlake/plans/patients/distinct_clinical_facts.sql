-- One row per patient, code and time of observation.
WITH observations AS (
    SELECT * FROM observation_feed
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, obs_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
)
SELECT patient_first_name, patient_last_name, patient_dob, obs_code, obs_date,
       last(change_id ORDER BY file_modification_time, change_id) AS change_id,
       last(data_type ORDER BY file_modification_time, change_id) AS data_type,
       last(obs_value ORDER BY file_modification_time, change_id) AS obs_value,
       last(obs_unit ORDER BY file_modification_time, change_id) AS obs_unit,
       last(obs_status ORDER BY file_modification_time, change_id) AS obs_status,
       count(*) AS copies, count(DISTINCT author_org) AS organisations,
       count(DISTINCT (obs_value, obs_unit)) > 1 AS conflicting
FROM observations
WHERE (patient_first_name || patient_last_name) IS NOT NULL AND patient_dob IS NOT NULL
  AND obs_date IS NOT NULL
GROUP BY patient_first_name, patient_last_name, patient_dob, obs_code, obs_date
