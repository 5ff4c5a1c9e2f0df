-- The medications whose latest report says active.
WITH observations AS (
    SELECT * FROM observation_feed
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, obs_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
)
SELECT patient_first_name, patient_last_name, patient_dob, obs_code, obs_name, author_org,
       obs_value AS dose, document_date AS reported_at,
       min(obs_date) OVER drug AS first_started, count(*) OVER drug AS reports
FROM observations
WHERE (patient_first_name || patient_last_name) IS NOT NULL AND patient_dob IS NOT NULL
  AND data_type = 'MEDICATIONS'
WINDOW drug AS (PARTITION BY patient_first_name, patient_last_name, patient_dob, obs_code)
QUALIFY row_number() OVER (drug ORDER BY document_date DESC NULLS LAST, change_id DESC) = 1
    AND obs_status = 'active'
