-- Each lab result beside the previous one of its series.
WITH observations AS (
    SELECT * FROM observation_feed
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, obs_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
), points AS (
    SELECT change_id, patient_first_name, patient_last_name, patient_dob, obs_code, obs_unit,
           obs_date,
           if(regexp_full_match(obs_value, '-?[0-9]+(\.[0-9]+)?'), obs_value, NULL)::DOUBLE
               AS amount
    FROM observations
    WHERE (patient_first_name || patient_last_name) IS NOT NULL AND patient_dob IS NOT NULL
      AND data_type = 'LAB_RESULTS' AND obs_date IS NOT NULL AND amount IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (
        PARTITION BY patient_first_name, patient_last_name, patient_dob, obs_code, obs_unit,
                     obs_date)
), paired AS (
    SELECT *, lag(amount) OVER series AS previous_amount, lag(obs_date) OVER series AS previous_date
    FROM points
    WINDOW series AS (
        PARTITION BY patient_first_name, patient_last_name, patient_dob, obs_code, obs_unit
        ORDER BY obs_date)
)
SELECT *, amount - previous_amount AS delta,
       coalesce(abs(delta) > abs(previous_amount) / 2, false) AS sudden
FROM paired
