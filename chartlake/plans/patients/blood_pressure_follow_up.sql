-- Each patient's first high systolic reading, and the last reading of the next 2160 hours.
WITH observations AS (
    SELECT * FROM observation_feed
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, obs_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
), readings AS (
    SELECT patient_first_name, patient_last_name, patient_dob, obs_date,
           max(if(regexp_full_match(obs_value, '-?[0-9]+(\.[0-9]+)?'), obs_value, NULL)::DOUBLE)
               AS amount
    FROM observations
    WHERE (patient_first_name || patient_last_name) IS NOT NULL AND patient_dob IS NOT NULL
      AND obs_code = '900001-1' AND obs_unit IN ('mm[Hg]', 'mmHg') AND obs_date IS NOT NULL
    GROUP BY ALL HAVING amount IS NOT NULL
), cohort AS (
    SELECT patient_first_name, patient_last_name, patient_dob,
           min(obs_date) AS index_date, min_by(amount, obs_date) AS index_value
    FROM readings WHERE amount >= 140 GROUP BY ALL
), followed AS (
    SELECT c.*, max(obs_date) AS follow_up_date, max_by(amount, obs_date) AS follow_up_value
    FROM cohort c LEFT JOIN readings r
      ON r.patient_first_name = c.patient_first_name AND r.patient_last_name = c.patient_last_name
     AND r.patient_dob = c.patient_dob
     AND obs_date > index_date AND obs_date <= index_date + INTERVAL 2160 HOURS
    GROUP BY ALL
)
SELECT *, CASE WHEN follow_up_value IS NULL THEN 'no_follow_up'
               WHEN follow_up_value < 140 THEN 'controlled'
               ELSE 'uncontrolled' END AS outcome
FROM followed
