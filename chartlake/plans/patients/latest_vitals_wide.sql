-- Each patient's latest vital signs in standard units.
WITH observations AS (
    SELECT * FROM observation_feed
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, obs_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
), readings AS (
    SELECT *, obs_code || ' ' || coalesce(to_unit, obs_unit) AS vital,
           if(regexp_full_match(obs_value, '-?[0-9]+(\.[0-9]+)?'), obs_value, NULL)::DOUBLE
               * coalesce(factor, 1) + coalesce(shift, 0) AS amount
    FROM observations LEFT JOIN unit_rules ON obs_unit = from_unit
)
SELECT patient_first_name, patient_last_name, patient_dob,
       last(amount ORDER BY obs_date, change_id) FILTER (vital = '900001-1 mm[Hg]') AS systolic,
       last(amount ORDER BY obs_date, change_id) FILTER (vital = '900002-2 mm[Hg]') AS diastolic,
       last(amount ORDER BY obs_date, change_id) FILTER (vital = '900003-3 /min') AS pulse,
       last(amount ORDER BY obs_date, change_id) FILTER (vital = '900005-5 kg') AS weight_kg,
       last(amount ORDER BY obs_date, change_id) FILTER (vital = '900006-6 cm') AS height_cm,
       weight_kg / (height_cm / 100) ** 2 AS bmi, max(obs_date) AS last_measured
FROM readings
WHERE (patient_first_name || patient_last_name) IS NOT NULL AND patient_dob IS NOT NULL
  AND obs_date IS NOT NULL AND amount > 0
  AND vital IN ('900001-1 mm[Hg]', '900002-2 mm[Hg]', '900003-3 /min', '900005-5 kg', '900006-6 cm')
GROUP BY patient_first_name, patient_last_name, patient_dob
