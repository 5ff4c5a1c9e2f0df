-- Lab results by test, unit and month.
WITH observations AS (
    SELECT * FROM observation_feed
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, obs_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
), labs AS (
    SELECT *, date_trunc('month', obs_date AT TIME ZONE 'UTC')::DATE AS month_start,
           if(regexp_full_match(obs_value, '-?[0-9]+(\.[0-9]+)?'), obs_value, NULL)::DOUBLE
               AS amount
    FROM observations WHERE data_type = 'LAB_RESULTS'
)
SELECT obs_code, obs_unit, month_start, count(*) AS results,
       count(DISTINCT (patient_first_name, patient_last_name, patient_dob)) FILTER (
           (patient_first_name || patient_last_name) IS NOT NULL AND patient_dob IS NOT NULL
       ) AS patients,
       count(amount) AS numeric_results, min(amount) AS min_value, avg(amount) AS mean_value,
       median(amount) AS median_value, max(amount) AS max_value
FROM labs
GROUP BY obs_code, obs_unit, month_start
