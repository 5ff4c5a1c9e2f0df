-- Per code, the completed procedures that are repeated within 720 hours.
WITH procedures AS (
    SELECT * FROM procedure_feed
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, proc_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
), done AS (
    SELECT DISTINCT patient_first_name, patient_last_name, patient_dob, proc_code, proc_date
    FROM procedures
    WHERE (patient_first_name || patient_last_name) IS NOT NULL AND patient_dob IS NOT NULL
      AND proc_status = 'completed' AND proc_date IS NOT NULL
), marked AS (
    SELECT *, lead(proc_date) OVER (
        PARTITION BY patient_first_name, patient_last_name, patient_dob, proc_code
        ORDER BY proc_date) <= proc_date + INTERVAL 720 HOURS AS repeated
    FROM done
)
SELECT proc_code, count(*) AS event_count,
       count(DISTINCT (patient_first_name, patient_last_name, patient_dob)) AS patients,
       count(*) FILTER (repeated) AS repeated_events, repeated_events / event_count AS repeat_rate
FROM marked GROUP BY proc_code
