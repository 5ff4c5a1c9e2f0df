-- Null, JSON and distinct counts per organisation and column.
WITH observations AS (
    SELECT * FROM observation_feed
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, obs_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
), texts AS (
    SELECT COLUMNS(*)::VARCHAR FROM observations
)
SELECT author_org, column_name, count(*) AS total_rows,
       count(*) FILTER (cell IS NULL) AS null_rows,
       count(*) FILTER (left(cell, 1) IN ('[', '{')) AS json_rows,
       count(DISTINCT cell) AS distinct_values
FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    title, patient_first_name, patient_last_name, patient_gender, patient_dob, patient_street,
    patient_city, patient_zip, document_date, section_code, obs_date, obs_value, obs_unit, obs_id))
GROUP BY author_org, column_name
