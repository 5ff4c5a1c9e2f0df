-- Labs taken in the 48 hours after a procedure at the same organisation.
SELECT DISTINCT patient_first_name, patient_last_name, patient_dob, author_org,
       proc_code, proc_date, obs_code, obs_date,
       (epoch_us(obs_date) - epoch_us(proc_date)) // 60000000 AS minutes_after
FROM procedure_feed p JOIN observation_feed o
     USING (patient_first_name, patient_last_name, patient_dob, author_org)
WHERE o.data_type = 'LAB_RESULTS'
  AND obs_date > proc_date AND obs_date <= proc_date + INTERVAL 48 HOURS
