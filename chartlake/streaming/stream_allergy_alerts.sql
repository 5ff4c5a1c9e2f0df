-- Patients and codes that are active both as a medication and as an allergy.
SELECT patient_first_name, patient_last_name, patient_dob, obs_code,
       min(arrived_at) FILTER (data_type = 'MEDICATIONS') AS medication_seen_at,
       min(arrived_at) FILTER (data_type = 'ALLERGIES') AS allergy_seen_at,
       greatest(medication_seen_at, allergy_seen_at) AS alert_at
FROM observation_feed
WHERE (patient_first_name || patient_last_name) IS NOT NULL AND patient_dob IS NOT NULL
  AND obs_status = 'active'
GROUP BY patient_first_name, patient_last_name, patient_dob, obs_code
HAVING medication_seen_at IS NOT NULL AND allergy_seen_at IS NOT NULL
