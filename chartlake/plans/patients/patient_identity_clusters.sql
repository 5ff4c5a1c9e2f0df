-- Identity clusters by comparing all identities with each other and closing the links.
WITH RECURSIVE identities AS (
    SELECT min(change_id) AS identity_id,
           patient_first_name, patient_last_name, patient_dob, patient_street
    FROM observation_feed GROUP BY ALL
), links AS (
    SELECT a.identity_id AS here, b.identity_id AS there
    FROM identities a JOIN identities b
      ON if(lower(a.patient_first_name) = lower(b.patient_first_name), 1, 0)
       + if(lower(a.patient_last_name) = lower(b.patient_last_name), 1, 0)
       + if(a.patient_dob = b.patient_dob, 1, 0)
       + if(lower(a.patient_street) = lower(b.patient_street), 1, 0) >= 3
), reach AS (
    SELECT identity_id, identity_id AS reached FROM identities
    UNION
    SELECT identity_id, there FROM reach JOIN links ON reached = here
), clusters AS (
    SELECT identity_id, min(reached) AS cluster_id, count(*) AS cluster_size
    FROM reach GROUP BY identity_id
)
SELECT * FROM identities JOIN clusters USING (identity_id)
