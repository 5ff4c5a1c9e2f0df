-- Results as numbers in standard units, flagged against the normal range.
WITH observations AS (
    SELECT * FROM observation_feed
    QUALIFY row_number() OVER (
        PARTITION BY title, document_date, author_org, obs_id
        ORDER BY file_modification_time DESC, change_id DESC) = 1
), parts AS (
    SELECT *, regexp_extract(obs_value, '^([<>]=?)? *(-?[0-9]+(?:\.[0-9]+)?)$', ['sign', 'digits'])
        AS part
    FROM observations WHERE data_type IN ('VITAL_SIGNS', 'LAB_RESULTS')
), converted AS (
    SELECT change_id, obs_code, obs_value,
           if(part.digits <> '', coalesce(nullif(part.sign, ''), '='), NULL) AS comparator,
           nullif(part.digits, '')::DOUBLE * coalesce(factor, 1) + coalesce(shift, 0) AS amount,
           coalesce(to_unit, obs_unit) AS unit
    FROM parts LEFT JOIN unit_rules ON obs_unit = from_unit
)
SELECT converted.*,
       CASE WHEN NOT coalesce(comparator = '=' AND unit = standard_unit, false) THEN NULL
            WHEN amount < normal_low THEN 'low'
            WHEN amount > normal_high THEN 'high'
            ELSE 'normal' END AS flag
FROM converted LEFT JOIN code_catalog ON obs_code = code
