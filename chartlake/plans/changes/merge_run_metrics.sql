-- What each daily merge of the observations table received and did.
WITH days AS (
    SELECT title, document_date, author_org, obs_id,
           (arrived_at AT TIME ZONE 'UTC')::DATE AS run_day,
           max([epoch_us(file_modification_time), change_id]) AS best,
           count(*) AS received, count(*) - count(DISTINCT change_id) AS repeats
    FROM observation_feed GROUP BY ALL
), compared AS (
    SELECT *, max(best) OVER (
        PARTITION BY title, document_date, author_org, obs_id ORDER BY run_day
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM days
), runs AS (
    SELECT run_day, sum(received)::BIGINT AS received_rows, sum(repeats)::BIGINT AS repeated_rows,
           count(*) FILTER (earlier IS NULL) AS inserted_keys,
           count(*) FILTER (best > earlier) AS updated_keys,
           count(*) FILTER (best <= earlier) AS ignored_keys
    FROM compared GROUP BY run_day
)
SELECT *, (sum(inserted_keys) OVER (ORDER BY run_day))::BIGINT AS table_rows FROM runs
