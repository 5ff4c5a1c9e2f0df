-- Each sender's loads, grouped wherever no more than 30 minutes lie between them.
WITH sent AS (
    SELECT if(file_path LIKE '%/%/%/%', split_part(file_path, '/', 3), NULL) AS sender,
           load_datetime, file_size
    FROM bronze_files
), paused AS (
    SELECT *, load_datetime > lag(load_datetime) OVER (
        PARTITION BY sender ORDER BY load_datetime) + INTERVAL 30 MINUTES AS after_pause
    FROM sent
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY sender ORDER BY load_datetime) AS session_no
    FROM paused
)
SELECT sender, min(load_datetime) AS started_at, max(load_datetime) AS ended_at,
       count(*) AS loads, sum(file_size)::BIGINT AS total_bytes
FROM numbered GROUP BY sender, session_no
