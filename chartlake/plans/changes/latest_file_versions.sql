-- The newest load of each path, with counts of its loads.
SELECT file_path,
       last(load_id ORDER BY file_modification_time, load_id) AS latest_load_id,
       max(file_modification_time) AS file_modification_time,
       last(file_size ORDER BY file_modification_time, load_id) AS file_size,
       count(*) AS loads,
       count(DISTINCT file_modification_time) AS versions,
       count(DISTINCT value) AS contents,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM bronze_files other
           WHERE other.file_path = f.file_path AND other.load_datetime < f.load_datetime
             AND other.file_modification_time > f.file_modification_time)) AS late_loads
FROM bronze_files f
GROUP BY file_path
