-- Funnel workbooks uploaded more than three days after their business date began.
WITH f AS (
  SELECT file_id, path, modification_time, length,
         try_strptime(nullif(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d')::DATE AS file_date
  FROM landing_files
  WHERE starts_with(path, '/mnt/landing/loans/') AND ends_with(path, '.xlsx')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '~$')
)
SELECT file_id, path, file_date, modification_time,
       (CAST(timezone('UTC', modification_time) AS DATE) - file_date)::INTEGER AS days_late
FROM f
WHERE file_date IS NOT NULL
  AND timezone('UTC', modification_time) > CAST(file_date AS TIMESTAMP) + INTERVAL 3 DAY
