-- Load or skip, per dated funnel workbook, against the saved date.
WITH f AS (
  SELECT file_id, path, modification_time, length,
         try_strptime(nullif(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d')::DATE AS file_date
  FROM landing_files
  WHERE starts_with(path, '/mnt/landing/loans/') AND ends_with(path, '.xlsx')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '~$')
), w AS (
  SELECT max(CAST(last_processed_date AS DATE)) AS w FROM ingest_checkpoint WHERE job = 'loan_funnel_daily'
)
SELECT file_id, path, file_date,
       CASE WHEN w.w IS NULL OR file_date > w.w THEN 'load' ELSE 'skip' END AS action
FROM f, w WHERE file_date IS NOT NULL
