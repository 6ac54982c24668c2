-- Drops no job may load, one row per reason.
WITH f AS (
  SELECT file_id, path, modification_time, length,
         try_strptime(nullif(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d')::DATE AS file_date
  FROM landing_files
  WHERE starts_with(path, '/mnt/landing/loans/') AND ends_with(path, '.xlsx')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '~$')
)
SELECT file_id, path, 'not_xlsx' AS reason FROM landing_files WHERE NOT ends_with(path, '.xlsx')
UNION ALL
SELECT file_id, path, 'lock_file' FROM landing_files WHERE starts_with(regexp_extract(path, '([^/]*)$', 1), '~$')
UNION ALL
SELECT file_id, path, 'no_date' FROM f WHERE file_date IS NULL
UNION ALL
SELECT file_id, path, 'too_large' FROM landing_files
WHERE starts_with(path, '/mnt/landing/spend/') AND ends_with(path, '.xlsx') AND length > 20971520
