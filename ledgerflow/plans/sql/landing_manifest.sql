-- Workbook drops directly in each landing folder.
SELECT folder, file_id, path, regexp_extract(path, '([^/]*)$', 1) AS name, modification_time, length
FROM landing_files, (SELECT unnest(['/mnt/landing/spend/', '/mnt/landing/loans/']) AS folder)
WHERE starts_with(path, folder) AND ends_with(path, '.xlsx')
  AND NOT contains(substr(path, length(folder) + 1), '/')
