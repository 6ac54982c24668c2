-- The newest spend workbook by upload time.
SELECT file_id, path, modification_time, length, length > 20971520 AS too_large
FROM landing_files WHERE starts_with(path, '/mnt/landing/spend/') AND ends_with(path, '.xlsx')
ORDER BY modification_time DESC, path, file_id LIMIT 1
