-- Every spend workbook with its 20 MiB check.
SELECT file_id, path, length, length > 20971520 AS too_large
FROM landing_files WHERE starts_with(path, '/mnt/landing/spend/') AND ends_with(path, '.xlsx')
