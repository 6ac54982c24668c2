-- Day-month date of each spend workbook, in 2024; 2024-06-30 when unreadable.
WITH s AS (
  SELECT file_id, path, modification_time, length, length > 20971520 AS too_large,
         regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.xlsx$', '') AS stem
  FROM landing_files
  WHERE starts_with(path, '/mnt/landing/spend/') AND ends_with(path, '.xlsx')
), d AS (
  SELECT *, coalesce(
           CASE WHEN length(regexp_extract(stem, '([0-9]{1,2})([A-Za-z]{3,9})', 2)) = 3
                 AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                   lower(regexp_extract(stem, '([0-9]{1,2})([A-Za-z]{3,9})', 2))) > 0
                THEN try_strptime('2024-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                   lower(regexp_extract(stem, '([0-9]{1,2})([A-Za-z]{3,9})', 2))) AS VARCHAR), 2, '0')
                                  || '-' || lpad(regexp_extract(stem, '([0-9]{1,2})([A-Za-z]{3,9})', 1), 2, '0'), '%Y-%m-%d')::DATE
           END, DATE '2024-06-30') AS file_date
  FROM s
)
SELECT file_id, path, file_date FROM d
