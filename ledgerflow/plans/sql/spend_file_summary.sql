-- Per spend workbook: lines, distinct accounts, junk cells and spend.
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
), t AS (
  SELECT file_id, count(*) AS lines, count(DISTINCT trim(mt_acct, ' ')) AS accounts,
         sum(CASE WHEN coalesce(regexp_matches(regexp_replace(txn_amount, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false) THEN 0 ELSE 1 END) AS junk_amounts,
         sum(CASE WHEN coalesce(regexp_matches(regexp_replace(emi_prop_decile, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'), false) THEN 0 ELSE 1 END) AS junk_deciles,
         sum(CASE WHEN regexp_matches(regexp_replace(txn_amount, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  THEN CAST(regexp_replace(txn_amount, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END) AS total_spends
  FROM txn_rows GROUP BY file_id
)
SELECT d.file_id, d.path, d.file_date, d.too_large,
       coalesce(t.lines, 0)::BIGINT AS lines, coalesce(t.accounts, 0)::BIGINT AS accounts,
       coalesce(t.junk_amounts, 0)::BIGINT AS junk_amounts, coalesce(t.junk_deciles, 0)::BIGINT AS junk_deciles,
       coalesce(t.total_spends, 0.0) AS total_spends
FROM d LEFT JOIN t USING (file_id)
