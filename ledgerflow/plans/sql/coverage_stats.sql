-- Rows with workbook metrics and rows on defaults.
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
), chosen AS (
  SELECT * FROM d ORDER BY modification_time DESC, path, file_id LIMIT 1
), t AS (
  SELECT file_id, sheet_name, row_no, trim(mt_acct, ' ') AS account_num,
         CASE WHEN regexp_matches(regexp_replace(txn_amount, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(regexp_replace(txn_amount, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS amount,
         CASE WHEN regexp_matches(regexp_replace(emi_prop_decile, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(trunc(CAST(regexp_replace(emi_prop_decile, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE)) AS INTEGER) ELSE 0 END AS decile
  FROM txn_rows
), m AS (
  SELECT account_num, sum(amount) AS total_spends, count(*)::BIGINT AS n, max(decile)::INTEGER AS decile
  FROM t WHERE file_id = (SELECT file_id FROM chosen) GROUP BY account_num
), snap AS (
  SELECT a.account_num, a.user_id, coalesce(m.total_spends, 0.0) AS total_spends,
         coalesce(m.n, 0)::BIGINT AS number_of_transactions, coalesce(m.decile, -1)::INTEGER AS emi_prop_decile_count,
         (SELECT file_date FROM chosen) AS file_date
  FROM account_map a LEFT JOIN m ON a.account_num = m.account_num
  WHERE EXISTS (SELECT 1 FROM chosen WHERE NOT too_large)
)
SELECT count(*)::BIGINT AS total_users, sum(CASE WHEN emi_prop_decile_count >= 0 THEN 1 ELSE 0 END)::BIGINT AS users_in_excel, sum(CASE WHEN emi_prop_decile_count = -1 THEN 1 ELSE 0 END)::BIGINT AS users_not_in_excel FROM snap
