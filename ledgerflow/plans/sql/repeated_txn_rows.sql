-- Spend lines repeated within a sheet.
SELECT file_id, sheet_name, mt_acct, txn_amount, emi_prop_decile, count(*)::BIGINT AS copies,
       count(DISTINCT row_no)::BIGINT AS distinct_lines
FROM txn_rows GROUP BY ALL HAVING count(*) > 1
