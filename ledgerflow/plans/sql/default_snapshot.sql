-- Default row per mapping row for 2024-03-31.
SELECT account_num, user_id, 0.0::DOUBLE AS total_spends, 0::BIGINT AS number_of_transactions,
       -1::INTEGER AS emi_prop_decile_count, DATE '2024-03-31' AS file_date
FROM account_map
