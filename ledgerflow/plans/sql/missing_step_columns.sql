-- Step columns each customer-level sheet of a funnel file lacks.
WITH n AS (
WITH h AS (
  SELECT file_id, sheet_name, col_pos, header,
         lower(regexp_replace(header, '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g')) AS compact,
         regexp_replace(lower(regexp_replace(header, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[^\p{L}\p{N}_]+', '_', 'g') AS general
  FROM sheet_headers
)
SELECT file_id, sheet_name, col_pos, header,
       CASE WHEN header IS NULL THEN NULL
            WHEN starts_with(compact, 'customerid') THEN 'customer_id'
            WHEN starts_with(compact, 'bookedamount') THEN 'booked_amount'
            WHEN starts_with(compact, 'bookedstatus') THEN 'booked_status'
            WHEN starts_with(compact, 'bookingtimestamp') THEN 'booking_timestamp'
            ELSE general END AS column_name
FROM h
), sheets AS (
  SELECT n.file_id, n.sheet_name, list(n.column_name) AS names
  FROM n JOIN landing_files l USING (file_id)
  WHERE starts_with(l.path, '/mnt/landing/loans/')
    AND lower(regexp_replace(n.sheet_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'customer level'
  GROUP BY n.file_id, n.sheet_name
), steps AS (
  SELECT unnest(['get_otp', 'login_otp_sent', 'login_otp_validated', 'loan_account_details_filled',
                 'kfs_agree_cta_clicked', 'loan_summary_page_view', 'loan_summary_page_proceedcta',
                 'consent_otp_sent', 'consent_otp_validated', 'bookings']) AS step
)
SELECT file_id, sheet_name, step FROM sheets, steps WHERE NOT list_contains(names, step)
