-- Column name each header binds to: alias prefixes first, then the general rule.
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
