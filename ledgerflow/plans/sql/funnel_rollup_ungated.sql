-- Every dated customer-level line rolled up per loan, without gate or merge.
WITH f AS (
  SELECT file_id, path, modification_time, length,
         try_strptime(nullif(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), ''), '%Y-%m-%d')::DATE AS file_date
  FROM landing_files
  WHERE starts_with(path, '/mnt/landing/loans/') AND ends_with(path, '.xlsx')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '~$')
), lines AS (
  SELECT coalesce(regexp_replace(r.source, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'nan') || '_' ||
         coalesce(regexp_replace(r.customer_id, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'nan') AS loan_id,
         f.file_date, f.path, f.modification_time, r.file_id, r.row_no, r.booked_amount, r.booked_status, r.booking_timestamp,
         CASE WHEN lower(trim(r.get_otp, ' ')) IN ('1', '1.0', 'true', 'yes') THEN f.file_date END AS get_otp,
         CASE WHEN lower(trim(r.login_otp_sent, ' ')) IN ('1', '1.0', 'true', 'yes') THEN f.file_date END AS login_otp_sent,
         CASE WHEN lower(trim(r.login_otp_validated, ' ')) IN ('1', '1.0', 'true', 'yes') THEN f.file_date END AS login_otp_validated,
         CASE WHEN lower(trim(r.loan_account_details_filled, ' ')) IN ('1', '1.0', 'true', 'yes') THEN f.file_date END AS loan_account_details_filled,
         CASE WHEN lower(trim(r.kfs_agree_cta_clicked, ' ')) IN ('1', '1.0', 'true', 'yes') THEN f.file_date END AS kfs_agree_cta_clicked,
         CASE WHEN lower(trim(r.loan_summary_page_view, ' ')) IN ('1', '1.0', 'true', 'yes') THEN f.file_date END AS loan_summary_page_view,
         CASE WHEN lower(trim(r.loan_summary_page_proceedcta, ' ')) IN ('1', '1.0', 'true', 'yes') THEN f.file_date END AS loan_summary_page_proceedcta,
         CASE WHEN lower(trim(r.consent_otp_sent, ' ')) IN ('1', '1.0', 'true', 'yes') THEN f.file_date END AS consent_otp_sent,
         CASE WHEN lower(trim(r.consent_otp_validated, ' ')) IN ('1', '1.0', 'true', 'yes') THEN f.file_date END AS consent_otp_validated,
         CASE WHEN lower(trim(r.bookings, ' ')) IN ('1', '1.0', 'true', 'yes') THEN f.file_date END AS bookings
  FROM loan_rows r JOIN f USING (file_id)
  WHERE f.file_date IS NOT NULL
    AND lower(regexp_replace(r.sheet_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'customer level'
)
SELECT loan_id, max(file_date) AS file_date,
       min(get_otp) AS get_otp, min(login_otp_sent) AS login_otp_sent, min(login_otp_validated) AS login_otp_validated,
       min(loan_account_details_filled) AS loan_account_details_filled, min(kfs_agree_cta_clicked) AS kfs_agree_cta_clicked,
       min(loan_summary_page_view) AS loan_summary_page_view, min(loan_summary_page_proceedcta) AS loan_summary_page_proceedcta,
       min(consent_otp_sent) AS consent_otp_sent, min(consent_otp_validated) AS consent_otp_validated, min(bookings) AS bookings,
       max(booked_amount) AS booked_amount, max(booked_status) AS booked_status, max(booking_timestamp) AS booking_timestamp
FROM lines GROUP BY loan_id
