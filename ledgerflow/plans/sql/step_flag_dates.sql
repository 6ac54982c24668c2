-- Every step-flag text, whether it means reached, and its cell count.
WITH cells AS (
  SELECT unnest([get_otp, login_otp_sent, login_otp_validated, loan_account_details_filled,
                 kfs_agree_cta_clicked, loan_summary_page_view, loan_summary_page_proceedcta,
                 consent_otp_sent, consent_otp_validated, bookings]) AS flag
  FROM loan_rows
)
SELECT flag, coalesce(lower(trim(flag, ' ')) IN ('1', '1.0', 'true', 'yes'), false) AS reached,
       count(*)::BIGINT AS cells
FROM cells GROUP BY flag
