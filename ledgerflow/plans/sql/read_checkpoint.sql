-- Saved last date of the funnel job, NULL on a first run.
SELECT 'loan_funnel_daily' AS job,
       (SELECT max(CAST(last_processed_date AS DATE)) FROM ingest_checkpoint WHERE job = 'loan_funnel_daily') AS last_processed_date
