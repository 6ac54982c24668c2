-- Paths dropped more than once.
SELECT path, count(*)::BIGINT AS uploads, min(modification_time) AS first_upload, max(modification_time) AS last_upload
FROM landing_files GROUP BY path HAVING count(*) > 1
