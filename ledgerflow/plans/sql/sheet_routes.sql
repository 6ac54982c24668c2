-- Route of every sheet of files under the funnel folder.
SELECT DISTINCT h.file_id, h.sheet_name,
       CASE WHEN lower(regexp_replace(h.sheet_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('customer level', 'funnel')
            THEN lower(regexp_replace(h.sheet_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) END AS route
FROM sheet_headers h WHERE h.file_id IN (SELECT file_id FROM landing_files WHERE starts_with(path, '/mnt/landing/loans/'))
