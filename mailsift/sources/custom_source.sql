-- Landings of 2025 as the monthly source yields them, repeated deliveries kept.
SELECT file_id, path, landed_at, length, content
FROM mail_files
WHERE landed_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND landed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
