-- Landing volume per top folder and UTC landing month: delivered rows, distinct files,
-- bytes of the distinct files and unreadable files.
WITH f AS (
    SELECT *, split_part(path, '/', 1) AS mailbox, date_trunc('month', landed_at AT TIME ZONE 'UTC')::DATE AS month
    FROM mail_files
), files AS (
    SELECT DISTINCT ON (file_id) * FROM f
)
SELECT d.mailbox, d.month, d.landings::BIGINT AS landings, fs.files::BIGINT AS files, fs.bytes::BIGINT AS bytes,
       fs.unreadable::BIGINT AS unreadable
FROM (SELECT mailbox, month, count(*) AS landings FROM f GROUP BY ALL) d
JOIN (SELECT mailbox, month, count(*) AS files, sum(length) AS bytes, count(*) FILTER (WHERE content IS NULL) AS unreadable
      FROM files GROUP BY ALL) fs USING (mailbox, month)
