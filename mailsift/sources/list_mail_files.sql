-- Every path of the mail tree once, with the state of its current landing.
WITH cur AS (
    SELECT * FROM mail_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT path, split_part(path, '/', 1) AS mailbox,
       len(list_filter(string_split(path, '/'), lambda s: starts_with(s, '_') OR starts_with(s, '.'))) > 0 AS hidden,
       length = 0 AS empty, content IS NOT NULL AS readable
FROM cur
