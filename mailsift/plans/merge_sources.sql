-- Current readable mail of the listed mailboxes interleaved in turn: seq = rank * K + label_id.
WITH cur AS (
    SELECT *, split_part(path, '/', 1) AS label FROM mail_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1
), listed AS (
    SELECT c.*, m.position FROM cur c JOIN mailboxes m ON m.mailbox = c.label WHERE c.content IS NOT NULL
), labels AS (
    SELECT label, dense_rank() OVER (ORDER BY position) - 1 AS label_id, count(*) OVER () AS k
    FROM (SELECT DISTINCT label, position FROM listed)
)
SELECT l.path, l.label, lb.label_id::INTEGER AS label_id,
       ((row_number() OVER (PARTITION BY l.label ORDER BY l.landed_at, l.file_id) - 1) * lb.k + lb.label_id)::BIGINT AS seq
FROM listed l JOIN labels lb USING (label)
