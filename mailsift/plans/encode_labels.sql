-- Current readable mail of each experiment's mailboxes, with the label's 0-based index.
WITH cur AS (
    SELECT * FROM mail_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1
), lab AS (
    SELECT experiment_id, unnest(labels) AS label, unnest(range(len(labels))) AS label_id FROM experiments
)
SELECT l.experiment_id, c.path, l.label, l.label_id::INTEGER AS label_id
FROM cur c JOIN lab l ON split_part(c.path, '/', 1) = l.label
WHERE c.content IS NOT NULL
