-- Logged rows whose prediction differs from the label, with the predicted label's name.
WITH v AS (
    SELECT experiment_id, seq, any_value(path) AS path, any_value(label) AS label,
           any_value(label_id) AS label_id, any_value(votes) AS votes
    FROM vote_log GROUP BY experiment_id, seq
), p AS (
    SELECT *, coalesce(list_position(votes, list_max(list_filter(votes, lambda x: NOT isnan(x) AND x > -1))) - 1, 0) AS pred_id
    FROM v
)
SELECT p.experiment_id, p.seq, p.path, p.label, e.labels[p.pred_id + 1] AS pred_label
FROM p JOIN experiments e USING (experiment_id)
WHERE p.pred_id <> p.label_id
