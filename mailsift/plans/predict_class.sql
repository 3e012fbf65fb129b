-- Predicted class of every logged row: lowest index of the maximum among entries
-- that are not NaN and above -1 (0 when none), whether it is right, and votes[label_id].
WITH v AS (
    SELECT experiment_id, seq, any_value(label_id) AS label_id, any_value(votes) AS votes
    FROM vote_log GROUP BY experiment_id, seq
), p AS (
    SELECT *, coalesce(list_position(votes, list_max(list_filter(votes, lambda x: NOT isnan(x) AND x > -1))) - 1, 0) AS pred_id
    FROM v
)
SELECT experiment_id, seq, pred_id::INTEGER AS pred_id, pred_id = label_id AS correct,
       coalesce(votes[label_id + 1], 0.0) AS true_score
FROM p
