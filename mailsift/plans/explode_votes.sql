-- One row per class score of each distinct logged prediction.
WITH v AS (
    SELECT experiment_id, seq, any_value(votes) AS votes FROM vote_log GROUP BY experiment_id, seq
)
SELECT experiment_id, seq, (i - 1)::INTEGER AS class_id, votes[i] AS vote
FROM (SELECT experiment_id, seq, votes, unnest(range(1, len(votes) + 1)) AS i FROM v WHERE votes IS NOT NULL)
