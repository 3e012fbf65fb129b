-- Weighted vote of the boosted members per row, up to the first member with a
-- non-positive weight; members with NULL, empty or zero-sum votes are skipped.
WITH m AS (
    SELECT DISTINCT experiment_id, member_id, sc, sw FROM ensemble_members
), wt AS (
    SELECT experiment_id, member_id,
           CASE WHEN sc + sw = 0 OR sw = 0 OR sw / (sc + sw) > 0.5 THEN 0.0
                ELSE ln((1 - sw / (sc + sw)) / (sw / (sc + sw))) END AS weight
    FROM m
), stops AS (
    SELECT experiment_id, min(member_id) AS stop_at FROM wt WHERE weight <= 0 GROUP BY experiment_id
), mv AS (
    SELECT experiment_id, seq, member_id, any_value(votes) AS votes FROM member_votes GROUP BY ALL
), j AS (
    SELECT mv.experiment_id, mv.seq, mv.member_id, mv.votes, wt.weight, len(e.labels) AS k,
           list_sum(list_transform(mv.votes, lambda x: coalesce(x, 0.0))) AS total,
           wt.weight IS NOT NULL AND (s.stop_at IS NULL OR mv.member_id < s.stop_at)
               AND mv.votes IS NOT NULL AND len(mv.votes) > 0 AS usable
    FROM mv
    LEFT JOIN wt USING (experiment_id, member_id)
    LEFT JOIN stops s USING (experiment_id)
    JOIN experiments e USING (experiment_id)
), per_class AS (
    SELECT experiment_id, seq, c,
           sum(CASE WHEN usable AND total <> 0 THEN weight * coalesce(votes[c + 1], 0.0) / total ELSE 0.0 END) AS v
    FROM (SELECT *, unnest(range(k)) AS c FROM j)
    GROUP BY experiment_id, seq, c
)
SELECT experiment_id, seq, list(v ORDER BY c) AS votes FROM per_class GROUP BY experiment_id, seq
