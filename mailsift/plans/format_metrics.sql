-- Each run's learning curve as progress lines: '[learner] n:N', accuracy and kappa with at
-- most two decimals (half to even, no trailing zeros, no leading zero), and the label.
WITH v AS (
    SELECT experiment_id, seq, any_value(label) AS label, any_value(label_id) AS label_id, any_value(votes) AS votes
    FROM vote_log GROUP BY experiment_id, seq
), p AS (
    SELECT *, coalesce(list_position(votes, list_max(list_filter(votes, lambda x: NOT isnan(x) AND x > -1))) - 1, 0) AS pred_id
    FROM v
), classes AS (
    SELECT experiment_id, len(labels) AS k, unnest(range(len(labels))) AS c FROM experiments
), rc AS (
    SELECT p.experiment_id, p.seq, p.label, cl.c, cl.k,
           sum((p.pred_id = cl.c)::INT) OVER w AS pc,
           sum((p.label_id = cl.c)::INT) OVER w AS ac,
           sum((p.pred_id = cl.c AND p.label_id = cl.c)::INT) OVER w AS dc,
           count(*) OVER w AS n
    FROM p JOIN classes cl USING (experiment_id)
    WINDOW w AS (PARTITION BY p.experiment_id, cl.c ORDER BY p.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), m AS (
    SELECT experiment_id, seq, any_value(label) AS label, any_value(n) AS n, any_value(k) AS k,
           sum(dc) AS correct, sum(pc * ac) AS agree,
           CASE WHEN bool_or(c < k - 1 AND pc = 0) OR any_value(k) < 2 THEN NULL
                ELSE sum(CASE WHEN c < k - 1 THEN dc::DOUBLE / pc ELSE 0 END) / (any_value(k) - 1) END AS precision,
           CASE WHEN bool_or(c < k - 1 AND ac = 0) OR any_value(k) < 2 THEN NULL
                ELSE sum(CASE WHEN c < k - 1 THEN dc::DOUBLE / ac ELSE 0 END) / (any_value(k) - 1) END AS recall
    FROM rc GROUP BY experiment_id, seq
), f AS (
    SELECT *, correct::DOUBLE / n AS accuracy, agree::DOUBLE / (n::DOUBLE * n) AS pe FROM m
), c AS (
    SELECT experiment_id, n, label, accuracy,
           CASE WHEN 1 - pe = 0 THEN 0.0 ELSE (accuracy - pe) / (1 - pe) END AS kappa
    FROM f
), t AS (
    SELECT experiment_id, n, label,
           regexp_replace(regexp_replace(regexp_replace(printf('%.2f', accuracy), '0+$', ''), '\.$', ''), '^(-?)0\.', '\1.') AS a,
           regexp_replace(regexp_replace(regexp_replace(printf('%.2f', kappa), '0+$', ''), '\.$', ''), '^(-?)0\.', '\1.') AS k
    FROM c
)
SELECT t.experiment_id, t.n::BIGINT AS n,
       '[' || e.learner || '] n:' || t.n::VARCHAR || chr(9) || 'accuracy:' || CASE WHEN a = '-0' THEN '0' ELSE a END
       || chr(9) || 'kappa:' || CASE WHEN k = '-0' THEN '0' ELSE k END || chr(9) || t.label AS line
FROM t JOIN experiments e USING (experiment_id)
