-- Final metrics of every logged run: n, accuracy, kappa, precision and recall over all
-- classes but the last, F, and the number of wrong rows.
WITH v AS (
    SELECT experiment_id, seq, any_value(label_id) AS label_id, any_value(votes) AS votes
    FROM vote_log GROUP BY experiment_id, seq
), p AS (
    SELECT *, coalesce(list_position(votes, list_max(list_filter(votes, lambda x: NOT isnan(x) AND x > -1))) - 1, 0) AS pred_id
    FROM v
), classes AS (
    SELECT experiment_id, len(labels) AS k, unnest(range(len(labels))) AS c FROM experiments
), per_class AS (
    SELECT cl.experiment_id, cl.c, cl.k,
           count(*) FILTER (WHERE p.pred_id = cl.c) AS pc,
           count(*) FILTER (WHERE p.label_id = cl.c) AS ac,
           count(*) FILTER (WHERE p.pred_id = cl.c AND p.label_id = cl.c) AS dc,
           count(*) AS n
    FROM classes cl JOIN p USING (experiment_id)
    GROUP BY cl.experiment_id, cl.c, cl.k
), m AS (
    SELECT experiment_id, any_value(n) AS n, any_value(k) AS k, sum(dc) AS correct, sum(pc * ac) AS agree,
           CASE WHEN bool_or(c < k - 1 AND pc = 0) OR any_value(k) < 2 THEN NULL
                ELSE sum(CASE WHEN c < k - 1 THEN dc::DOUBLE / pc ELSE 0 END) / (any_value(k) - 1) END AS precision,
           CASE WHEN bool_or(c < k - 1 AND ac = 0) OR any_value(k) < 2 THEN NULL
                ELSE sum(CASE WHEN c < k - 1 THEN dc::DOUBLE / ac ELSE 0 END) / (any_value(k) - 1) END AS recall
    FROM per_class GROUP BY experiment_id
), f AS (
    SELECT *, correct::DOUBLE / n AS accuracy, agree::DOUBLE / (n::DOUBLE * n) AS pe FROM m
)
SELECT f.experiment_id, e.run_name, e.learner, e.online, f.n::BIGINT AS n, accuracy,
       CASE WHEN 1 - pe = 0 THEN 0.0 ELSE (accuracy - pe) / (1 - pe) END AS kappa,
       precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL OR precision + recall = 0 THEN NULL
            ELSE 2 * precision * recall / (precision + recall) END AS f_score,
       (n - correct)::BIGINT AS wrong
FROM f JOIN experiments e USING (experiment_id)
