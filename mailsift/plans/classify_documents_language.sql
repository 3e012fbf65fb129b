-- Test-then-train multinomial naive Bayes predicting each document's language from
-- all documents before it (labels en, de, es, fr; warm-up 60; 200 words with ties),
-- and the learning curve after every document.
WITH d AS (
    SELECT doc_id AS seq, lang AS label, list_position(['en', 'de', 'es', 'fr'], lang) - 1 AS label_id,
           coalesce(text, '') AS body
    FROM documents WHERE lang IN ('en', 'de', 'es', 'fr')
), t AS (
    SELECT seq, label_id, unnest(regexp_extract_all(lower(body), '[^ \t\r\n.,;:''"()?!]+')) AS term FROM d
), warm AS (
    SELECT seq FROM d ORDER BY seq LIMIT 60
), wc AS (
    SELECT term, count(*) AS n FROM t WHERE seq IN (SELECT seq FROM warm) GROUP BY term
), thr AS (
    SELECT min(n) AS t FROM (SELECT n FROM wc ORDER BY n DESC LIMIT 200)
), vocab AS (
    SELECT term FROM wc, thr WHERE wc.n >= thr.t
), vsize AS (
    SELECT count(*) AS v FROM vocab
), x AS (
    SELECT seq, label_id, term, count(*) AS x FROM t WHERE term IN (SELECT term FROM vocab) GROUP BY ALL
), lens AS (
    SELECT seq, sum(x) AS len FROM x GROUP BY seq
), classes AS (
    SELECT unnest(range(4)) AS c
), rs AS (
    SELECT d.seq, d.label, d.label_id, cl.c,
           coalesce(sum((d.label_id = cl.c)::INT) OVER w, 0) AS n_before,
           coalesce(sum(CASE WHEN d.label_id = cl.c THEN coalesce(l.len, 0) ELSE 0 END) OVER w, 0) AS t_before
    FROM d LEFT JOIN lens l USING (seq) CROSS JOIN classes cl
    WINDOW w AS (PARTITION BY cl.c ORDER BY d.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), tn AS (
    SELECT x.seq, x.term, x.x, cl.c,
           coalesce(sum(CASE WHEN x.label_id = cl.c THEN x.x ELSE 0 END) OVER (
               PARTITION BY x.term, cl.c ORDER BY x.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_ct
    FROM x CROSS JOIN classes cl
), a AS (
    SELECT tn.seq, tn.c, sum(tn.x * ln((tn.n_ct + 1) / (rs.t_before + vsize.v))) AS a
    FROM tn JOIN rs ON rs.seq = tn.seq AND rs.c = tn.c CROSS JOIN vsize
    GROUP BY tn.seq, tn.c
), s AS (
    SELECT rs.seq, rs.label, rs.label_id, rs.c, ln(rs.n_before + 1) + coalesce(a.a, 0) AS s
    FROM rs LEFT JOIN a ON a.seq = rs.seq AND a.c = rs.c
), e AS (
    SELECT *, exp(s - max(s) OVER (PARTITION BY seq)) AS e FROM s
), votes AS (
    SELECT seq, any_value(label) AS label, any_value(label_id) AS label_id,
           list(round(e / total, 9) ORDER BY c) AS votes
    FROM (SELECT *, sum(e) OVER (PARTITION BY seq) AS total FROM e)
    GROUP BY seq
), p AS (
    SELECT seq, label, label_id, list_position(votes, list_max(votes)) - 1 AS pred_id FROM votes
), rc AS (
    SELECT p.seq, p.label, cl.c,
           sum((p.pred_id = cl.c)::INT) OVER w AS pc,
           sum((p.label_id = cl.c)::INT) OVER w AS ac,
           sum((p.pred_id = cl.c AND p.label_id = cl.c)::INT) OVER w AS dc,
           count(*) OVER w AS n
    FROM p CROSS JOIN classes cl
    WINDOW w AS (PARTITION BY cl.c ORDER BY p.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), m AS (
    SELECT seq, any_value(label) AS label, any_value(n) AS n, sum(dc) AS correct, sum(pc * ac) AS agree,
           CASE WHEN bool_or(c < 3 AND pc = 0) THEN NULL
                ELSE sum(CASE WHEN c < 3 THEN dc::DOUBLE / pc ELSE 0 END) / 3 END AS precision,
           CASE WHEN bool_or(c < 3 AND ac = 0) THEN NULL
                ELSE sum(CASE WHEN c < 3 THEN dc::DOUBLE / ac ELSE 0 END) / 3 END AS recall
    FROM rc GROUP BY seq
), f AS (
    SELECT *, correct::DOUBLE / n AS accuracy, agree::DOUBLE / (n::DOUBLE * n) AS pe FROM m
)
SELECT n::BIGINT AS n, accuracy,
       CASE WHEN 1 - pe = 0 THEN 0.0 ELSE (accuracy - pe) / (1 - pe) END AS kappa,
       precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL OR precision + recall = 0 THEN NULL
            ELSE 2 * precision * recall / (precision + recall) END AS f_score,
       label
FROM f
