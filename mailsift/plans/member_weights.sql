-- Vote weight ln((1 - e) / e) of each boosted member, e = sw / (sc + sw); 0 when unusable.
SELECT experiment_id, member_id,
       CASE WHEN sc + sw = 0 THEN NULL ELSE sw / (sc + sw) END AS error,
       CASE WHEN sc + sw = 0 OR sw = 0 OR sw / (sc + sw) > 0.5 THEN 0.0
            ELSE ln((1 - sw / (sc + sw)) / (sw / (sc + sw))) END AS weight
FROM (SELECT DISTINCT experiment_id, member_id, sc, sw FROM ensemble_members)
