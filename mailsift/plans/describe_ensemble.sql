-- Members of each ensemble with the newest-member flag and the ensemble size.
SELECT experiment_id, member_id, sc, sw,
       row_number() OVER (PARTITION BY experiment_id ORDER BY born DESC, member_id DESC) = 1 AS is_latest,
       count(*) OVER (PARTITION BY experiment_id) AS size
FROM (SELECT DISTINCT experiment_id, member_id, born, sc, sw FROM ensemble_members)
