-- Each user's running event count and value total: one row per distinct
-- (user_id, ts, event_id), rows ordered by ts (NULL first) then event_id within a user.
WITH g AS (
    SELECT user_id, ts, event_id, count(*) AS c, coalesce(sum(value), 0.0) AS v
    FROM events GROUP BY user_id, ts, event_id
)
SELECT user_id, ts, event_id,
       sum(c) OVER w AS n,
       sum(v) OVER w AS total
FROM g
WINDOW w AS (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
