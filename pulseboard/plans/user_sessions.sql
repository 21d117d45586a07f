-- Runs of a user's actions in feed and messenger without a pause of over 30 minutes.
WITH a AS (
    SELECT user_id, time, lower(trim(action)) IS NOT DISTINCT FROM 'view' AS v,
           lower(trim(action)) IS NOT DISTINCT FROM 'like' AS l, false AS m FROM feed_actions
    UNION ALL SELECT user_id, time, false, false, true FROM message_actions),
b AS (SELECT *, CASE WHEN time - lag(time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS begins
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY time)),
s AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY time) AS session FROM b)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) FILTER (WHERE v) AS views,
       count(*) FILTER (WHERE l) AS likes, count(*) FILTER (WHERE m) AS messages
FROM s GROUP BY user_id, session
