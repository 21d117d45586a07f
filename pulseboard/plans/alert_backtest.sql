-- Trailing-band verdict of every quarter-hour bucket of the five metrics.
WITH fb AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts,
           count(DISTINCT user_id) AS users_feed,
           count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
           count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes
    FROM feed_actions GROUP BY 1),
mb AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts,
           count(DISTINCT user_id) AS users_msg, count(receiver_id) AS messages
    FROM message_actions GROUP BY 1),
s AS (
    SELECT 'users_feed' AS metric, ts, CAST(users_feed AS DOUBLE) AS value FROM fb
    UNION ALL SELECT 'views', ts, CAST(views AS DOUBLE) FROM fb
    UNION ALL SELECT 'likes', ts, CAST(likes AS DOUBLE) FROM fb
    UNION ALL SELECT 'users_msg', ts, CAST(users_msg AS DOUBLE) FROM mb
    UNION ALL SELECT 'messages', ts, CAST(messages AS DOUBLE) FROM mb),
w AS (
    SELECT *, list_sort(list(value) OVER (PARTITION BY metric ORDER BY ts
                                          ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)) AS prev,
           lag(value) OVER (PARTITION BY metric ORDER BY ts) AS prev_value
    FROM s),
q AS (
    SELECT *, CASE WHEN len(prev) = 5 THEN prev[2] END AS q25,
              CASE WHEN len(prev) = 5 THEN prev[4] END AS q75
    FROM w),
b AS (
    SELECT *, avg(q25 - 4 * (q75 - q25)) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS low,
              avg(q75 + 4 * (q75 - q25)) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS up
    FROM q),
v AS (
    SELECT metric, ts, value, q25, q75, low, up,
           CAST(CASE WHEN value < low OR value > up THEN 1 ELSE 0 END AS INTEGER) AS is_alert,
           CASE WHEN prev_value IS NULL OR prev_value = 0 THEN NULL ELSE abs(1 - value / prev_value) END AS change
    FROM b)
SELECT metric, ts, value, low, up, is_alert, change FROM v
