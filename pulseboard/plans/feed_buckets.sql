-- Distinct users, views and likes per quarter-hour bucket with feed rows.
SELECT ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS hm, users_feed, views, likes
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts,
           count(DISTINCT user_id) AS users_feed,
           count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
           count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes
    FROM feed_actions GROUP BY 1
)
