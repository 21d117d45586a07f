-- Lifetime feed activity per user.
SELECT user_id, likes, views, active_days, first_time, last_time,
       CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr
FROM (
    SELECT user_id,
           count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes,
           count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
           CAST(count(DISTINCT CAST(time AS DATE)) AS INTEGER) AS active_days,
           min(time) AS first_time, max(time) AS last_time
    FROM feed_actions
    GROUP BY user_id
)
