-- Active users, views, likes and ratio-of-totals CTR per date.
SELECT date, users, views, likes,
       CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr
FROM (
    SELECT CAST(time AS DATE) AS date,
           count(DISTINCT user_id) AS users,
           count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
           count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes
    FROM feed_actions
    GROUP BY 1
)
