-- KPI trend over the eight dates ending 2025-10-04 (as_of 2025-10-05 14:37:00).
SELECT date, likes, views, users, CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr
FROM (
    SELECT CAST(time AS DATE) AS date,
           count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes,
           count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
           count(DISTINCT user_id) AS users
    FROM feed_actions
    WHERE CAST(time AS DATE) BETWEEN DATE '2025-09-27' AND DATE '2025-10-04'
    GROUP BY 1
)
