-- Exact DAU, WAU (Monday weeks) and MAU.
WITH d AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM feed_actions)
SELECT grain, period_start, count(DISTINCT user_id) AS users
FROM (
    SELECT 'day' AS grain, d AS period_start, user_id FROM d
    UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), user_id FROM d
    UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), user_id FROM d
)
GROUP BY 1, 2
