-- Weekly feed audience by status: new, retained, returned and gone users.
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS week FROM feed_actions),
t AS (SELECT *, lag(week) OVER (PARTITION BY user_id ORDER BY week) AS prev,
             lead(week) OVER (PARTITION BY user_id ORDER BY week) AS next FROM w),
last_week AS (SELECT max(week) AS l FROM w),
s AS (
    SELECT week AS week_start,
           CASE WHEN prev IS NULL THEN 'new' WHEN prev = week - INTERVAL 7 DAY THEN 'retained' ELSE 'returned' END AS status
    FROM t
    UNION ALL
    SELECT CAST(week + INTERVAL 7 DAY AS DATE), 'gone' FROM t
    WHERE (next IS NULL OR next <> week + INTERVAL 7 DAY) AND week + INTERVAL 7 DAY <= (SELECT l FROM last_week))
SELECT CAST(week_start AS DATE) AS week_start, status, count(*) AS users FROM s GROUP BY 1, 2
