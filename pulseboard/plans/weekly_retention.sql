-- Week-k retention of first-active-week cohorts (Monday weeks), every k up to the log's last week.
WITH uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS w FROM feed_actions),
     c AS (SELECT user_id, min(w) AS cohort_week FROM uw GROUP BY user_id),
     last_week AS (SELECT max(w) AS l FROM uw),
     sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week),
     grid AS (
         SELECT cohort_week, cohort_users,
                unnest(generate_series(0, datediff('day', cohort_week, (SELECT l FROM last_week)) // 7)) AS k
         FROM sizes),
     act AS (
         SELECT c.cohort_week, datediff('day', c.cohort_week, uw.w) // 7 AS k, count(*) AS active
         FROM uw JOIN c USING (user_id) GROUP BY 1, 2)
SELECT grid.cohort_week, CAST(grid.k AS INTEGER) AS week_offset, cohort_users,
       CAST(coalesce(active, 0) AS BIGINT) AS active_users,
       coalesce(active, 0) / cohort_users AS retention
FROM grid LEFT JOIN act ON grid.cohort_week = act.cohort_week AND grid.k = act.k
