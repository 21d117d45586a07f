-- Day-k retention of first-seen-day cohorts, every k up to the log's last day.
WITH ud AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM feed_actions),
     c AS (SELECT user_id, min(d) AS cohort_date FROM ud GROUP BY user_id),
     last_day AS (SELECT max(d) AS l FROM ud),
     sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM c GROUP BY cohort_date),
     grid AS (
         SELECT cohort_date, cohort_users,
                unnest(generate_series(0, datediff('day', cohort_date, (SELECT l FROM last_day)))) AS k
         FROM sizes),
     act AS (
         SELECT c.cohort_date, datediff('day', c.cohort_date, ud.d) AS k, count(*) AS active
         FROM ud JOIN c USING (user_id) GROUP BY 1, 2)
SELECT grid.cohort_date, CAST(grid.k AS INTEGER) AS day_offset, cohort_users,
       CAST(coalesce(active, 0) AS BIGINT) AS active_users,
       coalesce(active, 0) / cohort_users AS retention
FROM grid LEFT JOIN act ON grid.cohort_date = act.cohort_date AND grid.k = act.k
