-- Day-k retention of cohorts split by each user's first non-null source.
WITH ud AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM feed_actions),
     c AS (
         SELECT user_id, CAST(min(time) AS DATE) AS cohort_date,
                coalesce((min(struct_pack(t := time, s := source)) FILTER (WHERE source IS NOT NULL)).s,
                         'unknown') AS source
         FROM feed_actions GROUP BY user_id),
     last_day AS (SELECT max(d) AS l FROM ud),
     sizes AS (SELECT source, cohort_date, count(*) AS cohort_users FROM c GROUP BY 1, 2),
     grid AS (
         SELECT source, cohort_date, cohort_users,
                unnest(generate_series(0, datediff('day', cohort_date, (SELECT l FROM last_day)))) AS k
         FROM sizes),
     act AS (
         SELECT c.source, c.cohort_date, datediff('day', c.cohort_date, ud.d) AS k, count(*) AS active
         FROM ud JOIN c USING (user_id) GROUP BY 1, 2, 3)
SELECT grid.source, grid.cohort_date, CAST(grid.k AS INTEGER) AS day_offset, cohort_users,
       CAST(coalesce(active, 0) AS BIGINT) AS active_users,
       coalesce(active, 0) / cohort_users AS retention
FROM grid LEFT JOIN act
  ON grid.source = act.source AND grid.cohort_date = act.cohort_date AND grid.k = act.k
