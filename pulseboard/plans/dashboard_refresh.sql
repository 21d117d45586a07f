-- Active users, day-k retention and quarter-hour metrics over the whole logs.
WITH ud AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM feed_actions),
c AS (SELECT user_id, min(d) AS cohort FROM ud GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1),
grid AS (SELECT cohort, n, unnest(generate_series(0, datediff('day', cohort, (SELECT max(d) FROM ud)))) AS k FROM sizes),
act AS (SELECT cohort, datediff('day', cohort, d) AS k, count(*) AS active FROM ud JOIN c USING (user_id) GROUP BY 1, 2),
f AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(DISTINCT user_id) AS users_feed,
           count(*) FILTER (WHERE lower(trim(action)) = 'view') AS views,
           count(*) FILTER (WHERE lower(trim(action)) = 'like') AS likes FROM feed_actions GROUP BY 1),
m AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, count(DISTINCT user_id) AS users_msg, count(receiver_id) AS messages
      FROM message_actions GROUP BY 1),
r AS (
    SELECT 'dau' AS metric, d AS ts, NULL AS k, count(*) AS value FROM ud GROUP BY 2
    UNION ALL SELECT 'wau', date_trunc('week', d), NULL, count(DISTINCT user_id) FROM ud GROUP BY 2
    UNION ALL SELECT 'mau', date_trunc('month', d), NULL, count(DISTINCT user_id) FROM ud GROUP BY 2
    UNION ALL SELECT 'retention', cohort, k, coalesce(active, 0) / n FROM grid LEFT JOIN act USING (cohort, k)
    UNION ALL SELECT 'users_feed', ts, NULL, users_feed FROM f UNION ALL SELECT 'views', ts, NULL, views FROM f
    UNION ALL SELECT 'likes', ts, NULL, likes FROM f UNION ALL SELECT 'users_msg', ts, NULL, users_msg FROM m
    UNION ALL SELECT 'messages', ts, NULL, messages FROM m)
SELECT metric, CAST(ts AS TIMESTAMP) AS ts, CAST(k AS INTEGER) AS day_offset, CAST(value AS DOUBLE) AS value FROM r
