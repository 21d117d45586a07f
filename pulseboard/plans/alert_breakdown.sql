-- Events of each alerting quarter hour and the one before it, by gender, age and os.
WITH e AS (
    SELECT 'views' AS metric, time_bucket(INTERVAL 15 MINUTE, time) AS ts, gender, age, os,
           lower(trim(action)) IS NOT DISTINCT FROM 'view' AS counts FROM feed_actions
    UNION ALL SELECT 'likes', time_bucket(INTERVAL 15 MINUTE, time), gender, age, os,
           lower(trim(action)) IS NOT DISTINCT FROM 'like' FROM feed_actions
    UNION ALL SELECT 'messages', time_bucket(INTERVAL 15 MINUTE, time), gender, age, os,
           receiver_id IS NOT NULL FROM message_actions),
s AS (SELECT metric, ts, count(*) FILTER (WHERE counts) AS value FROM e GROUP BY 1, 2),
w AS (
    SELECT *, list_sort(list(value) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)) AS prev,
           lag(ts) OVER (PARTITION BY metric ORDER BY ts) AS before
    FROM s),
q AS (SELECT *, CASE WHEN len(prev) = 5 THEN prev[2] END AS q25, CASE WHEN len(prev) = 5 THEN prev[4] END AS q75 FROM w),
b AS (
    SELECT *, avg(q25 - 4 * (q75 - q25)) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS low,
              avg(q75 + 4 * (q75 - q25)) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS up
    FROM q),
alerts AS (SELECT metric, ts, before FROM b WHERE value < low OR value > up),
d AS (
    SELECT metric, ts, 'gender' AS dimension, CAST(gender AS VARCHAR) AS dimension_value FROM e WHERE counts
    UNION ALL SELECT metric, ts, 'age', CAST(age AS VARCHAR) FROM e WHERE counts
    UNION ALL SELECT metric, ts, 'os', os FROM e WHERE counts),
n AS (
    SELECT a.metric, a.ts, d.dimension, d.dimension_value,
           count(*) FILTER (WHERE d.ts = a.ts) AS current, count(*) FILTER (WHERE d.ts = a.before) AS previous
    FROM alerts a JOIN d ON d.metric = a.metric AND d.ts IN (a.ts, a.before)
    GROUP BY 1, 2, 3, 4)
SELECT *, current - previous AS delta FROM n
