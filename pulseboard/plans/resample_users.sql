-- 10,000 draws with replacement per experiment group from users with a CTR.
WITH ex AS (SELECT * FROM experiments),
ur AS (
    SELECT e.experiment_id, f.exp_group, CASE WHEN f.exp_group = e.group_a THEN 'a' ELSE 'b' END AS side,
           f.user_id,
           count(*) FILTER (WHERE lower(trim(f.action)) = 'like') AS likes,
           count(*) FILTER (WHERE lower(trim(f.action)) = 'view') AS views
    FROM feed_actions f
    JOIN ex e ON f.exp_group IN (e.group_a, e.group_b)
             AND CAST(f.time AS DATE) BETWEEN e.start_date AND e.end_date
    GROUP BY 1, 2, 3, 4),
users AS (SELECT *, CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr FROM ur),
v AS (SELECT *, row_number() OVER (PARTITION BY experiment_id, exp_group ORDER BY user_id) - 1 AS pos,
             count(*) OVER (PARTITION BY experiment_id, exp_group) AS n
      FROM users WHERE ctr IS NOT NULL),
g AS (SELECT DISTINCT experiment_id, exp_group, n FROM v),
d AS (SELECT experiment_id, exp_group, n, unnest(range(0, 10000)) AS draw FROM g),
dp AS (SELECT *, CAST(n * ('0x' || substr(md5('0:' || exp_group || ':' || draw), 1, 8))::UBIGINT // 4294967296 AS BIGINT) AS pos FROM d)
SELECT dp.experiment_id, dp.exp_group, CAST(dp.draw AS INTEGER) AS draw, v.user_id, v.ctr
FROM dp JOIN v ON dp.experiment_id = v.experiment_id AND dp.exp_group = v.exp_group AND dp.pos = v.pos
