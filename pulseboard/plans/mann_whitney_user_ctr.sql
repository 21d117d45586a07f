-- Mann-Whitney test of user CTR between the groups of every experiment.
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
s AS (SELECT experiment_id, side, ctr AS value FROM users),
vals AS (
    SELECT experiment_id, side, value,
           rank() OVER (PARTITION BY experiment_id ORDER BY value) AS rk,
           count(*) OVER (PARTITION BY experiment_id, value) AS c
    FROM s WHERE value IS NOT NULL),
ties AS (SELECT experiment_id, sum(c * c * c - c) AS tie FROM (SELECT DISTINCT experiment_id, value, c FROM vals) GROUP BY 1),
rs AS (
    SELECT experiment_id, count(*) FILTER (WHERE side = 'a') AS n_a, count(*) FILTER (WHERE side = 'b') AS n_b,
           sum(rk + (c - 1) / 2.0) FILTER (WHERE side = 'a') AS r_a
    FROM vals GROUP BY 1),
uz AS (
    SELECT rs.*, CASE WHEN n_a > 0 AND n_b > 0 THEN r_a - n_a * (n_a + 1) / 2.0 END AS u_stat,
           (n_a * n_b / 12.0) * (n_a + n_b + 1 - tie / nullif((n_a + n_b) * (n_a + n_b - 1.0), 0)) AS s2
    FROM rs JOIN ties USING (experiment_id)),
zz AS (
    SELECT *, CASE WHEN u_stat IS NOT NULL AND s2 > 0 THEN (abs(u_stat - n_a * n_b / 2.0) - 0.5) / sqrt(s2) END AS z
    FROM uz),
steps AS (SELECT unnest(range(0, 2001)) AS i),
dens AS (
    SELECT experiment_id,
           sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
               * exp(-pow(z * i / 2000, 2) / 2) / sqrt(2 * pi()) * z / 2000 / 3) AS area
    FROM zz, steps WHERE z > 0 GROUP BY 1),
mw AS (
    SELECT e.experiment_id, coalesce(n_a, 0) AS n_a, coalesce(n_b, 0) AS n_b, u_stat, z,
           CASE WHEN z IS NULL THEN NULL WHEN z <= 0 THEN 1.0 ELSE least(1.0, 1 - 2 * area) END AS p_value
    FROM ex e LEFT JOIN zz USING (experiment_id) LEFT JOIN dens USING (experiment_id))
SELECT * FROM mw
